"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

Fingerprints at most ``MAX_BITS`` = 3 bits apart are found by meeting in the
middle. Cut the 64 bits into three blocks. If two fingerprints differ at all,
one block holds at least one of the differing bits; without it they differ in
at most two, so some value lies within one bit (half the distance) of both.
Every distinct fingerprint therefore emits, for each block, what is left
without it and all values one bit away. Equal values meet in a shuffle, and
their fingerprints are compared in full.

A group of near copies shares many values. Of the fingerprints that meet, only
links that connect them are passed on, not all pairs; components are the same.

Texts are taken whole: A-Z in lower case, words between ASCII white space,
shingles of consecutive words with repeats. A text with fewer words is one
shingle. Texts without words, nulls included, have fingerprint zero and are
linked like others. Null ids are never the smallest unless a group has no
other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergewatch.llm.components import connected_components
from mergewatch.llm.texts import keep_chosen, stored, text_hash, text_or_empty

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: First bit and width of the blocks that are left out in turn.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned number."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    stops = ends[size - 1 :].tolist()
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(stops), CHUNK):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + CHUNK], stops[at : at + CHUNK], strict=True)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(stops), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint's 64 bits as a long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle) for t in texts.cast(pa.binary())), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprints(text_or_empty(text))


def variants(bits: Column) -> Column:
    """Without each block in turn: the rest, and the rest with one bit changed; the block's place holds its number."""
    values = []
    for number, (start, width) in enumerate(BLOCKS):
        block = ((1 << width) - 1) << start
        rest = bits.bitwiseAND(F.lit(_signed(~block))).bitwiseOR(F.lit(_signed(number << start)))
        values += [rest, *(rest.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64) if not block >> i & 1)]
    return F.array(*values)


def _signed(bits: int) -> int:
    return int(np.array([bits & (1 << 64) - 1], np.uint64).view(np.int64)[0])


def connecting(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the distinct ``values`` (unsigned) just as all close pairs would.

    Each value reached looks only at those not reached yet, so a dense group
    takes about one look at each, and gives one link less than it has members.
    """
    left = values
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            value = front.pop()
            near = np.bitwise_count(left ^ value) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), value), found
                front += list(found)


def _links(max_bits: int):
    """From rows (variant, fingerprint) sorted by variant, links between fingerprints that share one."""

    def found(keys: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits]
        yield bits[near], bits[near + 1]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            yield from connecting(bits[start : start + size], max_bits)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            # The last variant may go on in the next batch.
            cut = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            if cut:
                sides = np.concatenate([np.stack(pair, axis=1) for pair in found(keys[:cut], bits[:cut])])
                keys, bits = keys[cut:], bits[cut:]
                sides = np.unique(sides, axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(sides[:, 0]), pa.array(sides[:, 1])], ["a", "b"])

    return links


def near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each row: ``doc_id``, ``bits``, ``component_id``, ``text_hash`` and ``kept`` (one row of each component)."""
    if not 0 <= max_bits <= len(BLOCKS):
        raise ValueError(f"variants of one bit in {len(BLOCKS)} blocks find distances up to {len(BLOCKS)}, not {max_bits}")
    prints = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_hash(text_col).alias("text_hash"),
            fingerprint(F.col(text_col), shingle).alias("bits"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "fingerprints",
    )
    # A fingerprint is small but emits many rows, so partitions are set by number, not by their size here.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("bits").distinct().repartition(parts, F.xxhash64("bits"))
    meeting = distinct.select(F.explode(variants(F.col("bits"))).alias("variant"), "bits")
    links = meeting.repartition("variant").sortWithinPartitions("variant").mapInArrow(_links(max_bits), "a long, b long")
    components = connected_components(links)
    rows = prints.join(components, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("root", "bits"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    firsts = stored(rows.groupBy("root").agg(first), "first-of-component")
    return rows.join(firsts, "root").select(
        "doc_id",
        "bits",
        F.col("first.doc_id").alias("component_id"),
        "text_hash",
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each group of near copies."""
    found = stored(near_duplicates(docs, id_col=id_col, text_col=text_col), "near-duplicates")
    return keep_chosen(docs, found, id_col, text_col)
