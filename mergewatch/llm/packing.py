"""Packing documents into training sequences with as little padding as possible.

A document is its token ids and an end id. One that is longer than a sequence
is cut into pieces of full length, of which the first may be shorter; others
stay whole. Which pieces share a sequence depends only on their lengths, so the
packing is worked out on how many pieces there are of each length, a table of
no more entries than a sequence has tokens, however large the corpus is.

The longest pieces come first. The gap that one leaves is filled exactly where
that is possible: sums of one, two and three available lengths are looked up by
what is missing. Where no sum fits, the longest piece that does is put in and
the rest of the gap is tried again. Each combination is used as often as the
counts allow.

Pieces of one length are then numbered, in many groups at once so that a very
common length is not one task's work, and each takes the place of its number.
Pieces as long as a sequence fill one alone and are neither counted nor shuffled;
their sequences have negative numbers.
Null and empty texts are the end id alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergewatch.llm.texts import stored
from mergewatch.llm.token_files import END_ID, encoded

SEQUENCE_TOKENS = 1024
#: Groups in which pieces of one length are numbered.
GROUPS = 256


def pieces(docs: DataFrame, tokenizer_path: str, attached_space: bool, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Per piece: doc_id, piece, start, length, and the CRC-32 of its ids as little-endian 32-bit numbers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for ids, starts in encoded(batch.column(1), tokenizer_path, attached_space, end_id):
                rows, numbers, begins, lengths, sums = [], [], [], [], []
                ids = ids.astype("<i4", copy=False)
                for row, (start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True), at):
                    first = (end - start) % size or min(size, end - start)
                    cuts = [start, *range(start + first, end + 1, size)]
                    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append(row)
                        numbers.append(number)
                        begins.append(a - start)
                        lengths.append(b - a)
                        sums.append(zlib.crc32(ids[a:b]))
                at += len(starts) - 1
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())]
                columns += [pa.array(values, pa.int64()) for values in (begins, lengths, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def exact_fill(gap: int, left: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, the longest first; None if there are none.

    ``left`` has the number of pieces of each length.
    """
    if left[gap]:
        return [gap]
    lengths = np.flatnonzero(left[:gap])[::-1]
    partner = gap - lengths
    two = lengths[(left[partner] > (partner == lengths)) & (partner <= lengths)]
    if len(two):
        return [int(two[0]), gap - int(two[0])]
    for a in lengths[lengths * 3 >= gap].tolist():
        rest = gap - a
        b = lengths[(lengths <= a) & (lengths < rest)]
        c = rest - b
        needs = 1 + (c == b).astype(int) + ((c == a) & (b == a))
        fits = (c <= b) & (left[c] >= needs) & (left[b] > (b == a))
        if fits.any():
            found = int(b[fits.argmax()])
            return [a, found, rest - found]
    return None


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Sequences that hold all pieces: the lengths in each, and how many such sequences there are."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sequences = []
    while left.any():
        chosen, gap = [], size
        length = int(np.flatnonzero(left)[-1])
        while length:
            chosen.append(length)
            left[length] -= 1
            gap -= length
            fill = exact_fill(gap, left) if gap else []
            if fill is not None:
                chosen += fill
                np.subtract.at(left, fill, 1)
                break
            shorter = np.flatnonzero(left[: gap + 1])
            length = int(shorter[-1]) if len(shorter) else 0
        uses = Counter(chosen)
        times = 1 + min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * (times - 1)
        sequences.append((chosen, times))
    return sequences


def places(sequences: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, runs of places: the number of the run's first piece, its sequence, and the offset there."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    used: Counter = Counter()
    first = 0
    for lengths, times in sequences:
        offset = 0
        for length in lengths:
            found.setdefault(length, []).append((used[length], first, offset))
            used[length] += times
            offset += length
        first += times
    return {length: tuple(np.array(runs, np.int64).T) for length, runs in found.items()}


def pack(cut: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``cut`` (as from ``pieces``) with ``sequence_id`` and ``offset``."""
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(GROUPS)).cast("int")
    rows = stored(cut.withColumn("group", group), "pieces")
    alone = rows.filter(F.col("length") == size).select(
        *cut.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rows = rows.filter(F.col("length") < size)
    sizes = rows.groupBy("length", "group").count()
    by_group = sizes.toPandas().sort_values(["length", "group"])  # at most ``size`` times GROUPS rows
    totals = by_group.groupby("length")["count"].sum()
    runs = rows.sparkSession.sparkContext.broadcast(places(plan(totals.to_dict(), size)))
    ends = by_group.groupby("length")["count"].cumsum()
    before = np.zeros((size + 1, GROUPS), np.int64)
    before[by_group["length"], by_group["group"]] = ends - by_group["count"]
    offsets = rows.sparkSession.sparkContext.broadcast(before)

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def placed(length: pa.Array, group: pa.Array, number: pa.Array) -> pa.Array:
        length, group, number = (column.to_numpy() for column in (length, group, number))
        number = number + offsets.value[length, group]
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for own in np.unique(length):
            at = np.flatnonzero(length == own)
            starts, firsts, within = runs.value[int(own)]
            run = np.searchsorted(starts, number[at], side="right") - 1
            sequence[at], offset[at] = firsts[run] + number[at] - starts[run], within[run]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "start", "ids_crc32")) - 1
    numbered = rows.withColumn("number", number.cast("long"))
    shared = numbered.withColumn("place", placed("length", "group", "number")).select(*cut.columns, "place.sequence_id", "place.offset")
    return alone.unionByName(shared)


def pack_documents(docs: DataFrame, tokenizer_path: str, attached_space: bool, size: int = SEQUENCE_TOKENS) -> DataFrame:
    return pack(pieces(docs, tokenizer_path, attached_space, size), size)
