"""Ready-to-run corpus jobs over a folder of landed tables.

Each takes a session and the folder that holds ``documents``, ``pages`` and
``labels``. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewatch.llm import (
    byte_bpe,
    exact_dedup,
    language,
    packing,
    quality,
    sentence_pieces,
    simhash,
    token_files,
    unigram,
    url_reputation,
    warc,
)
from mergewatch.session import scratch_path
from mergewatch.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a web archive, read it back, and describe each record."""
    folder = scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, root, "pages"), folder)
    records = warc.read_records(warc.read_index(spark, folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judge_urls(spark: SparkSession, root: str, suffix_file: str | None = None) -> DataFrame:
    """Allow or block every page by its URL.

    ``suffix_file`` is a public suffix list, which tells the registered domain of a host.
    A page's URL ends in the number of the document taken from it; where that
    document is labelled, the page was good or bad.
    """
    pages, labels = read_table(spark, root, "pages"), read_table(spark, root, "labels")
    number = F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?(\d+)", 1).try_cast("long")
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality") == 1, 0)
    outcomes = labels.groupBy("doc_id").agg(F.max(bad).alias("bad"))
    joined = pages.select("page_id", "url", number.alias("doc_id")).join(outcomes, "doc_id", "left")
    suffixes = url_reputation.read_suffixes(spark, suffix_file) if suffix_file else None
    return url_reputation.judge(joined, suffixes=suffixes)


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers), attached_space=True)


def count_unigram_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the pieces and scores of a SentencePiece vocabulary."""
    return unigram.count_tokens(read_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))


def write_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files in order, and read them back as places and checksums."""
    folder = scratch_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"), folder, _tokenizer("word_bpe_49k.json", tokenizers), attached_space=False)
    rows = token_files.read_tokens(spark, folder)
    return rows.select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of those with the same text stays."""
    return exact_dedup.decide(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents by byte-level BPE ranks, decode the ids, and digest both."""
    return byte_bpe.round_trip(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.tiktoken", tokenizers))


def sentence_piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents by a SentencePiece BPE model, decode the ids, and digest both."""
    return sentence_pieces.round_trip(read_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a fifth is held out of the model."""
    return language.identify(read_table(spark, root, "documents"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id it is linked to."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts that describe every document, and whether it passes the quality rules."""
    found = read_table(spark, root, "documents").select("doc_id", quality.judged(F.col("text")).alias("found"))
    counts = [f"found.counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return found.select("doc_id", *counts, "found.base_failed", "found.kept")
