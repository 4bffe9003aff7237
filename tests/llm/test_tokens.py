"""Encoders give the ids of the tokenizer libraries, for ordinary and odd texts."""

import os
import random
import subprocess
import sys
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mergewatch.llm import byte_bpe, packing, sentence_pieces, token_files, unigram, words

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
RANKS, BYTES_JSON, WORDS_JSON, PIECES = (
    os.path.join(FOLDER, name)
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made-up texts: white space in all positions, marks, scripts, special-token names.
TEXTS = [
    None, "", " ", "  ", "\n", " a", "a ", "a  b", "a   b", "a \n b", "a\n \nb", "a \n ", "a\t\u00a0 b", "\u2003x \u2003 y",
    "It's we'll I'd", "<|endoftext|> <|startoftext|>x", "é e\u0301 \u0301a", "日本語 テキスト 🙂🙂 👨‍👩‍👧", "1234 5.6%$ ***word",
    "ABC Straße İstanbul ΟΔΟΣ", "\x00\x1c\x85 z", "a\u2581b \u2581", "word " * 3000, "x" * 5000,
    "end.\nNext 'Til DON'T x's12 a''b\r\n\tc", "Привет, мир.\nДа ёж Ё", "×÷ ÀÿÖ.\n\nø",
]


def some_texts(n=300):
    choose = random.Random(3)
    parts = ["the", "The", " ", "  ", "\n", "\t", "é", "ß.", "12", "'s", "!!", "\u00a0", "日", "🙂", "\u0301", "ing", ",", "\u2028"]
    return TEXTS + ["".join(choose.choices(parts, k=choose.randint(1, 30))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_byte_bpe_equals_tiktoken_and_comes_back(spark):
    import tiktoken

    texts = some_texts()
    reference = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    ids = table(spark, texts).select("doc_id", "text", byte_bpe.encode(F.col("text"), RANKS).alias("ids"))
    rows = ids.select(
        "*",
        byte_bpe.decode(F.col("ids"), RANKS).alias("data"),
        byte_bpe.decode_text(F.col("ids"), RANKS).alias("again"),
        byte_bpe.character_offsets(F.col("ids"), RANKS).alias("at"),
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert row.ids == reference.encode_ordinary(text), repr(text)[:80]
        assert bytes(row.data) == text.encode() and row.again == text
        assert row.at == reference.decode_with_offsets(row.ids)[1]


def test_a_token_can_end_inside_a_character(spark):
    emoji = spark.createDataFrame([(1, "🙂")], "doc_id int, text string").select(byte_bpe.encode(F.col("text"), RANKS).alias("ids"))
    first = emoji.select(F.slice("ids", 1, 1).alias("ids"))
    assert first.select(byte_bpe.decode_text(F.col("ids"), RANKS)).first()[0] == "\ufffd"


@pytest.mark.parametrize("path, attached", [(BYTES_JSON, True), (WORDS_JSON, False)])
def test_words_encode_as_whole_texts(path, attached):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = some_texts()
    found = []
    for ids, starts in token_files.encoded(pa.array(texts), path, attached):
        found += [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert found == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


def test_words_beyond_those_remembered():
    from mergewatch.llm.words import WordTokens, id_bytes

    encode = WordTokens(lambda words: [id_bytes([len(word)] * 2 if word else []) for word in words], attached_space=False, remember=2)
    for texts in (["a bb", "ccc"], ["dddd a", "eeeee"], ["bb ffffff", ""]):
        for _, ids, counts in encode(pa.array(texts)):
            assert ids.tolist() == [len(w) for t in texts for w in t.split() for _ in "12"]
            assert counts.tolist() == [2 * len(t.split()) for t in texts]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_the_corpus_in_order(spark, scratch, encoding):
    from tokenizers import Tokenizer

    texts = some_texts()
    token_files.write_tokens(table(spark, texts), f"{scratch}/tokens", WORDS_JSON, False, encoding=encoding)
    read = token_files.read_tokens(spark, f"{scratch}/tokens")
    rows = sorted(read.select("*", token_files.ids_crc32(F.col("ids")).alias("crc")).collect())
    tokenizer = Tokenizer.from_file(WORDS_JSON)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_tokens(table(spark, ["x"]).limit(0), f"{scratch}/none", WORDS_JSON, False)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_piece_counts_equal_a_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models, normalizers

    vocabulary = unigram.read_vocabulary(PIECES)
    bytes_ = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    model = models.Unigram([("<unk>", 0.0), *bytes_, *vocabulary.scores.items()], 0, byte_fallback=True)
    reference = Tokenizer(model)
    reference.normalizer = normalizers.Sequence([normalizers.Prepend("\u2581"), normalizers.Replace(" ", "\u2581")])
    texts = some_texts()
    rows = table(spark, texts).select("text", unigram.token_count(F.col("text"), PIECES).alias("found")).collect()
    for row in rows:
        expected = len(reference.encode(row.text).ids) if row.text else 0
        assert row.found.n_tokens == expected, repr(row.text)[:80]


def test_sentence_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    texts = [*some_texts(), *(" " * n + "x" for n in range(1, 40)), "/" * 41, "a" * 30, "\ufb01 \u3000"]
    rows = table(spark, texts).select("text", sentence_pieces.encode(F.col("text"), PIECES).alias("ids"))
    for row in rows.select("*", sentence_pieces.decode(F.col("ids"), PIECES).alias("again")).collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.ids, row.again) == (ids, library.decode(ids)), repr(row.text)[:80]
    # Any ids decode as they do there, bytes that form no character among them.
    choose = random.Random(13)
    lists = [choose.choices(range(700), k=choose.randint(0, 9)) for _ in range(500)]
    found = spark.createDataFrame([(ids,) for ids in lists], "ids array<int>").select("ids", sentence_pieces.decode(F.col("ids"), PIECES).alias("text"))
    assert all(row.text == library.decode(row.ids) for row in found.collect())


def merged(text, scores):
    """Pieces of a text by merging the best-ranked neighbours, leftmost first, until none merge."""
    pieces = list(text)
    while True:
        pairs = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False)) if a + b in scores]
        if not pairs:
            return pieces
        i = min(pairs)[1]
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]


def test_last_tokens_equal_merging():
    choose = random.Random(14)
    for _ in range(40):
        scores = dict.fromkeys("abc", -99.0)
        while len(scores) < 15:  # merge a pair of some text, as training does
            pieces = merged(choose.choices("abc", k=12), scores)
            if len(pieces) > 1:
                scores[pieces[0] + pieces[1]] = -float(len(scores))
        ids = {piece: i for i, piece in enumerate(scores)}
        encoder = sentence_pieces.MergeTable(scores, ids, [50] * 256)
        for _ in range(50):
            text = "".join(choose.choices("abcx", [5, 5, 5, 1], k=choose.randint(1, 20)))
            assert encoder.encode(text) == [ids.get(piece, 50) for piece in merged(text, scores)]


def test_round_trips_digest_ids_and_texts(spark):
    from hashlib import sha256

    rows = table(spark, ["one two", None]).withColumn("found", F.lit(1))
    byte_ids = rows.filter("doc_id = 0").select(byte_bpe.encode(F.col("text"), RANKS)).first()[0]
    piece_ids = rows.filter("doc_id = 0").select(sentence_pieces.encode(F.col("text"), PIECES)).first()[0]
    text = sha256(b"one two").hexdigest()
    found = sorted(byte_bpe.round_trip(rows, RANKS).collect())
    assert found[0][1:] == (len(byte_ids), sha256(" ".join(map(str, byte_ids)).encode()).hexdigest(), text)
    assert found[1][1:] == (0, *[sha256(b"").hexdigest()] * 2)
    found = sorted(sentence_pieces.round_trip(rows, PIECES).collect())
    assert found[0][1:] == (len(piece_ids), sha256(np.array(piece_ids, "<u4").tobytes()).hexdigest(), text)
    assert found[1][1:] == (2, sha256(np.array([1, 2], "<u4").tobytes()).hexdigest(), sha256(b"").hexdigest())
    for job, path in ((byte_bpe, RANKS), (sentence_pieces, PIECES), (unigram, PIECES)):
        empty = job.count_tokens if job is unigram else job.round_trip
        assert empty(rows.limit(0), path).count() == 0


def best_cuts(text, scores):
    """All cuts of ``text`` into pieces, by score."""
    if not text:
        return [(0.0, [])]
    return [
        (score + scores[text[:n]], [text[:n], *rest])
        for n in range(1, len(text) + 1)
        if text[:n] in scores
        for score, rest in best_cuts(text[n:], scores)
    ]


def test_piece_counts_take_the_longest_last_piece_of_equal_cuts():
    scores = {unigram.SPACE: 0.0, "a": -2.0, "b": -2.0, "ab": -3.0, "ba": -3.0, "aba": -5.0, "bab": -5.0}
    counter = unigram.Counter(unigram.Vocabulary(scores, False))
    for word in ("aba", "abab", "babab", "aabbab"):
        top = max(score for score, _ in best_cuts(word, scores))
        tied = [cut for score, cut in best_cuts(word, scores) if score == top]
        expected = max(tied, key=lambda cut: [len(piece) for piece in reversed(cut)])
        assert counter.count(word) == (len(expected), top)
    assert counter.count("axya")[0] == 3  # a run of unknown characters is one token


# Packing -------------------------------------------------------------------


def check_packed(rows, size):
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(by_sequence)


def test_plan_fills_gaps_exactly():
    assert packing.plan({600: 2, 400: 1, 424: 1, 300: 1, 124: 1}) == [([600, 424], 1), ([600, 300, 124], 1), ([400], 1)]
    found = packing.plan({500: 4, 524: 3, 24: 1})
    assert sum(times for _, times in found) == 4
    assert packing.exact_fill(10, np.array([0, 1, 0, 1, 0, 0, 1, 0, 0, 0, 0])) == [6, 3, 1]
    assert packing.exact_fill(9, np.array([0, 0, 0, 2, 0, 0, 0, 0, 0, 0])) is None
    assert packing.exact_fill(9, np.array([0, 0, 0, 3, 0, 0, 0, 0, 0, 0])) == [3, 3, 3]
    assert packing.plan({}) == []


def test_plan_uses_every_piece_once():
    choose = np.random.default_rng(5)
    for size in (7, 64):
        counts = dict(zip(*np.unique(choose.integers(1, size + 1, 900), return_counts=True), strict=True))
        used = {}
        for lengths, times in packing.plan(counts, size):
            assert sum(lengths) <= size
            for length in lengths:
                used[length] = used.get(length, 0) + times
        assert used == counts
        total = sum(length * n for length, n in counts.items())
        assert sum(times for _, times in packing.plan(counts, size)) <= 1.03 * total / size + 1


def test_packed_documents(spark):
    texts = some_texts() + ["same words here"] * 200 + ["long " * 2500]
    rows = packing.pack_documents(table(spark, texts), BYTES_JSON, True, size=64).collect()
    ids = {}
    for ids_, starts in token_files.encoded(pa.array(texts), BYTES_JSON, True):
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            ids[len(ids)] = ids_[a:b]
    n = check_packed(rows, 64)
    assert n <= 1.05 * sum(map(len, ids.values())) / 64 + 1
    pieces = {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
    assert len(pieces) == len(texts)
    for doc, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids[doc])
        assert all(r.length == 64 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[doc][r.start : r.start + r.length].astype("<u4").tobytes())


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(table(spark, ["x"]).limit(0), BYTES_JSON, True).count() == 0


def test_memory_of_a_slice_is_given_back_before_its_ids_are_used(monkeypatch):
    released = []
    monkeypatch.setattr(words.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    tokens = words.WordTokens(lambda strings: [words.id_bytes([len(s)] if s else []) for s in strings], attached_space=False)
    for n, (_, ids, _) in enumerate(tokens(pa.array(["a bc", None])), 1):
        assert (ids.tolist(), len(released)) == ([1, 2], n)
    assert released


def test_remembered_words_take_little_memory():
    tokens = words.WordTokens(lambda strings: [words.id_bytes([len(s)]) for s in strings], attached_space=False)
    texts = pa.array([" ".join(f"word{i}" for i in range(60_000))])
    tracemalloc.start()
    try:
        counts = [int(n[0]) for _, _, n in tokens(texts)]
        size = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert counts == [60_000]
    assert size < 60_000 * 50


def test_very_long_words_are_encoded_but_not_remembered(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 100)
    calls = []
    tokens = words.WordTokens(lambda strings: [words.id_bytes([len(s)]) for s in calls.append(strings) or strings], attached_space=False)
    for _ in range(2):
        assert [ids.tolist() for _, ids, _ in tokens(pa.array(["a " + "x" * 500 + " bb"]))] == [[1, 500, 2]]
    assert calls[1] == ["x" * 500, "bb"]


def test_encoding_uses_one_core():
    """Spark runs a task on each core, so the tokenizer starts no threads of its own."""
    code = f"""
import os
import pyarrow as pa
from mergewatch.llm import token_files
texts = pa.array([" ".join(f"{{a}}{{b}}" for b in "abcdefgh") + " \\u65e5" + a for a in "abcdefgh" * 50])
before = len(os.listdir("/proc/self/task"))
assert sum(len(ids) for ids, _ in token_files.encoded(texts, {BYTES_JSON!r}, True))
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {name: value for name, value in os.environ.items() if name != "TOKENIZERS_PARALLELISM"}
    env["PYTHONPATH"] = os.pathsep.join(sys.path)
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout.split() == ["0"]
