"""Runs and collapsed texts against a version that tries every period at every word."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from mergewatch.llm import periodic_runs


def plain_runs(words):
    """All runs: for each period, the stretches where words one period apart are equal."""
    spans = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    spans.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b, q) for (a, b), q in spans.items())


def plain_collapse(words, runs):
    dropped = {i for start, end, period in runs for i in range(start + period, end)}
    return [word for i, word in enumerate(words) if i not in dropped]


def repetitive_texts(n=400):
    """Made-up texts of few words with repeated passages of all lengths, some repeated within others."""
    choose = random.Random(11)
    texts = []
    for _ in range(n):
        words = "a b c d e f g h i j k l m n o p".split()[: choose.choice([1, 2, 3, 16])]
        text = []
        for _ in range(choose.randint(1, 5)):
            passage = choose.choices(words, k=choose.choice([1, 2, 3, 7, 8, 9, 20, 40]))
            if choose.random() < 0.3:
                passage = passage * 4 + choose.choices(words, k=3)
            text += passage * choose.randint(1, 9)
            del text[len(text) - choose.randint(0, len(passage) - 1) :]
            text += choose.choices(words, k=choose.randint(0, 30))
        texts.append(text)
    return texts


def test_runs_equal_a_plain_version():
    texts = repetitive_texts()
    found = 0
    for text in texts:
        words = [word.encode() for word in text]
        runs = periodic_runs.find_runs(words)
        assert runs == plain_runs(text), " ".join(text)
        assert periodic_runs.collapse(words, runs) == plain_collapse(words, runs)
        found += len(runs)
    assert found > 300


def test_a_grammar_writes_its_text_and_repeats_no_pair():
    choose = random.Random(12)
    for size in (0, 1, 2, 50, 600):
        text = [choose.randrange(4) for _ in range(size)]
        halves, rest = periodic_runs.re_pair(text)
        first = max(text, default=-1) + 1

        def written(symbol, halves=halves, first=first):
            return [symbol] if symbol < first else [word for half in halves[symbol - first] for word in written(half)]

        assert [word for symbol in rest for word in written(symbol)] == text
        pairs = list(zip(rest[::2], rest[1::2], strict=False))
        assert len(set(pairs)) == len(pairs)


def test_long_and_odd_texts(spark):
    phrase = " ".join(f"w{i}" for i in range(900))
    texts = [None, "", " \n", "one two", "é " * 24, "é " * 23, "a b\tc\n" * 30_000, f"start {phrase} {phrase} {phrase} end", f"{phrase} {phrase}", "x " * 50 + "y " * 50]
    table = spark.createDataFrame([*enumerate(texts), (9, texts[9])], "doc_id long, text string").withColumn("runs", F.lit(1))
    rows = {r.doc_id: r for r in periodic_runs.summarize(table.repartition(3)).collect()}
    assert len(rows) == len(texts)
    best = {i: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for i, r in rows.items()}
    none = (0, None, None, None, None)
    assert best == {
        **dict.fromkeys((0, 1, 2, 3, 5, 8), none),
        4: (1, 0, 24, 1, 24_000),
        6: (1, 0, 90_000, 3, 30_000_000),
        7: (1, 1, 2700, 900, 3000),
        9: (2, 0, 50, 1, 50_000),
    }
    assert rows[7].collapsed_sha256 == sha256(f"start {phrase} end".encode()).hexdigest()
    assert rows[9].runs_sha256 == sha256(b"0,50,1\n50,50,1\n").hexdigest()
    assert rows[0].collapsed_sha256 == rows[0].runs_sha256 == sha256(b"").hexdigest()
    assert periodic_runs.summarize(table.limit(0)).count() == 0
