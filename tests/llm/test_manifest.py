"""Manifests against trees built one node at a time."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mergewatch.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root int, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fan):
    """The root, and for each leaf its siblings on the way there."""
    proofs, level, members = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + fan, len(level))) for i in range(0, len(level), fan)]
        for run in runs:
            for node in run:
                for i in members[node]:
                    proofs[i] += [level[other] for other in run if other != node]
        level = [digest(*(level[i] for i in run)) for run in runs]
        members = [[i for node in run for i in members[node]] for run in runs]
    return level[0], proofs


def plain_manifest(rows, fan):
    def leaf(row):
        doc_id, text, lang, source, n_chars = row[:5]
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees[lang] = own, *plain_tree([leaf(row) for row in own], fan)
    root, upper = plain_tree([trees[lang][1] for lang in langs], fan)
    return sorted(
        (str(row[0]), leaf(row), subroot, root, digest(*proof, *above))
        for (own, subroot, proofs), above in zip(trees.values(), upper, strict=True)
        for row, proof in zip(own, proofs, strict=True)
    )


def rows_of(langs, n):
    choose = random.Random(n)
    return [(i, choose.choice(["a", "é\n", "", None]), choose.choice(langs), choose.choice(["x", None]), choose.choice([1, None]), 5, "t") for i in range(n)]


@pytest.mark.parametrize("fan", [2, 3])
def test_proofs_equal_a_plain_version(spark, fan, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 3)  # several groups and passes for small trees
    rows = rows_of(["en", "en", "en", "de", None, "é"], 300) + [(999, "only", "zz", None, 1, 5, "t"), (7, "again", "en", "x", 1, 5, "t"), (None, "n", "en", "x", 1, 5, "t")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.col("doc_id") % 10 == 3
    received = table.withColumn("received", F.struct("doc_id", "source", "lang", (F.col("n_chars") + F.when(changed, 1).otherwise(0)).alias("n_chars"), "text"))
    found = manifest.verify(received, fan=fan).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == plain_manifest(rows, fan)
    altered = {row[0] for row in rows if row[0] is not None and row[0] % 10 == 3 and row[4] is not None}
    assert {r.doc_id for r in found if not r.verified} == altered
    assert all((r.folded_root == r.root) == r.verified for r in found)


@pytest.mark.parametrize("rows", [[], rows_of(["en"], 1), rows_of([None], 2), [(1, "a", "x", "s", 1, 5, "t"), (2, "a", "y", "s", 1, 5, "t")]])
def test_small_corpora(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    found = manifest.verify(table.withColumn("received", F.struct(*manifest.FIELDS))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == (plain_manifest(rows, 2) if rows else [])
    assert all(r.verified for r in found)
