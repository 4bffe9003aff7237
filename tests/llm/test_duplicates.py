"""Deduplication against versions that compare everything with everything."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import xxhash

from mergewatch.llm import exact_dedup, simhash
from mergewatch.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, bits int, row int"


def docs(spark, texts):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "d", 1, 2) for i, t in texts], SCHEMA).repartition(4)


def odd_texts():
    choose = random.Random(1)
    words = "the of and in to a is it on for".split()
    texts = [" ".join(choose.choices(words, k=choose.randint(0, 12))) for _ in range(200)]
    texts += ["same text"] * 150 + ["same  text\n", "sametext", "", None, " \t", "Same text", "same\u00a0text", "w " * 20000]
    return list(enumerate(texts))


def expected_exact(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = {}
    for plain, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(plain.encode()).hexdigest())
    return out


def test_exact_duplicates(spark):
    rows = odd_texts()
    for counters in (3, 1000):  # with few and with all texts counted as frequent
        found = exact_dedup.decide(docs(spark, rows), counters=counters).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in found} == expected_exact(rows)


def test_frequent_digests_are_found_and_bounded(spark):
    values = [b"a"] * 500 + [b"b"] * 300 + [bytes([i, j]) for i in range(20) for j in range(20)]
    random.Random(2).shuffle(values)
    rows = spark.createDataFrame([(v,) for v in values], "digest binary").repartition(5)
    found = {bytes(r.digest) for r in exact_dedup.frequent_digests(rows, counters=9).collect()}
    assert {b"a", b"b"} <= found and len(found) <= 10
    assert exact_dedup.shrink(Counter(a=5, b=3, c=1), 2) == {"a": 4, "b": 2}


def test_one_of_each_text_stays_with_its_columns(spark):
    rows = [(1, "x y"), (2, "xy"), (3, "z"), (3, "z"), (None, "z"), (None, "n"), (None, "n"), (4, None), (5, "")]
    table = docs(spark, rows)
    kept = exact_dedup.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted([(1, "x y"), (3, "z"), (None, "n"), (4, None)], key=repr)
    assert exact_dedup.keep_one_of_each(table.limit(0)).count() == 0


def plain_simhash(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[a] != root[b] and linked(a, b):
                    low = min(root[a], root[b])
                    root[a] = root[b] = low
                    changed = True
    return root


def test_near_duplicates(spark):
    choose = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    rows = []
    for _ in range(25):
        base = choose.choices(words, k=150)
        for _ in range(4):
            copy = list(base)
            copy[choose.randrange(150)] = "Edit"
            rows.append(" ".join(copy))
    rows += [None, "", " ", "one", "One", "two words", "ÉTÉ été", "w " * 70000]
    found = simhash.near_duplicates(docs(spark, enumerate(rows))).collect()
    prints = {i: plain_simhash(text) for i, text in enumerate(rows)}
    assert {r.doc_id: r.bits % 2**64 for r in found} == prints
    root = components(range(len(rows)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in found} == root
    assert len(set(root.values())) < len(rows) - 20  # some copies were close enough
    assert sum(r.kept for r in found) == len(set(root.values()))
    kept = simhash.keep_one_of_each(docs(spark, enumerate(rows)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_fingerprints_up_to_three_bits_apart_share_a_variant(spark):
    choose = random.Random(6)
    pairs = []
    for _ in range(300):
        value, bits = choose.getrandbits(64), choose.sample(range(64), choose.randint(0, 3))
        pairs.append((value - 2**63, (value ^ sum(1 << b for b in bits)) - 2**63))
    from pyspark.sql import functions as F

    table = spark.createDataFrame(pairs, "a long, b long")
    shared = table.filter(F.arrays_overlap(simhash.variants(F.col("a")), simhash.variants(F.col("b"))))
    assert shared.count() == len(pairs)


def test_connecting_links_join_what_all_pairs_would():
    choose = np.random.default_rng(7)
    values = np.unique(choose.integers(0, 1 << 9, 60).astype(np.uint64))
    links = {(int(a), int(b)) for pair in simhash.connecting(values, 1) for a, b in zip(*pair, strict=True)}
    nodes = [int(v) for v in values]
    assert components(nodes, lambda a, b: (a, b) in links or (b, a) in links) == components(nodes, lambda a, b: (a ^ b).bit_count() <= 1)


def test_near_duplicates_of_no_rows_and_repeated_ids(spark):
    assert simhash.near_duplicates(docs(spark, []).limit(0)).count() == 0
    rows = [(7, "a b c"), (7, "a b c"), (None, "a b c"), (None, None)]
    kept = simhash.keep_one_of_each(docs(spark, rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == [(7, "a b c"), (None, None)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    root = {r.node: r.root for r in found}
    assert root == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 160), 100), 201: 200, 202: 200}
