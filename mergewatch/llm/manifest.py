"""A Merkle manifest: one digest for a whole corpus, and for every document a proof that it belongs to it.

Each document is a leaf. The leaves of a language, by ascending id, form a tree:
every ``fan`` consecutive nodes become one, whose digest is that of theirs, until
one is left. The languages' roots, in order of the language, form a tree in turn.
A document's proof is the digests beside its way up. Whoever holds the document,
the proof and the root can check the one against the other.

Trees are built ``LEVELS`` levels at a time in groups of bounded size, so a
language that makes up most of the corpus is spread over many tasks. The proofs are
found by pointer jumping: each node holds the siblings on the way to an ancestor,
first its parent, and joining nodes with their ancestors doubles the distance.
A corpus of n documents takes about log2(log2 n) such joins.

Null languages form a tree of their own and come first, as null ids do. Rows with
the same id are leaves of their own, in the order of their digests. An empty table
has no proofs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergewatch.llm.texts import stored
from mergewatch.operators.joins import fits_broadcast, lookup_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels built at once; a group has ``fan`` to this power nodes at most.
LEVELS = 10
#: Ancestors are broadcast up to this number; each carries at most some kilobytes.
BROADCAST_NODES = 20_000
#: The tree over all languages; those of languages are named "" (null) or "=<language>".
TOP = "^"

_STEPS = "array<struct<before: binary, after: binary>>"


def leaf(fields: list[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(data: Column) -> Column:
    return F.lower(F.hex(data))


def _node(tree: Column, level: Column, index: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), index.cast("long").alias("index"))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``size`` and ``index``: how many rows their ``tree`` has, and their number in it.

    Rows are spread over the tasks by tree and order together. Only the number
    of rows that each task has of each tree is added up, never a whole tree.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(spread.withColumn("row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("row", 33).alias("part")  # the id's upper bits are the task's number
    parts = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "parts")
    found = lookup_join(rows.withColumn("part", part), parts, ["tree", "part"], spread=["row"])
    return found.withColumn("index", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _depth(size: Column, fan: int) -> Column:
    """Levels until ``size`` nodes have become one."""
    return F.size(F.filter(F.array(*[F.lit(fan**level) for level in range(63) if fan**level < 1 << 63]), lambda nodes: nodes < size))


def grow(rows: DataFrame, fan: int) -> tuple[DataFrame, DataFrame, int]:
    """Build trees over ``rows`` (tree, size, index, digest, item).

    Returns all nodes below the roots with the way to their parents (``node``,
    ``up``, ``steps`` and, for leaves, ``item``), the roots (tree, depth, digest;
    a lone leaf is its own and keeps its item), and the depth of the deepest tree.
    """
    rows = rows.withColumn("depth", _depth(F.col("size"), fan)).drop("size")
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    nodes, roots = [], []

    def parents(digests: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(digests), F.lit(fan))
        return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(digests, i, fan), ""), 256))

    for base in range(0, max(deepest, 1), LEVELS):
        levels = F.least(F.lit(LEVELS), F.col("depth") - base)
        members = F.array_sort(F.collect_list(F.struct("index", "digest", "item")))
        groups = rows.groupBy("tree", "depth", F.expr(f"index div {fan**LEVELS}").alias("group")).agg(members.alias("members"))
        built = F.aggregate(
            F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), levels),
            F.array(F.transform("members", lambda member: member["digest"])),
            lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))),
        )
        groups = stored(groups.withColumn("built", built), "tree-levels")
        widths = F.array(*[F.lit(fan ** (LEVELS - level)) for level in range(LEVELS)])

        def node(digests: Column, level: Column, i: Column, base: int = base, widths: Column = widths) -> Column:
            place, run = F.col("group") * widths[level] + i, i - i % fan

            def siblings(start: Column, length: Column) -> Column:
                return F.unhex(F.array_join(F.slice(digests, start + 1, length), ""))

            return F.struct(
                _node(F.col("tree"), level + base, place).alias("node"),
                _node(F.col("tree"), level + base + 1, (place - place % fan) / fan).alias("up"),
                F.array(F.struct(siblings(run, i - run).alias("before"), siblings(i + 1, fan - 1 - i + run).alias("after"))).alias("steps"),
                F.when(level == 0, F.get("members", i)["item"]).alias("item"),
            )

        below = F.transform(F.slice("built", F.lit(1), levels), lambda digests, level: F.transform(digests, lambda _, i: node(digests, level, i)))
        nodes.append(groups.select(F.inline(F.flatten(below))))
        item = F.when(F.col("depth") == 0, F.get("members", F.lit(0))["item"])
        tops = groups.select("tree", "depth", F.col("group").alias("index"), F.element_at("built", -1)[0].alias("digest"), item.alias("item"))
        roots.append(tops.filter(F.col("depth") <= base + LEVELS).drop("index"))
        rows = tops.filter(F.col("depth") > base + LEVELS)
    return reduce(DataFrame.unionByName, nodes), reduce(DataFrame.unionByName, roots), deepest


def jump(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with the steps and pointer of the node they point to added to their own; at the root they stay."""
    ancestors = nodes.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("steps").alias("_steps"))
    if fits_broadcast(ancestors, BROADCAST_NODES):
        ancestors = F.broadcast(ancestors)
    joined = rows.join(ancestors, F.col("up") == F.col("_node"), "left")
    further = {"steps": F.concat("steps", F.coalesce("_steps", F.array().cast(_STEPS))), "up": F.coalesce("_up", "up")}
    return joined.withColumns(further).drop("_node", "_up", "_steps")


def prove(leaves: DataFrame, fan: int = 2) -> DataFrame:
    """``leaves`` (doc_id, lang, leaf and any others) with ``subroot``, ``root`` and ``steps``, the siblings on the way to the root.

    Columns that already have these three names are replaced.
    """
    leaves = leaves.drop("subroot", "root", "steps")
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("item"))
    nodes, roots, depth = grow(numbered(rows, ["doc_id", "digest"]), fan)
    roots = stored(roots, "language-roots")
    named = roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "depth", "digest", F.lit(None).cast("string").alias("item"))
    ranked = stored(numbered(named, ["name"]), "ranked-roots")
    upper, top, height = grow(ranked.drop("name", "depth"), fan)
    root = top.first()

    none, zero = F.array().cast(_STEPS).alias("steps"), F.lit(0)
    # A language's root is a leaf of the upper tree.
    links = ranked.select(_node(F.col("name"), F.col("depth"), zero).alias("node"), _node(F.lit(TOP), zero, F.col("index")).alias("up"), none)
    below = nodes.filter("node.level > 0").select("node", "up", "steps")
    inner = stored(below.unionByName(upper.select("node", "up", "steps")).unionByName(links), "nodes")
    lone = roots.filter("depth = 0").select(_node(F.col("tree"), zero, zero).alias("up"), none, "item")
    found = nodes.filter("node.level = 0").select("up", "steps", "item").unionByName(lone)

    reach, longest = 1, max(depth, 1) + 1 + height
    while reach < longest:
        found = jump(found, inner)
        reach *= 2
        if reach < longest:
            # Leaves now point ``reach`` levels up, so of the nodes within languages' trees only some are asked for again.
            asked = (F.col("node.level") % reach == 0) | (F.col("node.tree") == TOP) | F.col("up.tree").eqNullSafe(TOP)
            inner = stored(jump(inner, inner).filter(asked), "nodes")
    names = roots.select("tree", F.col("digest").alias("subroot"))
    found = lookup_join(found.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("item.lang")), F.lit(""))), names, ["tree"], spread=["up"])
    return found.select("item.*", "subroot", F.lit(root and root.digest).cast("string").alias("root"), "steps")


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, digest, lambda own, step: F.sha2(F.concat(_hex(step["before"]), own, _hex(step["after"])), 256))


def verify(docs: DataFrame, fields: tuple[str, ...] = FIELDS, fan: int = 2) -> DataFrame:
    """Check ``docs.received``, a struct of the same ``fields`` as they came back from elsewhere, against the manifest of ``docs``.

    Per document: its leaf, subroot and root, a digest of the proof, the root that
    the received row leads to, and whether that is the right one.
    """
    received = leaf([F.col("received")[name] for name in fields])
    proofs = prove(docs.select("doc_id", "lang", leaf([F.col(name) for name in fields]).alias("leaf"), received.alias("received_leaf")), fan)
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), "")
    folded = fold(F.col("received_leaf"), F.col("steps"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
