"""Passages that repeat themselves over and over, found on a compressed text.

A run is a stretch of words with period ``q``: words ``q`` apart are equal, no
smaller number does it, and no neighbouring word extends it. Runs count from
``MIN_WORDS`` words and ``MIN_PERIODS`` periods on. Collapsing a text keeps the
first period of each run.

Each text is worked on as follows, so that a passage that occurs many times is
looked at once:

1. Re-Pair writes the text as a grammar: the most frequent pair of neighbours
   becomes a symbol of its own, until no pair occurs twice. What is left is
   paired up as well, so that the grammar is a tree over the text.
2. Every border between two words lies between the two halves of one symbol. For
   each symbol, the runs that cross its border are found from common prefixes and
   suffixes of its halves.
3. They are copied to all places where the symbol occurs. Of overlapping runs with
   one period only the longest is a run of the text; others are its parts.

Few texts repeat enough for this to matter. All ``WINDOW`` consecutive words of a
run occur at least twice, so the text is first cut to the stretches where that
holds, which loses no run.

Null and empty texts have no words and no runs. Repeated rows get the same answer.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
#: A run of at least 24 words and 3 periods holds each of its windows of up to 9 words twice.
WINDOW = 8

RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def repetitive_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Start and end of all stretches of ``MIN_WORDS`` or more in which every window of words occurs twice in the text."""
    if len(words) < MIN_WORDS:
        return []
    value = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step in (1, 2, 4):  # windows of 2, 4 and 8 words; the hash wraps around
        value = value[:-step] * np.uint64(0x9E3779B97F4A7C15) + (value[step:] ^ value[step:] >> np.uint64(29))
    order = np.argsort(value)
    equal = value[order[1:]] == value[order[:-1]]
    if not equal.any():
        return []
    repeated = np.zeros(len(value) + 2, np.int8)
    repeated[order[1:][equal] + 1] = repeated[order[:-1][equal] + 1] = 1
    edges = np.diff(repeated)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + WINDOW - 1
    return [(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if b - a >= MIN_WORDS]


def re_pair(text: list[int]) -> tuple[list[tuple[int, int]], list[int]]:
    """A grammar for ``text``, whose words are numbered from 0: the halves of each new symbol, and what is left.

    New symbols are numbered on from the largest word. Of equally frequent
    pairs the one that came up first is replaced, which keeps the grammar flat.
    """
    symbols, size = list(text), len(text)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i in range(size - 1):
        places[symbols[i], symbols[i + 1]].append(i)
    turn = count()
    queue = [(-len(found), next(turn), pair) for pair, found in places.items() if len(found) > 1]
    heapify(queue)
    halves, first = [], max(text, default=-1) + 1
    while queue:
        expected, _, pair = heappop(queue)
        there, end = [], -1
        for i in sorted(places.pop(pair, ())):
            # Places may have changed since they were noted, and must not overlap.
            if i >= end and symbols[i] == pair[0] and after[i] < size and symbols[after[i]] == pair[1]:
                there.append(i)
                end = after[i] + 1
        if len(there) < 2:
            continue
        if queue and -len(there) > queue[0][0] and len(there) < -expected:
            places[pair] = there
            heappush(queue, (-len(there), next(turn), pair))
            continue
        new = first + len(halves)
        halves.append(pair)
        touched = set()
        for i in there:
            gone = after[i]
            symbols[i], symbols[gone] = new, -1
            after[i] = after[gone]
            if after[i] < size:
                before[after[i]] = i
                places[new, symbols[after[i]]].append(i)
                touched.add((new, symbols[after[i]]))
            if before[i] >= 0:
                places[symbols[before[i]], new].append(before[i])
                touched.add((symbols[before[i]], new))
        for pair in touched:
            if len(places[pair]) > 1:
                heappush(queue, (-len(places[pair]), next(turn), pair))
    return halves, [symbol for symbol in symbols if symbol >= 0]


def common_prefixes(text: list[int]) -> np.ndarray:
    """How far the text from each position on agrees with its beginning."""
    size = len(text)
    found = [size] * size
    left = right = 0  # the piece seen so far that reaches farthest and equals a beginning
    for i in range(1, size):
        n = min(right - i, found[i - left]) if i < right else 0
        while i + n < size and text[n] == text[i + n]:
            n += 1
        if i + n > right:
            left, right = i, i + n
        found[i] = n
    return np.array(found, np.int64)


def crossing_runs(text: list[int], border: int) -> np.ndarray:
    """Start, end and period of the runs of ``text`` with words on both sides of ``border``.

    A run that long has a whole period right after the border or right before
    it, so comparing the text with itself one period on, from there, finds it.
    """
    size = len(text)
    periods = np.arange(1, size // MIN_PERIODS + 1)
    behind, ahead = text[:border][::-1], text[border:]
    forward = common_prefixes([*ahead, -1, *text])
    backward = common_prefixes([*behind, -1, *text[::-1]])
    spans = []
    after = periods[periods <= len(ahead)]
    spans.append((border - backward[len(behind) + 1 + len(ahead) - after], border + after + forward[after], after))
    prior = periods[periods <= border]
    spans.append((border - prior - backward[prior], border + forward[len(ahead) + 1 + border - prior], prior))
    start, end, period = np.concatenate([np.stack(span) for span in spans], axis=1)
    long = (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)) & (start < border) & (end > border)
    return np.stack([start, end, period])[:, long].T


def longest(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) that are no part of another with their period, each with its smallest period only."""
    kept: dict[tuple[int, int], int] = {}
    last = (0, 0)  # period and end of the last run kept
    for start, end, period in sorted(set(runs), key=lambda run: (run[2], run[0], -run[1])):
        if period != last[0] or end > last[1]:
            last = (period, end)
            kept.setdefault((start, end), period)
    return sorted((start, end, period) for (start, end), period in kept.items())


def runs_of(text: list[int]) -> list[tuple[int, int, int]]:
    """Start, end and period of all runs of a text of numbered words."""
    halves, rest = re_pair(text)
    first = max(text, default=-1) + 1
    while len(rest) > 1:
        pairs = list(zip(rest[::2], rest[1::2], strict=False))
        rest = [*range(first + len(halves), first + len(halves) + len(pairs)), *rest[2 * len(pairs) :]]
        halves += pairs
    sizes = [1] * first
    for a, b in halves:
        sizes.append(sizes[a] + sizes[b])
    places: dict[int, list[int]] = defaultdict(list)
    places[first + len(halves) - 1] = [0]
    runs = []
    for symbol in range(len(sizes) - 1, first - 1, -1):
        own = places.pop(symbol, None)
        if own and sizes[symbol] >= MIN_WORDS:
            a, b = halves[symbol - first]
            places[a] += own
            places[b] += [place + sizes[a] for place in own]
            found = longest(map(tuple, crossing_runs(text[own[0] : own[0] + sizes[symbol]], sizes[a]).tolist()))
            runs += [(place + start, place + end, period) for start, end, period in found for place in own]
    return longest(runs)


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, end and period of all runs of a text."""
    runs = []
    for start, end in repetitive_stretches(words):
        number: dict[bytes, int] = {}
        found = runs_of([number.setdefault(word, len(number)) for word in words[start:end]])
        runs += [(start + a, start + b, period) for a, b, period in found]
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, end, period in runs:
        dropped[start + period] += 1
        dropped[end] -= 1
    return [word for word, drop in zip(words, np.cumsum(dropped).tolist(), strict=False) if not drop]


def repetitions(text: Column) -> Column:
    """Struct of ``runs`` (start, length, period, in order) and ``collapsed``, the words left with one space between them."""

    @F.arrow_udf("struct<runs array<struct<start long, length long, period long>>, collapsed string>")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for value in texts:
            words = value.as_buffer().to_pybytes().split() if value.is_valid else []
            own = find_runs(words)
            runs.append([{"start": start, "length": end - start, "period": period} for start, end, period in own])
            collapsed.append(b" ".join(collapse(words, own)))
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return found(text)


def strongest(runs: Column) -> Column:
    """Of ``runs`` in order, the first with the most periods; null if there are none."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")

    def stronger(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, none, stronger)


def summarize(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", repetitions(F.col("text")).alias("found")).select("doc_id", "found.*", strongest(F.col("found.runs")).alias("best"))
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
