"""Quality rules: a table of thresholds compiled into one projection.

``judged`` describes a text by counts and holds ratios of them to ``RULES``. It is
one expression of built-in functions, so it can stand in a projection or a
filter: no shuffle, no user function, nothing kept between rows. Adding a rule
is adding a line to the table.

A null or empty text has no words and fails. Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergewatch.llm.texts import ASCII_SPACE, text_or_empty

#: Words in a window; a window that a text holds twice is repeated.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "das", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "sie", "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "pour", "que", "qui", "un", "une",
    "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """``low <= count / of <= high``, where None leaves a side open and ``of`` None means 1."""

    count: str
    of: str | None
    low: float | None
    high: float | None


#: Bounds that prose in any of the languages above keeps.
RULES = (
    Rule("word_chars", "n_words", 2, 15),
    Rule("n_symbols", "n_words", None, 0.2),
    Rule("n_stop_words", None, 2, None),
    Rule("n_dup_lines", "n_lines", None, 0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text holds twice or more."""

    def equal(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    def covered(windows: Column) -> Column:
        by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        repeated = _let(
            by_hash,
            lambda s: F.filter(s, lambda x, k: equal(F.get(s, k - 1), x) | equal(F.get(s, k + 1), x)),
        )
        # In text order, a window adds the words up to the start of the next one.
        return F.aggregate(
            F.array_sort(F.transform(repeated, lambda x: x["start"])),
            F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda a, start: F.struct(
                (a["words"] + F.least(F.lit(WINDOW), start - a["last"])).alias("words"), start.alias("last")
            ),
            lambda a: a["words"],
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )
    repeats = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(repeats)


def measures(text: Column) -> Column:
    """Counts that describe a text, as one struct of longs."""
    text = text_or_empty(text)
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ASCII_SPACE + "+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counted(parts: Column) -> Column:
        text, words, lines = parts["text"], parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_stop_words": F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in counts.items()])

    return _let(F.struct(text.alias("text"), words.alias("words"), lines.alias("lines")), counted)


def compiled(rules: tuple[Rule, ...], counts: Column) -> Column:
    """One condition that holds where every rule does."""
    checks = [F.lit(True)]
    for rule in rules:
        count, of = counts[rule.count], counts[rule.of] if rule.of else F.lit(1)
        checks += [count >= of * rule.low] if rule.low is not None else []
        checks += [count <= of * rule.high] if rule.high is not None else []
    return reduce(and_, checks)


def judged(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of ``counts``, ``base_failed`` (too short, or too many words in repeated windows) and ``kept``."""

    def verdict(counts: Column) -> Column:
        repeated = 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        failed = (counts["n_words"] < MIN_WORDS) | repeated
        return F.struct(
            counts.alias("counts"), failed.alias("base_failed"), (~failed & compiled(rules, counts)).alias("kept")
        )

    return _let(measures(text), verdict)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass."""
    return docs.filter(judged(F.col(text_col))["kept"])
