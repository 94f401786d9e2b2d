"""Quality rules for documents, as a cascade that stops at the first failure."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and only when needed."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    """How many of ``# * $ % & | < >`` the text has."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words that lie in a run of ``window`` words which the text has twice or more.

    Runs are compared by 64-bit hashes.  Most texts have no equal ones, which a
    hash set shows; else they are sorted with their places, so that equal ones
    stand side by side.
    """
    ahead = lambda h, i: F.xxhash64(*(F.get(h, i + k) for k in range(window)))
    runs = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))),
                                 lambda _, i: ahead(h, i))
    placed = lambda k: F.sort_array(F.transform(
        k, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    twice = lambda r: F.sort_array(F.transform(
        F.filter(r, lambda x, i: x["run"].eqNullSafe(F.get(r, i - 1)["run"])
                 | x["run"].eqNullSafe(F.get(r, i + 1)["run"])), lambda x: x["at"]))
    covered = lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(window),
                                            F.coalesce(F.get(s, i + 1) - x, F.lit(window)))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    hashed = F.transform(words, lambda x: F.xxhash64(x))
    count = lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0).cast("long")).otherwise(
        _bind(placed(k), lambda r: _bind(twice(r), covered)))
    return _bind(hashed, lambda h: _bind(runs(h), count))


@dataclass(frozen=True)
class Rule:
    """``fails`` gets the text and its words and says whether the rule rejects them."""

    name: str
    fails: Callable[[Column, Column], Column]


def _share_of_upper(text: Column, words: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / F.greatest(word_chars(words), F.lit(1))


def _stuttered(words: Column) -> Column:
    """Words equal to the one before."""
    return F.size(F.filter(words, lambda x, i: x.eqNullSafe(F.get(words, i - 1))))


#: What the shape of a text says; none needs the two basic rules below.
SHAPE_RULES = (
    Rule("symbols", lambda text, words: 10 * symbols(text) > F.size(words)),
    Rule("shouting", lambda text, words: _share_of_upper(text, words) > 0.5),
    Rule("same_lines", lambda text, words: 2 * duplicate_lines(text) > F.size(F.split(text, "\n"))),
    Rule("stutter", lambda text, words: 10 * _stuttered(words) > 4 * F.size(words)),
    Rule("long_words", lambda text, words: word_chars(words) > 12 * F.size(words)),
)
BASIC_RULES = (
    Rule("few_words", lambda text, words: F.size(words) < 10),
    Rule("repeats", lambda text, words: 100 * repeated_words(words) > 20 * F.size(words)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 4000) -> list[Rule]:
    """Rules by how much they reject for the time they take, most first.

    Both are measured on about ``sample_rows`` random documents, which stay where
    they are read.  The time of a job that tests nothing is taken off, and the
    faster of two runs counts.  The order decides only how much work the cascade
    saves, never which documents pass.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    text = F.coalesce("text", F.lit("")).alias("text")
    sample = docs.select("text").sample(share, seed=1).select(text, words_of(text).alias("words")).persist()
    total = max(1, sample.count())

    def measure(fails: Callable[[Column, Column], Column]) -> tuple[float, int]:
        runs = []
        for _ in range(2):
            start = time.monotonic()
            failed = sample.where(fails(F.col("text"), F.col("words"))).count()
            runs.append((time.monotonic() - start, failed))
        return min(runs)

    idle, _ = measure(lambda text, words: F.size(words) < 0)
    gain = {}
    for rule in rules:
        seconds, failed = measure(rule.fails)
        gain[rule.name] = (failed + 0.5) / total / max(seconds - idle, 0.001)
    sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def judge(docs: DataFrame, rules: Sequence[Rule] = BASIC_RULES + SHAPE_RULES,
          sample_rows: int = 4000) -> DataFrame:
    """Add ``kept`` to ``docs``: whether no rule rejects the whole text.

    ``docs`` needs ``text``; other columns stay, but one called ``kept`` is
    replaced.  A null text counts as empty.  A rule is only evaluated where all
    before it have passed.  The verdict is one expression that splits a text
    once, also where Spark moves it into a filter.
    """
    docs, text = docs.drop("kept"), F.coalesce("text", F.lit(""))
    ordered = order_rules(docs, rules, sample_rows)

    def verdict(words: Column) -> Column:
        passed = F.lit(True)
        for rule in reversed(ordered):
            passed = F.when(rule.fails(text, words), False).otherwise(passed)
        return passed

    return docs.withColumn("kept", _bind(words_of(text), verdict))
