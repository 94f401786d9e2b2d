"""Find benchmark passages in documents with a prefix-filtered set join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.sizes import if_small
from meterflow.session import scratch_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def item_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all beyond ASCII, A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of every ``size`` consecutive words of the array column ``words``."""
    ahead = ", ".join(f"get({words}, i + {k})" for k in range(size))
    return F.expr(f"transform(sequence(0, size({words}) - {size}), i -> xxhash64({size}, {ahead}))")


def _windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """Different windows of all items: ``window``, ``words``, ``size`` and its ``items``."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              item_words(F.col("text")).alias("words"))
             .where("size(words) > 0"))
    cut = items.select("item_id", F.explode(F.expr(
        f"transform(sequence(0, greatest(size(words) - {window}, 0)), "
        f"i -> slice(words, i + 1, {window}))")).alias("words"))
    return (cut.groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64("words").alias("window"), "words", F.size("words").alias("size"),
                    F.least(F.size("words"), F.lit(shingle)).alias("k"), "items"))


def _key() -> list[Column]:
    """What tells texts apart: two hashes, 96 bits together."""
    return [F.xxhash64("text").alias("key"), F.crc32("text").alias("check")]


def _marks(docs: DataFrame, benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """``n_words``, ``n_hit`` and ``items`` of every text that holds a benchmark passage."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "contamination")
    _windows(benchmark, window, shingle).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    kinds = [r.k for r in windows.select("k").distinct().collect()]  # from 1 to shingle
    if not kinds:
        return spark.createDataFrame([], "key long, check long, n_words int, n_hit long, "
                                         "items array<string>")
    parts = reduce(DataFrame.unionByName, [
        windows.where(F.col("k") == k).select("window", "size", "k",
                                              F.posexplode(_shingles("words", k)).alias("at", "part"))
        for k in kinds])
    known = if_small(parts.select("part").distinct())

    text = docs.select(*_key(), item_words(F.col("text")).alias("words"))
    found = reduce(DataFrame.unionByName, [
        text.where(F.size("words") >= k)
        .select("key", "check", F.size("words").alias("n_words"),
                F.posexplode(_shingles("words", k)).alias("place", "part")).join(known, "part")
        for k in kinds])
    found.distinct().write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    often = found.groupBy("part").agg(F.count("*").alias("n"))
    rarest = (parts.join(often, "part", "left").groupBy("window", "size", "k").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "part")).alias("rare"))
        .select("window", "size", "k", "rare.at", "rare.part"))
    likely = (found.join(rarest, "part")
              .select("key", "check", "n_words", "window", "size", "k",
                      (F.col("place") - F.col("at")).alias("start"))
              .where("start >= 0 and start + size <= n_words"))
    held = (likely.join(parts.select("window", "at", "part"), "window")
            .withColumn("place", F.col("start") + F.col("at"))
            .join(found.select("key", "check", "place", "part"), ["key", "check", "place", "part"])
            .groupBy("key", "check", "n_words", "window", "size", "k", "start").agg(F.count("*").alias("n"))
            .where("n = size - k + 1"))
    held.select("key", "check", "n_words", "window", "size", "start").write.parquet(f"{folder}/held")
    held = spark.read.parquet(f"{folder}/held")

    hit = (held.select("key", "check", "n_words",
                       F.explode(F.expr("sequence(start, start + size - 1)")).alias("w"))
           .distinct().groupBy("key", "check", "n_words").agg(F.count("*").alias("n_hit")))
    items = (held.select("key", "check", "window").distinct()
             .join(windows.select("window", F.explode("items").alias("item")), "window")
             .groupBy("key", "check").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return hit.join(items, ["key", "check"], "left")  # items without an id leave no row


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  shingle: int = 5) -> DataFrame:
    """Count each document's words that lie in a passage of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored.  A passage is ``window`` consecutive words of an
    item, or a whole item that is shorter.

    Windows are sets of short shingles with places.  Shingles are ordered by how
    often they occur in all documents.  A document can only hold a window if it
    holds the window's rarest shingle, so that alone is joined; its place gives
    where the window would begin, and windows that reach over either end of the
    text are dropped.  What remains is verified shingle by shingle.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, and
    ``items``, the sorted ids (as strings) of items with a window in the text.
    Null texts and those without words have none.  Equal texts share one search,
    so repeated rows or ids do no harm; items without words match nothing.  Passages
    of items without an id count as hits, but ``items`` can't name them.
    """
    marks = _marks(docs, benchmark, window, shingle).drop("n_words")
    return (docs.select("doc_id", *_key(),
                        F.size(item_words(F.col("text"))).cast("long").alias("n_words"))
            .join(marks, ["key", "check"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                      shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    marks = _marks(docs, benchmark, window, shingle).where(
        is_contaminated(F.col("n_words"), F.col("n_hit")))
    bad = if_small(marks.select("key", "check")).alias("bad")
    own = docs.alias("own")
    key, check = F.xxhash64("own.text"), F.crc32("own.text")
    return own.join(bad, (key == F.col("bad.key")) & (check == F.col("bad.check")), "left_anti")


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether at least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
