"""Deal documents to shards of near-equal size with a histogram sort."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterflow.session import scratch_dir

#: A key has this many bits: from the text's hash, then from the document's.
KEY_BITS, TEXT_BITS = 62, 42
_STEP = 6


def shard_by_size(docs: DataFrame, shards: int = 8, tolerance: float = 0.002,
                  ranges: int = 4096) -> DataFrame:
    """Deal documents to ``shards`` shards whose bytes are near equal.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A
    document's size is its text in UTF-8 plus one, a null text having no bytes.
    Keys are hashes of texts, so equal texts follow each other and mostly share
    a shard; where a group is too large for that, it is cut by ``doc_id``.

    The key space is cut into ranges, whose exact rows and bytes are counted in
    all partitions.  Ranges that hold a wanted boundary too coarsely, or too much
    for one task, are cut finer and counted again, until each boundary lies
    within ``tolerance`` of a shard's size.  Then rows are exchanged once.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, its place in the shard from 0 without gaps.  Copies of
    a row stay together, each with a slot of its own.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "shard-keys")
    low = KEY_BITS - TEXT_BITS
    text = F.coalesce("text", F.lit(""))
    key = (F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS), low)
           .bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - low)))
    docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text).alias("text_crc32"), key.alias("key")).write.parquet(folder)
    keyed = spark.read.parquet(folder)

    cuts = _count_ranges(spark, keyed, shards, tolerance, ranges)
    total = sum(c["bytes"] for c in cuts)
    rows = below = shard = first = 0
    for c in cuts:  # a shard begins at the boundary next to its share
        while shard < shards - 1 and below + c["bytes"] / 2 > total * (shard + 1) / shards:
            shard, first = shard + 1, rows
        c.update(shard=shard, before=rows - first, coarse=c["low"] >> (KEY_BITS - 2 * _STEP))
        rows, below = rows + c["rows"], below + c["bytes"]
    table = _table(spark, cuts, "coarse long, low long, high long, shard int, before long")
    # At most a few thousand ranges, whatever the input.
    dealt = keyed.withColumn("coarse", F.shiftright("key", KEY_BITS - 2 * _STEP)).join(
        F.broadcast(table), "coarse").where("key >= low and key < high")
    place = Window.partitionBy("low").orderBy("key", "doc_id", "text_crc32")
    return dealt.select("doc_id", "size", "text_crc32", "shard",
                        (F.col("before") + F.row_number().over(place) - 1).alias("slot"))


def _count_ranges(spark: SparkSession, keyed: DataFrame, shards: int, tolerance: float,
                  ranges: int) -> list[dict]:
    """Ranges of keys in order, each with its exact ``rows`` and ``bytes``."""
    width = KEY_BITS - 2 * _STEP
    slot = F.shiftright("key", width).alias("slot")
    counted = keyed.groupBy(slot).agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    cuts = [{"low": r.slot << width, "high": (r.slot + 1) << width, "rows": r.rows, "bytes": r.bytes}
            for r in counted.collect()]
    total = sum(c["bytes"] for c in cuts)
    most = sum(c["rows"] for c in cuts) * 4 / ranges
    while True:
        cuts.sort(key=lambda c: c["low"])
        coarse, below = [], 0
        for c in cuts:
            share = below * shards / total, (below + c["bytes"]) * shards / total
            astride = any(share[0] + tolerance < k < share[1] - tolerance for k in range(1, shards))
            if (astride or c["rows"] > max(most, 1000)) and c["high"] - c["low"] > 1:
                coarse.append(c)
            below += c["bytes"]
        if not coarse:
            return cuts
        for c in coarse:
            c["step"] = max(1, (c["high"] - c["low"]) >> _STEP)
            c["coarse"] = c["low"] >> (KEY_BITS - 2 * _STEP)
        table = _table(spark, coarse, "coarse long, low long, high long, step long")
        finer = (keyed.withColumn("coarse", F.shiftright("key", KEY_BITS - 2 * _STEP))
                 .join(F.broadcast(table), "coarse").where("key >= low and key < high")
                 .withColumn("low", F.expr("low + (key - low) div step * step"))
                 .groupBy("low", "step").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")))
        cuts = [c for c in cuts if c not in coarse] + [
            {"low": r.low, "high": r.low + r.step, "rows": r.rows, "bytes": r.bytes}
            for r in finer.collect()]


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from the driver, made without Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema.replace(' ', ':')}>>"
                             .replace(",:", ","))))
