"""Ordered-scan building blocks that stay balanced when one meter is huge.

A window partitioned by ``meter_id`` alone sends a whole meter to one task.
These helpers split each meter's series into time buckets (or fixed-size
blocks of positions), run the window inside the bucket, and stitch the
buckets together from small per-bucket summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def dense_index(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                bucket: Column, name: str = "_idx") -> DataFrame:
    """Add a 0-based position per key in ``order``.

    Rows are numbered inside each (key, bucket); each bucket is then shifted
    by the number of rows in the key's earlier buckets, taken from a summary
    with one row per bucket.  ``bucket`` must be monotone in ``order``.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(w) - 1)
    sizes = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wb = (Window.partitionBy(*keys).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(wb), F.lit(0)))
    return (b.join(sizes.select(*keys, "_bucket", "_off"), [*keys, "_bucket"])
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_off"))


def previous_value(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   bucket: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row per key in ``order``.

    Inside a bucket this is ``lag``; the first row of a bucket takes the last
    row of the key's nearest earlier bucket.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    b = b.withColumn(name, F.lag(value).over(w))
    last = (b.groupBy(*keys, "_bucket")
            .agg(F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last.v").over(wb).alias("_carry"))
    return (b.join(carry, [*keys, "_bucket"])
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_bucket", "_carry"))


def with_lags(df: DataFrame, keys: Sequence[str], idx: str, cols: Sequence[str],
              max_lag: int, block: int = 65536) -> DataFrame:
    """Add ``<col>_lag<k>`` for k = 1..max_lag over a dense 0-based ``idx``.

    Positions are cut into blocks of ``block`` rows; the last ``max_lag``
    rows of each block are copied into the next block as a halo, so every
    block computes its lags locally.  Halo rows are dropped afterwards.
    """
    if block < max_lag:
        raise ValueError("block must be at least max_lag")
    keys = list(keys)
    blk = F.floor(F.col(idx) / block)
    main = df.withColumn("_blk", blk).withColumn("_halo", F.lit(False))
    halo = (df.where(F.pmod(F.col(idx), F.lit(block)) >= block - max_lag)
            .withColumn("_blk", blk + 1).withColumn("_halo", F.lit(True)))
    both = main.unionByName(halo)
    w = Window.partitionBy(*keys, "_blk").orderBy(idx)
    for c in cols:
        for k in range(1, max_lag + 1):
            lagged = F.lag(c, k).over(w)
            lag_idx = F.lag(idx, k).over(w)
            both = both.withColumn(f"{c}_lag{k}",
                                   F.when(lag_idx == F.col(idx) - k, lagged))
    return both.where(~F.col("_halo")).drop("_blk", "_halo")


def autocorrelation(series: DataFrame, keys: Sequence[str], order: str, value: str,
                    max_lag: int, bucket: Column) -> DataFrame:
    """Sample autocorrelation per key for lags 0..min(max_lag, n - 1).

    r(k) = sum_{t>=k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2 with one mean
    m per key.  Null for every lag of a constant series.
    """
    keys = list(keys)
    stats = series.groupBy(*keys).agg(F.avg(value).alias("_m"), F.count(F.lit(1)).alias("_n"),
                                      F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    indexed = dense_index(series.select(*keys, order, value), keys, [order], bucket)
    centered = (indexed.join(stats.select(*keys, "_m"), keys)
                .withColumn("_c", F.col(value) - F.col("_m")).select(*keys, "_idx", "_c"))
    lagged = with_lags(centered, keys, "_idx", ["_c"], max_lag)
    sums = [F.sum(F.col("_c") * F.col("_c")).alias("s0")]
    sums += [F.sum(F.col("_c") * F.col(f"_c_lag{k}")).alias(f"s{k}") for k in range(1, max_lag + 1)]
    agg = lagged.groupBy(*keys).agg(*sums).join(stats, keys)
    pairs = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("s"))
                      for k in range(0, max_lag + 1)])
    out = agg.select(*keys, "_n", "_lo", "_hi", "s0", F.inline(pairs))
    constant = F.col("_lo") == F.col("_hi")
    return (out.where(F.col("lag") <= F.col("_n") - 1)
            .select(*keys, F.col("lag").cast("int").alias("lag"),
                    F.when(constant, F.lit(None).cast("double"))
                    .otherwise(F.coalesce(F.col("s"), F.lit(0.0)) / F.col("s0")).alias("acf")))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this and all earlier rows per key.

    Summed inside each (key, bucket), then shifted by the totals of the key's
    earlier buckets, taken from a summary with one row per bucket.
    ``bucket`` must be monotone in ``order``.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn(name, F.sum(value).over(w))
    sums = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_s"))
    wb = (Window.partitionBy(*keys).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.withColumn("_off", F.coalesce(F.sum("_s").over(wb), F.lit(0)))
    return (b.join(sums.select(*keys, "_bucket", "_off"), [*keys, "_bucket"])
            .withColumn(name, F.col(name) + F.col("_off"))
            .drop("_bucket", "_off"))


def carry_forward(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row per key.

    Filled inside each (key, bucket); rows before the first non-null value of
    their bucket take the last non-null value of the key's earlier buckets.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn(name, F.last(value, ignorenulls=True).over(w))
    # A bucket without any value still passes on that of an earlier one.
    known = F.when(F.col(value).isNotNull(), F.col(order))
    last = b.groupBy(*keys, "_bucket").agg(F.max_by(F.col(value), known).alias("_v"))
    wb = (Window.partitionBy(*keys).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = last.select(*keys, "_bucket", F.last("_v", ignorenulls=True).over(wb).alias("_carry"))
    return (b.join(carry, [*keys, "_bucket"], "left")
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_bucket", "_carry"))


def next_value(df: DataFrame, keys: Sequence[str], order: str, value: str,
               bucket: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row per key in ``order``.

    Inside a bucket this is ``lead``; the last row of a bucket takes the
    first row of the key's nearest later bucket.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    b = b.withColumn(name, F.lead(value).over(w))
    first = (b.groupBy(*keys, "_bucket")
             .agg(F.min(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_first")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry = first.select(*keys, "_bucket", F.lead("_first.v").over(wb).alias("_carry"))
    return (b.join(carry, [*keys, "_bucket"])
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_bucket", "_carry"))


def neighbours(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
               before: str, after: str) -> DataFrame:
    """Add ``before`` and ``after``: ``order`` of the previous and the next row per key.

    As ``previous_value`` and ``next_value``, with one window and one join for both.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    b = b.withColumn(before, F.lag(order).over(w)).withColumn(after, F.lead(order).over(w))
    ends = b.groupBy(*keys, "_bucket").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    ends = ends.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_left"),
                       F.lead("_first").over(wb).alias("_right"))
    return (b.join(ends, [*keys, "_bucket"])
            .withColumn(before, F.coalesce(before, "_left")).withColumn(after, F.coalesce(after, "_right"))
            .drop("_bucket", "_left", "_right"))
