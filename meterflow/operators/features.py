"""Forecast features per meter day: calendar codes, holidays, occupancy,
21 daily lags, the date split, the seven candidate input vectors, training-
only standardization and the last-value baseline.

Daily series are bounded by the calendar (one row per meter and day), so a
window over one meter's days is small whatever the raw data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from meterflow.functions import calendar as cal
from meterflow.functions.stats import forecast_metrics

N_LAGS = 21
CUT1 = dt.date(2022, 1, 1)
CUT2 = dt.date(2023, 1, 1)
LAG_COLS = [f"lag_{k}" for k in range(1, N_LAGS + 1)]
CODE_COLS = ["holiday", "occupancy", "weekday_code"]
MODEL_COLS = ["value", *LAG_COLS, *CODE_COLS]


def _lags(a: int, b: int) -> list[str]:
    return [f"lag_{k}" for k in range(a, b + 1)]


# Candidate input vectors, in order: lag windows of one, two and three weeks,
# then two weeks of lags with each calendar code and with all three.
FEATURE_SETS = {
    1: _lags(1, 7),
    2: _lags(1, 14),
    3: _lags(1, 21),
    4: ["holiday", *_lags(1, 14)],
    5: ["occupancy", *_lags(1, 14)],
    6: ["weekday_code", *_lags(1, 14)],
    7: ["holiday", "occupancy", "weekday_code", *_lags(1, 14)],
}


class NonFiniteFeaturesError(ValueError):
    """Raised in strict mode when model inputs hold null, NaN or infinity."""


def calendar_columns(daily: DataFrame) -> DataFrame:
    d = F.col("day")
    return daily.select("meter_id", "day", F.weekofyear(d).cast("int").alias("iso_week"),
                        F.month(d).cast("int").alias("month"),
                        cal.weekday_name(d).alias("weekday_name"),
                        cal.weekday_code(d).cast("int").alias("weekday_code"))


def holiday_calendar(readings: DataFrame) -> DataFrame:
    """Holiday dates of every year present in the readings."""
    years = readings.select(F.year("ts").alias("year")).distinct()
    return cal.holiday_dates(years).select("day", F.col("year").cast("int"))


def with_calendar_codes(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """``daily`` with the holiday flag, occupancy class and weekday code of each day.

    The holiday table holds a few dates a year, so it is joined as a small
    broadcast side.
    """
    h = F.broadcast(holidays.select("day").distinct().withColumn("_h", F.lit(1)))
    is_h = F.col("_h").isNotNull()
    return (daily.join(h, "day", "left")
            .withColumn("holiday", is_h.cast("int"))
            .withColumn("occupancy", cal.occupancy_class(F.col("day"), is_h).cast("int"))
            .withColumn("weekday_code", cal.weekday_code(F.col("day")).cast("int")).drop("_h"))


def occupancy_classes(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday flag and occupancy class of every meter day."""
    return with_calendar_codes(daily, holidays).select("meter_id", "day", "holiday", "occupancy")


def lag_features(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Target, its 21 previous daily values and three calendar codes.

    The first 21 days of each meter lack a full set of lags and are dropped.
    """
    w = Window.partitionBy("meter_id").orderBy("day")
    lags = [F.lag("value", k).over(w).alias(f"lag_{k}") for k in range(1, N_LAGS + 1)]
    full = with_calendar_codes(daily.select("meter_id", "day", "value"), holidays).select(
        "meter_id", "day", "value", *lags, *CODE_COLS, F.row_number().over(w).alias("_rn"))
    return full.where(F.col("_rn") > N_LAGS).select("meter_id", "day", "value", *LAG_COLS, *CODE_COLS)


def feature_finite_report(features: DataFrame, strict: bool = False) -> DataFrame:
    """Null, NaN and infinite cell counts of the model inputs per meter."""
    def count_if(pred):
        return sum((F.when(pred(F.col(c)), 1).otherwise(0) for c in MODEL_COLS), F.lit(0))

    def is_nan(c):
        return F.isnan(c.cast("double"))

    def is_inf(c):
        return F.abs(c.cast("double")) == F.lit(float("inf"))

    rep = (features.groupBy("meter_id")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.sum(count_if(lambda c: c.isNull())).cast("long").alias("null_cells"),
                F.sum(count_if(is_nan)).cast("long").alias("nan_cells"),
                F.sum(count_if(is_inf)).cast("long").alias("inf_cells")))
    if strict:
        bad = rep.where((F.col("null_cells") > 0) | (F.col("nan_cells") > 0) | (F.col("inf_cells") > 0))
        if bad.limit(1).count():
            raise NonFiniteFeaturesError("model inputs hold null, NaN or infinite values")
    return rep


def split_of(day, cut1: dt.date = CUT1, cut2: dt.date = CUT2):
    return (F.when(day <= F.lit(cut1), "train").when(day <= F.lit(cut2), "validation")
            .otherwise("test"))


def split_assignment(features: DataFrame, cut1: dt.date = CUT1, cut2: dt.date = CUT2) -> DataFrame:
    return features.select("meter_id", "day", split_of(F.col("day"), cut1, cut2).alias("split"))


def with_split(features: DataFrame, cut1: dt.date = CUT1, cut2: dt.date = CUT2) -> DataFrame:
    return features.withColumn("split", split_of(F.col("day"), cut1, cut2))


def feature_set_vectors(features: DataFrame, cut1: dt.date = CUT1, cut2: dt.date = CUT2) -> DataFrame:
    """Seven rows per feature row: the candidate input vector ``x`` and ``y``."""
    sets = F.array(*[F.struct(F.lit(k).alias("feature_set"),
                              F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))
                     for k, cols in FEATURE_SETS.items()])
    return (with_split(features, cut1, cut2)
            .select("meter_id", "day", "split", F.col("value").alias("y"), F.inline(sets))
            .select("meter_id", "day", "split", F.col("feature_set").cast("int"), "x", "y"))


def training_statistics(features_split: DataFrame) -> DataFrame:
    """Per meter mean and population deviation (0 replaced by 1) of every
    model column over the meter's train rows only."""
    train = features_split.where(F.col("split") == "train")
    aggs = []
    for c in MODEL_COLS:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"{c}_mean"))
        aggs.append(F.stddev_pop(F.col(c).cast("double")).alias(f"{c}_sd0"))
    st = train.groupBy("meter_id").agg(*aggs)
    return st.select("meter_id", *[F.col(f"{c}_mean") for c in MODEL_COLS],
                     *[F.when(F.col(f"{c}_sd0") == 0, 1.0).otherwise(F.col(f"{c}_sd0")).alias(f"{c}_sd")
                       for c in MODEL_COLS])


def standardized_features(features: DataFrame, cut1: dt.date = CUT1, cut2: dt.date = CUT2) -> DataFrame:
    """Z-scores of every model column with each meter's training statistics."""
    fs = with_split(features, cut1, cut2)
    st = training_statistics(fs)
    j = fs.join(st, "meter_id", "left")
    return j.select("meter_id", "day", "split",
                    *[((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_sd")).alias(f"{c}_z")
                      for c in MODEL_COLS])


def last_value_baseline_metrics(features: DataFrame, cut1: dt.date = CUT1,
                                cut2: dt.date = CUT2) -> DataFrame:
    """Metrics of predicting each day by the previous day, per meter and split."""
    fs = with_split(features, cut1, cut2)
    return (fs.groupBy("meter_id", "split")
            .agg(*forecast_metrics(F.col("value"), F.col("lag_1")))
            .select("meter_id", "split", "n", "mape", "r2", "rmse", "zero_actuals"))


def occupancy_usage_profile(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean daily use per occupancy class relative to the meter's overall mean."""
    occ = occupancy_classes(daily, holidays)
    d = daily.where(F.col("n_obs") > 0).join(occ, ["meter_id", "day"])
    overall = d.groupBy("meter_id").agg(F.avg("value").alias("_all"))
    per = d.groupBy("meter_id", "occupancy").agg(F.count(F.lit(1)).alias("n_days"),
                                                 F.avg("value").alias("mean_value"))
    return (per.join(overall, "meter_id")
            .select("meter_id", "occupancy", "n_days", "mean_value",
                    F.when(F.col("_all") != 0, F.col("mean_value") / F.col("_all")).alias("ratio")))
