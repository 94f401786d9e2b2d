"""Model-search history jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.operators import trials as T
from meterflow.session import read_table, scratch_dir


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trial_history")


def winners(spark: SparkSession, base: str) -> DataFrame:
    return T.best_trials(_history(spark, base))


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return T.trial_leaderboard(T.best_trials(_history(spark, base)))


def exported(spark: SparkSession, base: str) -> DataFrame:
    """Write leaderboard and all-trials tables of a stored history.

    The trials of the last day are appended to those stored before, repeats kept.
    """
    out = scratch_dir(spark, "trials")
    trials = _history(spark, base)
    last_day = trials.agg(F.unix_micros(F.date_trunc("day", F.max("started_at")))).first()[0]
    new = F.coalesce(F.unix_micros("started_at") >= F.lit(last_day), F.lit(False))
    for part in (~new, new):
        trials.where(part).write.mode("append").parquet(out + "/history")
    T.export_study_results(spark.read.parquet(out + "/history"), out + "/leaderboard", out + "/all_trials")
    return spark.read.parquet(out + "/all_trials")
