"""Loaders that turn a folder of landed tables into the cleaned inputs the
operators take.  Each takes the session and the folder holding the
``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import profile
from meterflow.session import read_table, scratch_dir
from meterflow.sources.exports import load_consumption_exports
from meterflow.sources.settings import load_meter_settings
from meterflow.sources.weather import load_weather_responses


def readings(spark: SparkSession, base: str) -> DataFrame:
    return load_consumption_exports(read_table(spark, base, "consumption_exports"))


def written_readings(spark: SparkSession, base: str) -> DataFrame:
    """The readings written once, for jobs that go over them several times."""
    path = scratch_dir(spark, "readings")
    readings(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def devices(spark: SparkSession, base: str) -> DataFrame:
    return load_meter_settings(read_table(spark, base, "meter_settings"))


def weather(spark: SparkSession, base: str) -> DataFrame:
    return load_weather_responses(read_table(spark, base, "weather_responses"))


def daily(spark: SparkSession, base: str) -> DataFrame:
    return profile.daily_totals(readings(spark, base))


def weekly(spark: SparkSession, base: str) -> DataFrame:
    return profile.weekly_totals(daily(spark, base))


def holidays(spark: SparkSession, base: str) -> DataFrame:
    from meterflow.operators.features import holiday_calendar
    return holiday_calendar(readings(spark, base))


def written_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals written once, for jobs that go over them several times."""
    path = scratch_dir(spark, "daily")
    daily(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def holidays_of(days: DataFrame) -> DataFrame:
    """Holidays of the years in which daily totals have readings."""
    from meterflow.operators.features import holiday_calendar
    return holiday_calendar(days.where("n_obs > 0").select(days.day.alias("ts")))


def features(spark: SparkSession, base: str) -> DataFrame:
    """Forecast features of every meter day."""
    from meterflow.operators.features import lag_features
    days = written_daily(spark, base)
    return lag_features(days, holidays_of(days))


def intervals(spark: SparkSession, base: str) -> DataFrame:
    from meterflow.sources.logs import load_interval_logs
    return load_interval_logs(read_table(spark, base, "interval_logs"))
