"""Profiling queries over a folder of landed tables, one per output table.

Each function takes ``(spark, base)`` where ``base`` holds the landed
Parquet tables, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import alerts, profile
from meterflow.operators.dynamics import seasonal_decomposition, stationarity_report
from meterflow.operators.gaps import reading_gap_periods
from meterflow.plans import inputs
from meterflow.session import read_table, scratch_dir
from meterflow.sources import export_files as files_src
from meterflow.sources import exports as ex


def consumption_readings(spark: SparkSession, base: str) -> DataFrame:
    """Write the readings table and the quarantine; return the readings."""
    out, bad = scratch_dir(spark, "readings"), scratch_dir(spark, "export-quarantine")
    ex.write_readings(read_table(spark, base, "consumption_exports"), out, bad)
    return spark.read.parquet(out)


def weather_days(spark: SparkSession, base: str) -> DataFrame:
    """Write the weather table; return it."""
    out = scratch_dir(spark, "weather")
    inputs.weather(spark, base).write.parquet(out)
    return spark.read.parquet(out)


def device_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the device table (no credentials are ever parsed); return it."""
    out = scratch_dir(spark, "devices")
    inputs.devices(spark, base).write.parquet(out)
    return spark.read.parquet(out)


def daily_consumption(spark: SparkSession, base: str) -> DataFrame:
    return inputs.daily(spark, base)


def weekly_consumption(spark: SparkSession, base: str) -> DataFrame:
    return inputs.weekly(spark, base)


def weekly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Write the profile table and return it."""
    out = scratch_dir(spark, "weekly-profile")
    profile.weekly_usage_profile(inputs.weekly(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def weekday_week_grid(spark: SparkSession, base: str) -> DataFrame:
    return profile.weekday_week_pivot(inputs.readings(spark, base))


def weekday_boxes(spark: SparkSession, base: str) -> DataFrame:
    return profile.weekday_box_stats(inputs.written_readings(spark, base))


def weekday_boxes_approx(spark: SparkSession, base: str) -> DataFrame:
    return profile.weekday_box_stats(inputs.readings(spark, base), approx_accuracy=1000)


def weekly_boxes(spark: SparkSession, base: str) -> DataFrame:
    return profile.weekly_box_stats(inputs.weekly(spark, base))


def reading_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_histogram(inputs.written_readings(spark, base))


def extent(spark: SparkSession, base: str) -> DataFrame:
    return profile.series_extent(inputs.readings(spark, base))


def plotted_points(spark: SparkSession, base: str) -> DataFrame:
    return ex.series_points(read_table(spark, base, "consumption_exports"))


def cadence(spark: SparkSession, base: str) -> DataFrame:
    return profile.reading_cadence(inputs.written_readings(spark, base))


def readings_of_2023(spark: SparkSession, base: str) -> DataFrame:
    return profile.year_slice(inputs.readings(spark, base), 2023)


def raw_autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    return profile.autocorrelation_raw(inputs.written_readings(spark, base))


def weekly_autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    return profile.autocorrelation_weekly(inputs.weekly(spark, base))


def daily_weather(spark: SparkSession, base: str) -> DataFrame:
    return profile.daily_with_weather(inputs.daily(spark, base), inputs.devices(spark, base),
                                      inputs.weather(spark, base))


def weather_matrix(spark: SparkSession, base: str) -> DataFrame:
    return profile.weather_correlation(daily_weather(spark, base))


def site_utility_daily(spark: SparkSession, base: str) -> DataFrame:
    return profile.site_kind_daily_totals(inputs.readings(spark, base), inputs.devices(spark, base))


def site_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    return profile.site_weather_sensitivity(site_utility_daily(spark, base), inputs.weather(spark, base))


def completeness(spark: SparkSession, base: str) -> DataFrame:
    return profile.meter_completeness(inputs.daily(spark, base))


def duplicate_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return ex.export_duplicate_conflicts(read_table(spark, base, "consumption_exports"))


def reading_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return profile.approx_reading_quantiles(inputs.readings(spark, base))


def profile_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole profile run: parse the exports once, write the readings and
    the daily and weekly tables, then every profile table from them.

    Later tables read the written ones, so no step recomputes the parse.
    Returns one row per table written, with its location and row count.
    """
    folder = scratch_dir(spark, "profile")
    written = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.parquet(path)
        written[name] = path
        return spark.read.parquet(path)

    written["readings"] = f"{folder}/readings"
    ex.write_readings(read_table(spark, base, "consumption_exports"), written["readings"],
                      f"{folder}/quarantine")
    readings = spark.read.parquet(written["readings"])
    devices = save("devices", inputs.devices(spark, base))
    weather = save("weather", inputs.weather(spark, base))
    daily = save("daily_totals", profile.daily_totals(readings))
    weekly = save("weekly_totals", profile.weekly_totals(daily))
    save("weekly_usage_profile", profile.weekly_usage_profile(weekly))
    save("weekday_week_pivot", profile.weekday_week_pivot(readings))
    save("weekday_box_stats", profile.weekday_box_stats(readings))
    save("weekly_box_stats", profile.weekly_box_stats(weekly))
    save("value_histogram", profile.value_histogram(readings))
    save("series_extent", profile.series_extent(readings))
    save("reading_cadence", profile.reading_cadence(readings))
    save("autocorrelation_raw", profile.autocorrelation_raw(readings))
    save("autocorrelation_weekly", profile.autocorrelation_weekly(weekly))
    dww = save("daily_with_weather", profile.daily_with_weather(daily, devices, weather))
    save("weather_correlation", profile.weather_correlation(dww))
    save("meter_completeness", profile.meter_completeness(daily))
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(counts, "table string, path string, rows long")


def imported_files(spark: SparkSession, base: str) -> DataFrame:
    """Import whole export files: write the readings, the rejected lines and a report per file."""
    folder = scratch_dir(spark, "import")
    files = read_table(spark, base, "export_files")
    files_src.parse_export_files(files).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    lines.where("reason is not null").select("path", "line_no", "reason", "line").write.parquet(
        f"{folder}/quarantine")
    files_src.file_report(files, lines).write.parquet(f"{folder}/report")
    files_src.readings_of_files(lines).write.parquet(f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")


def gap_periods(spark: SparkSession, base: str) -> DataFrame:
    return reading_gap_periods(inputs.written_readings(spark, base))


def decomposed_days(spark: SparkSession, base: str) -> DataFrame:
    return seasonal_decomposition(inputs.daily(spark, base))


def stationarity(spark: SparkSession, base: str) -> DataFrame:
    return stationarity_report(inputs.daily(spark, base))


def _saved(rows: DataFrame, label: str) -> DataFrame:
    path = scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def leaks(spark: SparkSession, base: str) -> DataFrame:
    """Write the table of periods in which a meter never stood still; return it."""
    return _saved(alerts.find_leaks(inputs.written_readings(spark, base)), "leaks")


def unusual_days(spark: SparkSession, base: str) -> DataFrame:
    """Write the table of days with unusual consumption; return it."""
    days = inputs.written_daily(spark, base)
    return _saved(alerts.unusual_days(days, inputs.holidays_of(days)), "unusual-days")


def year_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Write the table that compares each month with the year before; return it."""
    return _saved(profile.compare_consumption_years(inputs.daily(spark, base), inputs.devices(spark, base)),
                  "year-comparison")
