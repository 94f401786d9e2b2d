"""Consumption export rows: parse, quarantine, and pick one reading per time.

Rows land as the lines of semicolon CSV exports, one file per meter and
month.  Dates are day-first local wall times, values use a decimal comma.
Re-exports repeat days with revised values and some files land twice, so the
latest export wins for each meter and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meterflow.session import scratch_dir

# Day-first date patterns: with a time of day first, then a bare date.
DATE_TIME_PATTERN = "d/M/yyyy H:m:s"
DATE_PATTERN = "d/M/yyyy"
# Spark's parsers take more: three-digit days, and numbers that end in f or d.
DATE_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}:\d{2})?$"
NUMBER_SHAPE = r"^[+-]?(\d+([.,]\d*)?|[.,]\d+)([eE][+-]?\d+)?$"


class BadDatesError(ValueError):
    """Raised in strict mode when an export row has an unparsable date."""


def parse_export_rows(exports: DataFrame) -> DataFrame:
    """Every export row with its parsed ``ts``/``value`` and a ``reason``.

    ``reason`` is null for accepted rows, else ``bad_date`` or ``bad_value``.
    """
    d = F.trim(F.col("date_text"))
    d = F.when(d.rlike(DATE_SHAPE), d)
    v = F.trim(F.col("value_text"))
    v = F.when(v.rlike(NUMBER_SHAPE), v)
    # a text with a space can only match the date-time pattern, one without
    # only the date pattern, so each row is parsed once
    ts = F.when(d.contains(" "), F.try_to_timestamp(d, F.lit(DATE_TIME_PATTERN))) \
        .otherwise(F.try_to_timestamp(d, F.lit(DATE_PATTERN))).cast("timestamp_ntz")
    num = F.regexp_replace(v, ",", ".").try_cast("double")
    # Made by a generator, the parsed columns aren't worked out again for each filter on them.
    parsed = exports.select("*", F.inline(F.array(F.struct(ts.alias("ts"), num.alias("value")))))
    value = F.col("value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return (parsed
            .withColumn("value", F.when(finite, value))
            .withColumn("reason", F.when(F.col("ts").isNull(), "bad_date")
                        .when(F.col("value").isNull(), "bad_value")))


def accepted_rows(exports: DataFrame) -> DataFrame:
    """Accepted export rows, repeats and revisions included."""
    return _accepted(parse_export_rows(exports))


def rejected_rows(exports: DataFrame) -> DataFrame:
    """The quarantine: rows that do not parse, with their reason."""
    return _rejected(parse_export_rows(exports))


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("meter_id", "export_id", "line_no", "ts", "value")


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "meter_id", "export_id", "line_no", "date_text", "value_text", "reason")


def latest_readings(accepted: DataFrame) -> DataFrame:
    """One reading per meter and ts: greatest export_id, then line_no.

    A hash aggregate with map-side combining, so a meter holding a large
    share of the rows is reduced before the shuffle.
    """
    best = F.max(F.struct("export_id", "line_no", "value")).alias("best")
    return (accepted.groupBy("meter_id", "ts").agg(best)
            .select("meter_id", "ts", F.col("best.value").alias("value")))


def load_consumption_exports(exports: DataFrame, strict: bool = False) -> DataFrame:
    """Clean readings ``(meter_id, ts, value)`` from raw export rows.

    With ``strict`` the job fails when any row has a bad date.
    """
    parsed = parse_export_rows(exports)
    if strict:
        _refuse_bad_dates(parsed)
    return latest_readings(_accepted(parsed))


def _refuse_bad_dates(parsed: DataFrame) -> None:
    if parsed.where(F.col("reason") == "bad_date").limit(1).count():
        raise BadDatesError("export rows with unparsable dates found")


def write_readings(exports: DataFrame, out_path: str, quarantine_path: str,
                   strict: bool = False) -> None:
    """Write the readings table and the quarantine of rejected rows.

    Rows are parsed once, into a table that both are taken from.
    """
    path = scratch_dir(exports.sparkSession, "parsed-exports")
    parsed = parse_export_rows(exports)
    # texts are kept of rejected rows only
    bad = F.col("reason").isNotNull()
    parsed.select("meter_id", "export_id", "line_no", "ts", "value", "reason",
                  *(F.when(bad, F.col(c)).alias(c) for c in ("date_text", "value_text"))).write.parquet(path)
    parsed = exports.sparkSession.read.parquet(path)
    if strict:
        _refuse_bad_dates(parsed)
    latest_readings(_accepted(parsed)).write.parquet(out_path)
    _rejected(parsed).write.parquet(quarantine_path)


def series_points(exports: DataFrame) -> DataFrame:
    """One point per meter and ts, repeated rows averaged."""
    return (accepted_rows(exports).groupBy("meter_id", "ts")
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_rows")))


def export_duplicate_conflicts(exports: DataFrame) -> DataFrame:
    """Meter times with two or more accepted rows, and whether they disagree.

    Rows are dealt by meter and time first.  Aggregating before that would sort each
    part of the input three times over, and a part of a well compressed file is large.
    The number of parts is given, as they would else be merged into a few.
    """
    best = F.max(F.struct("export_id", "line_no", "value"))
    parts = int(exports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (accepted_rows(exports).repartition(parts, "meter_id", "ts").groupBy("meter_id", "ts")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("value").alias("n_values"),
                 F.count_distinct("export_id").alias("n_files"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 best.alias("best"))
            .where(F.col("n_rows") >= 2)
            .select("meter_id", "ts", "n_rows", "n_values", "n_files",
                    "min_value", "max_value", F.col("best.value").alias("kept_value")))


# Plain SQL (DuckDB dialect, tables as views by name) stating the clean
# readings; the test suite compares load_consumption_exports with it.
LOAD_CONSUMPTION_EXPORTS_SQL = r"""
WITH p AS (
  SELECT meter_id, export_id, line_no,
         coalesce(try_strptime(trim(date_text), '%d/%m/%Y %H:%M:%S'),
                  try_strptime(trim(date_text), '%d/%m/%Y')) AS ts,
         TRY_CAST(replace(trim(value_text), ',', '.') AS DOUBLE) AS v
  FROM consumption_exports)
SELECT meter_id, ts, arg_max(v, (export_id, line_no)) AS value
FROM p WHERE ts IS NOT NULL AND v IS NOT NULL AND isfinite(v)
GROUP BY meter_id, ts
"""
