"""Consumption profiling: gap-free daily and weekly totals, seasonal
statistics, box plots, histograms, autocorrelation, cadence, completeness and
weather correlation, for every meter at once.

Inputs are clean readings ``(meter_id, ts, value)`` as produced by
``meterflow.sources.exports.load_consumption_exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from meterflow.functions import calendar as cal
from meterflow.functions.series import autocorrelation, previous_value
from meterflow.functions.stats import box_stats, pearson

HIST_BINS = 40
RAW_ACF_LAGS = 25
WEEKLY_ACF_LAGS = 52
APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def daily_totals(readings: DataFrame) -> DataFrame:
    """Every day from each meter's first to last reading; empty days are 0.

    ``n_obs`` counts the readings, so a true zero differs from a gap.  Each
    day with readings expands to itself plus the empty days before the next
    day with readings, so the raw readings are scanned once and no join is
    needed.  The window runs over one row per meter-day, bounded by the
    calendar, not the data.
    """
    per_day = (readings.groupBy("meter_id", F.to_date("ts").alias("day"))
               .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_obs")))
    nxt = F.lead("day").over(Window.partitionBy("meter_id").orderBy("day"))
    per_day = per_day.withColumn("_last", F.coalesce(F.date_sub(nxt, 1), F.col("day")))
    filled = per_day.select("meter_id", F.col("day").alias("_d"), "value", "n_obs",
                            F.explode(F.sequence(F.col("day"), F.col("_last"))).alias("day"))
    own = F.col("day") == F.col("_d")
    return filled.select("meter_id", "day",
                         F.when(own, F.col("value")).otherwise(F.lit(0.0)).alias("value"),
                         F.when(own, F.col("n_obs")).otherwise(F.lit(0)).cast("long").alias("n_obs"))


def weekly_totals(daily: DataFrame) -> DataFrame:
    """Monday-to-Sunday sums labelled by their Sunday; partial weeks kept."""
    return (daily.groupBy("meter_id", cal.week_end(F.col("day")).alias("week_end"))
            .agg(F.sum("value").alias("value"), F.sum("n_obs").cast("long").alias("n_obs")))


def weekly_usage_profile(weekly: DataFrame) -> DataFrame:
    """Statistics of weekly totals by ISO week number, years pooled."""
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (weekly.groupBy("meter_id", F.weekofyear("week_end").alias("week"))
            .agg(F.count(F.lit(1)).alias("n_weeks"), F.avg("value").alias("mean"),
                 F.min("value").alias("min"), q.alias("q"), F.max("value").alias("max"))
            .select("meter_id", F.col("week").cast("int"), "n_weeks", "mean", "min",
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "max"))


def weekday_week_pivot(readings: DataFrame) -> DataFrame:
    """Mean reading by weekday (rows, Monday first) and ISO week (w1..w53)."""
    weeks = list(range(1, 54))
    cells = (readings.select("meter_id", cal.iso_weekday(F.col("ts")).alias("weekday"),
                             F.weekofyear("ts").alias("wk"), "value")
             .groupBy("meter_id", "weekday").pivot("wk", weeks).agg(F.avg("value")))
    grid = (readings.select("meter_id").distinct()
            .select("meter_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")))
    names = F.get(F.array(*[F.lit(n) for n in cal.WEEKDAY_NAMES]), F.col("weekday") - 1)
    return (grid.join(cells, ["meter_id", "weekday"], "left")
            .select("meter_id", F.col("weekday").cast("int"), names.alias("weekday_name"),
                    *[F.col(str(w)).cast("double").alias(f"w{w}") for w in weeks]))


def weekday_box_stats(readings: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Box-plot statistics of readings per meter and weekday (1 = Monday)."""
    v = readings.select("meter_id", cal.iso_weekday(F.col("ts")).cast("int").alias("group"), "value")
    return box_stats(v, ["meter_id", "group"], "value", approx_accuracy,
                     distributed=approx_accuracy is None)


def weekly_box_stats(weekly: DataFrame) -> DataFrame:
    """Box-plot statistics of weekly totals per meter and ISO week number."""
    v = weekly.select("meter_id", F.weekofyear("week_end").cast("int").alias("group"), "value")
    return box_stats(v, ["meter_id", "group"], "value")


def value_histogram(readings: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram per meter over [min, max]; empty bins kept.

    A value belongs to the half-open bin holding it, the maximum to the last
    bin; a constant meter's range is widened by 0.5 each way.
    """
    rng = (readings.groupBy("meter_id").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
           .select("meter_id",
                   F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
                   F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"))
           .withColumn("width", (F.col("hi0") - F.col("lo0")) / bins))

    def edge(b):
        return F.col("lo0") + b * F.col("width")

    raw = F.floor((F.col("value") - F.col("lo0")) / F.col("width")).cast("int") + 1
    b0 = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    # Correct a floating-point slip of the division against the edges used.
    b1 = (F.when((b0 > 1) & (F.col("value") < edge(b0 - 1)), b0 - 1)
          .when((b0 < bins) & (F.col("value") >= edge(b0)), b0 + 1).otherwise(b0))
    counts = (readings.join(rng, "meter_id").groupBy("meter_id", b1.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("meter_id", "lo0", "width",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["meter_id", "bin"], "left")
            .select("meter_id", F.col("bin").cast("int"), edge(F.col("bin") - 1).alias("lo"),
                    edge(F.col("bin")).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def series_extent(readings: DataFrame) -> DataFrame:
    """First day, last day and the distinct years of each meter."""
    return (readings.groupBy("meter_id")
            .agg(F.to_date(F.min("ts")).alias("first_day"), F.to_date(F.max("ts")).alias("last_day"),
                 F.array_sort(F.collect_set(F.year("ts"))).alias("years")))


def _seconds(ts):
    return F.unix_seconds(ts.cast("timestamp"))


def reading_cadence(readings: DataFrame) -> DataFrame:
    """Most common gap in seconds between consecutive readings per meter.

    Ties go to the smaller gap; null cadence for a single reading.  The
    previous time is found month by month, so a dense meter is spread over
    many tasks.
    """
    t = readings.select("meter_id", "ts").distinct()
    prev = previous_value(t, ["meter_id"], "ts", "ts", F.date_trunc("month", F.col("ts")), "prev")
    gaps = (prev.where(F.col("prev").isNotNull())
            .select("meter_id", (_seconds(F.col("ts")) - _seconds(F.col("prev"))).alias("gap")))
    counts = gaps.groupBy("meter_id", "gap").agg(F.count(F.lit(1)).alias("c"))
    best = (counts.groupBy("meter_id")
            .agg(F.max(F.struct(F.col("c"), (-F.col("gap")).alias("neg"))).alias("b"),
                 F.sum("c").alias("n_gaps")))
    meters = t.select("meter_id").distinct()
    return (meters.join(best, "meter_id", "left")
            .select("meter_id", (-F.col("b.neg")).cast("long").alias("cadence_s"),
                    F.coalesce("n_gaps", F.lit(0)).cast("long").alias("n_gaps")))


def year_slice(readings: DataFrame, year: int = 2023) -> DataFrame:
    """Readings with ts in the given calendar year."""
    first = lambda y: F.lit(f"{y:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return readings.where((F.col("ts") >= first(year)) & (F.col("ts") < first(year + 1)))


def autocorrelation_raw(readings: DataFrame, max_lag: int = RAW_ACF_LAGS) -> DataFrame:
    """Autocorrelation of each meter's readings in time order."""
    return autocorrelation(readings, ["meter_id"], "ts", "value", max_lag,
                           F.date_trunc("month", F.col("ts")))


def autocorrelation_weekly(weekly: DataFrame, max_lag: int = WEEKLY_ACF_LAGS) -> DataFrame:
    """Autocorrelation of each meter's weekly totals, zero weeks included."""
    return autocorrelation(weekly, ["meter_id"], "week_end", "value", max_lag,
                           F.year("week_end"))


def daily_with_weather(daily: DataFrame, devices: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily totals with the site's weather for the day; missing weather is null.

    The device table has one row per meter and the weather one row per site
    and day, so neither join multiplies rows; both are small enough that the
    optimizer broadcasts them within its size threshold.
    """
    return (daily.join(devices.select("meter_id", "site_id"), "meter_id", "left")
            .join(weather, ["site_id", "day"], "left")
            .select("meter_id", "day", "site_id", "value", "n_obs", "temp_max", "temp_min", "precip"))


WEATHER_VARS = ["value", "temp_max", "temp_min", "precip"]


def weather_correlation(dww: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson matrix of use and weather per meter (16 rows)."""
    aggs = []
    for x in WEATHER_VARS:
        for y in WEATHER_VARS:
            n, r, _, _ = pearson(x, y)
            aggs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r"),
                                 n.cast("long").alias("n_pairs")))
    return (dww.groupBy("meter_id").agg(F.array(*aggs).alias("m"))
            .select("meter_id", F.inline("m")))


def site_kind_daily_totals(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Daily use per site and utility over all meters, with meters reporting."""
    return (readings.join(devices.select("meter_id", "site_id", "utility"), "meter_id", "left")
            .groupBy("site_id", "utility", F.to_date("ts").alias("day"))
            .agg(F.sum("value").alias("value"), F.count_distinct("meter_id").alias("meters"),
                 F.count(F.lit(1)).alias("n_obs")))


def site_weather_sensitivity(site_daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlation of each site and utility's daily use with the weather."""
    j = (site_daily.where(F.col("site_id").isNotNull())
         .join(weather.withColumn("_w", F.lit(1)), ["site_id", "day"], "left"))
    _, r_t, sxx_t, sxy_t = pearson("temp_max", "value")
    _, r_n, _, _ = pearson("temp_min", "value")
    _, r_p, _, _ = pearson("precip", "value")
    slope = F.when(F.col("r_temp_max").isNotNull(), F.col("_sxy") / F.col("_sxx"))
    return (j.groupBy("site_id", "utility")
            .agg(F.count("_w").alias("n_days"), r_t.alias("r_temp_max"), r_n.alias("r_temp_min"),
                 r_p.alias("r_precip"), sxx_t.alias("_sxx"), sxy_t.alias("_sxy"))
            .select("site_id", "utility", "n_days", "r_temp_max", "r_temp_min", "r_precip",
                    slope.alias("slope_temp_max")))


def meter_completeness(daily: DataFrame) -> DataFrame:
    """Per meter and month: days in range, days with data, missing and zero days."""
    has = F.col("n_obs") > 0
    return (daily.groupBy("meter_id", F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("days"),
                 F.count(F.when(has, 1)).cast("int").alias("days_with_data"),
                 F.count(F.when(~has, 1)).cast("int").alias("missing_days"),
                 F.count(F.when(has & (F.col("value") == 0), 1)).cast("int").alias("zero_days"),
                 F.sum("n_obs").cast("long").alias("readings")))


def compare_consumption_years(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Each month's use beside that of the year before, per meter, site and utility.

    Only days with readings count whose meter also has readings 364 days earlier,
    on the same weekday, so gaps and new meters distort nothing.  ``level`` names
    what a row stands for; columns below it are null.
    """
    year_before = (Window.partitionBy("meter_id").orderBy(F.unix_date("day")).rangeBetween(-364, -364))
    pairs = (daily.where(F.col("n_obs") > 0)
             .withColumn("previous", F.max("value").over(year_before)).where("previous is not null"))
    per_meter = (pairs.groupBy("meter_id", F.trunc("day", "month").alias("month"))
                 .agg(F.count("*").alias("days"), F.sum("value").alias("value"),
                      F.sum("previous").alias("previous"))
                 .join(devices.select("meter_id", "site_id", "utility"), "meter_id", "left"))
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(name).alias("level"), site.alias("site"), meter.alias("meter"))
                       for name, site, meter in (("meter", F.col("site_id"), F.col("meter_id")),
                                                 ("site", F.col("site_id"), none), ("utility", none, none))])
    return (per_meter.select("month", "utility", "days", "value", "previous", F.inline(levels))
            .groupBy("month", "level", "utility", F.col("site").alias("site_id"), F.col("meter").alias("meter_id"))
            .agg(F.count("*").alias("meters"), F.sum("days").alias("days"), F.sum("value").alias("value"),
                 F.sum("previous").alias("previous"))
            .withColumn("ratio", F.when(F.col("previous") != 0, F.col("value") / F.col("previous"))))


def approx_reading_quantiles(readings: DataFrame, probs=None, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per meter from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per meter and merges
    partial summaries, so a meter with millions of rows costs little memory;
    the rank error is at most n / accuracy.
    """
    probs = probs or APPROX_PROBS
    arr = F.array(*[F.lit(p) for p in probs])
    return (readings.groupBy("meter_id")
            .agg(F.percentile_approx("value", arr, accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
            .select("meter_id", "n", F.inline(F.arrays_zip(arr.alias("p"), F.col("q").alias("value"))))
            .select("meter_id", "p", "value", "n"))


# Plain SQL (DuckDB dialect, tables as views by name) for the gap-free daily
# totals and the series extent, on top of the clean readings statement.
def _readings_sql() -> str:
    from meterflow.sources.exports import LOAD_CONSUMPTION_EXPORTS_SQL
    return LOAD_CONSUMPTION_EXPORTS_SQL


DAILY_TOTALS_SQL = r"""
WITH r AS (""" + _readings_sql() + r"""),
d AS (SELECT meter_id, CAST(ts AS DATE) AS day, sum(value) AS value, count(*) AS n_obs
      FROM r GROUP BY ALL),
b AS (SELECT meter_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY meter_id),
g AS (SELECT meter_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT g.meter_id, g.day, coalesce(d.value, 0.0) AS value, coalesce(d.n_obs, 0) AS n_obs
FROM g LEFT JOIN d USING (meter_id, day)
"""

SERIES_EXTENT_SQL = r"""
WITH r AS (""" + _readings_sql() + r""")
SELECT meter_id, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day,
       list_sort(list_distinct(list(CAST(year(ts) AS INTEGER)))) AS years
FROM r GROUP BY meter_id
"""

WEEKLY_TOTALS_SQL = r"""
WITH d AS (""" + DAILY_TOTALS_SQL + r""")
SELECT meter_id, CAST(day + (7 - isodow(day)) * INTERVAL 1 DAY AS DATE) AS week_end,
       sum(value) AS value, CAST(sum(n_obs) AS BIGINT) AS n_obs
FROM d GROUP BY ALL
"""
