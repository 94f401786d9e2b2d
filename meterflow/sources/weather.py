"""Landed weather responses: one JSON body per site and month, holding
parallel daily arrays.  Turned into one row per site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Only the parts of a response that are used; anything else is ignored.
PAYLOAD_SCHEMA = ("daily STRUCT<time: ARRAY<STRING>, temperature_2m_max: ARRAY<DOUBLE>, "
                  "temperature_2m_min: ARRAY<DOUBLE>, precipitation_sum: ARRAY<DOUBLE>>")


def load_weather_responses(responses: DataFrame) -> DataFrame:
    """``(site_id, day, temp_max, temp_min, precip)``, latest response winning.

    Error bodies and unparsable payloads carry no daily block and give no
    rows.  When several responses cover a site and day, all three values come
    from the one fetched last.
    """
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA).alias("p")
    days = (responses.select("site_id", "fetched_at", p)
            .where(F.col("p.daily.time").isNotNull())
            .select("site_id", "fetched_at",
                    F.inline(F.arrays_zip(F.col("p.daily.time").alias("t"),
                                          F.col("p.daily.temperature_2m_max").alias("tmax"),
                                          F.col("p.daily.temperature_2m_min").alias("tmin"),
                                          F.col("p.daily.precipitation_sum").alias("pr"))))
            .withColumn("day", F.try_to_date(F.col("t"), "yyyy-MM-dd"))
            .where(F.col("day").isNotNull()))
    latest = F.max(F.struct("fetched_at", "tmax", "tmin", "pr")).alias("w")
    return (days.groupBy("site_id", "day").agg(latest)
            .select("site_id", "day", F.col("w.tmax").alias("temp_max"),
                    F.col("w.tmin").alias("temp_min"), F.col("w.pr").alias("precip")))
