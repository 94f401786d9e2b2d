"""Device messages: route them to a diagnostics or a counts channel.

Diagnostics start with ``Erro`` (error) or ``Inf`` (info), exactly as
written; everything else is the counts channel, where ``Consumo: <n>``
carries a pulse count.  Messages are kept whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from meterflow.functions.series import previous_value

COUNT_MESSAGE = r"^Consumo: *(-?\d+)$"
RECENT = 200
# Parts each (meter, channel) is split into before the final top-k pass.
TOP_K_SALT = 32
SEQ_BUCKET = 65536


def log_channels(messages: DataFrame) -> DataFrame:
    """Every message row with its channel, severity and count value."""
    msg = F.col("message")
    severity = F.when(msg.startswith("Erro"), "error").when(msg.startswith("Inf"), "info")
    count = F.when(msg.rlike(COUNT_MESSAGE),
                   F.regexp_extract(msg, COUNT_MESSAGE, 1).try_cast("bigint"))
    return messages.select(
        "meter_id", "seq", "logged_at", "message",
        F.when(severity.isNotNull(), "diagnostics").otherwise("counts").alias("channel"),
        severity.alias("severity"), count.alias("count_value"))


def _distinct(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["meter_id", "seq"])


def recent_device_messages(messages: DataFrame, k: int = RECENT) -> DataFrame:
    """The ``k`` messages with the greatest seq per meter and channel.

    Top-k is taken twice: first inside salted parts of each (meter, channel),
    then over the at most ``k`` survivors of every part, so a meter with a
    huge log is ranked by many tasks.
    """
    ch = log_channels(_distinct(messages)).withColumn("_salt", F.pmod(F.col("seq"), F.lit(TOP_K_SALT)))
    w1 = Window.partitionBy("meter_id", "channel", "_salt").orderBy(F.col("seq").desc())
    part = ch.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("meter_id", "channel").orderBy(F.col("seq").desc())
    top = part.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    w3 = Window.partitionBy("meter_id", "channel").orderBy("seq")
    return top.select("meter_id", "channel", F.row_number().over(w3).cast("int").alias("rank"),
                      "seq", "message")


def device_log_digest(messages: DataFrame) -> DataFrame:
    """Per meter: counts by channel and severity, times, last error, seq gap."""
    ch = log_channels(_distinct(messages))
    digest = ch.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "info").alias("infos"),
        F.count_if(F.col("channel") == "counts").alias("counts"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"),
        F.max_by(F.when(F.col("severity") == "error", F.col("message")),
                 F.when(F.col("severity") == "error", F.col("seq"))).alias("last_error"))
    seqs = ch.select("meter_id", "seq")
    gaps = (previous_value(seqs, ["meter_id"], "seq", "seq",
                           F.floor(F.col("seq") / SEQ_BUCKET), "_prev")
            .groupBy("meter_id")
            .agg(F.max(F.col("seq") - F.col("_prev") - 1).alias("max_seq_gap")))
    return (digest.join(gaps, "meter_id", "left")
            .withColumn("max_seq_gap", F.coalesce(F.col("max_seq_gap"), F.lit(0)).cast("long")))


# Plain SQL (DuckDB dialect, tables as views by name) stating what the
# message queries return; the test suite compares the jobs with it.
LOG_CHANNELS_SQL = r"""
SELECT meter_id, seq, logged_at, message,
       CASE WHEN starts_with(message, 'Erro') OR starts_with(message, 'Inf')
            THEN 'diagnostics' ELSE 'counts' END AS channel,
       CASE WHEN starts_with(message, 'Erro') THEN 'error'
            WHEN starts_with(message, 'Inf') THEN 'info' END AS severity,
       CASE WHEN regexp_matches(message, '^Consumo: *(-?\d+)$')
            THEN TRY_CAST(regexp_extract(message, '^Consumo: *(-?\d+)$', 1) AS BIGINT)
       END AS count_value
FROM device_messages
"""

RECENT_DEVICE_MESSAGES_SQL = r"""
WITH c AS (
  SELECT DISTINCT ON (meter_id, seq) meter_id, seq, message,
         CASE WHEN starts_with(message, 'Erro') OR starts_with(message, 'Inf')
              THEN 'diagnostics' ELSE 'counts' END AS channel
  FROM device_messages),
r AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, channel ORDER BY seq DESC) AS newest
  FROM c)
SELECT meter_id, channel,
       CAST(row_number() OVER (PARTITION BY meter_id, channel ORDER BY seq) AS INTEGER) AS rank,
       seq, message
FROM r WHERE newest <= 200
"""

DEVICE_LOG_DIGEST_SQL = r"""
WITH c AS (
  SELECT DISTINCT ON (meter_id, seq) meter_id, seq, message, logged_at,
         CASE WHEN starts_with(message, 'Erro') THEN 'error'
              WHEN starts_with(message, 'Inf') THEN 'info' END AS severity
  FROM device_messages),
gaps AS (
  SELECT meter_id, max(gap) AS max_gap FROM (
    SELECT meter_id, seq - lag(seq) OVER (PARTITION BY meter_id ORDER BY seq) - 1 AS gap FROM c)
  GROUP BY meter_id),
agg AS (
  SELECT meter_id, count(*) AS messages,
         count(*) FILTER (WHERE severity = 'error') AS errors,
         count(*) FILTER (WHERE severity = 'info') AS infos,
         count(*) FILTER (WHERE severity IS NULL) AS counts,
         min(logged_at) AS first_at, max(logged_at) AS last_at,
         arg_max(message, seq) FILTER (WHERE severity = 'error') AS last_error
  FROM c GROUP BY meter_id)
SELECT agg.*, CAST(coalesce(gaps.max_gap, 0) AS BIGINT) AS max_seq_gap
FROM agg LEFT JOIN gaps USING (meter_id)
"""
