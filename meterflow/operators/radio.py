"""Radio link outcomes: match each send to the first reply within the
acknowledgement timeout, and summarise delivery per meter and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

TIMEOUT_S = 20
# A reply word accepts the send when at least this many of its 16 low bits are set.
ACCEPT_BITS = 9


def send_outcomes(log: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """One row per send: accepted, rejected or timeout.

    The reply window [sent, sent + timeout) is matched with an equi-join on
    (meter, timeout-sized bucket): each send looks in its own bucket and the
    next, so no range join or per-meter ordering is needed.
    """
    span = timeout_s * 1_000_000
    us = F.unix_micros(F.col("logged_at"))
    sends = (log.where(F.col("direction") == "tx").select("meter_id", "logged_at").distinct()
             .select("meter_id", F.col("logged_at").alias("sent_at"), us.alias("_s")))
    replies = (log.where(F.col("direction") == "rx")
               .dropDuplicates(["meter_id", "logged_at"])
               .select("meter_id", F.col("logged_at").alias("reply_at"), "word",
                       us.alias("_r"), F.floor(us / span).alias("_b")))
    probes = sends.withColumn("_b", F.explode(F.array(F.floor(F.col("_s") / span),
                                                      F.floor(F.col("_s") / span) + 1)))
    hits = (probes.join(replies, ["meter_id", "_b"])
            .where((F.col("_r") >= F.col("_s")) & (F.col("_r") < F.col("_s") + span))
            .groupBy("meter_id", "sent_at")
            .agg(F.min_by(F.struct("reply_at", "word"), "_r").alias("_first")))
    bits = F.bit_count(F.col("_first.word").bitwiseAND(F.lit(0xFFFF)))
    outcome = (F.when(F.col("_first").isNull(), "timeout")
               .when(bits >= ACCEPT_BITS, "accepted").otherwise("rejected"))
    return (sends.join(hits, ["meter_id", "sent_at"], "left")
            .select("meter_id", "sent_at", outcome.alias("outcome"),
                    F.col("_first.reply_at").alias("reply_at"),
                    F.col("_first.word").cast("int").alias("word")))


def link_delivery_report(outcomes: DataFrame) -> DataFrame:
    """Sends, outcomes and mean reply delay per meter and UTC day."""
    delay = (F.unix_micros(F.col("reply_at")) - F.unix_micros(F.col("sent_at"))) / 1e6
    return (outcomes.groupBy("meter_id", F.to_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.count_if(F.col("outcome") == "accepted").alias("accepted"),
                 F.count_if(F.col("outcome") == "rejected").alias("rejected"),
                 F.count_if(F.col("outcome") == "timeout").alias("timeouts"),
                 F.avg(F.when(F.col("outcome") != "timeout", delay)).alias("mean_delay_s")))


# Plain SQL (DuckDB dialect, tables as views by name) for send outcomes
# and the daily report; the test suite compares the jobs with it.
SEND_OUTCOMES_SQL = r"""
WITH s AS (SELECT DISTINCT meter_id, logged_at AS sent_at FROM radio_log WHERE direction = 'tx'),
r AS (
  SELECT DISTINCT ON (meter_id, logged_at) meter_id, logged_at AS reply_at, word
  FROM radio_log WHERE direction = 'rx'),
m AS (
  SELECT s.meter_id, s.sent_at, r.reply_at, r.word,
         row_number() OVER (PARTITION BY s.meter_id, s.sent_at ORDER BY r.reply_at) AS pos
  FROM s JOIN r ON r.meter_id = s.meter_id AND r.reply_at >= s.sent_at
               AND r.reply_at < s.sent_at + INTERVAL 20 SECOND)
SELECT s.meter_id, s.sent_at,
       CASE WHEN m.reply_at IS NULL THEN 'timeout'
            WHEN bit_count(m.word & 65535) >= 9 THEN 'accepted' ELSE 'rejected' END AS outcome,
       m.reply_at, m.word
FROM s LEFT JOIN m ON m.meter_id = s.meter_id AND m.sent_at = s.sent_at AND m.pos = 1
"""

LINK_DELIVERY_REPORT_SQL = r"""
WITH o AS (""" + SEND_OUTCOMES_SQL + r""")
SELECT meter_id, CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS sends,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
       avg((epoch_us(reply_at) - epoch_us(sent_at)) / 1e6) FILTER (WHERE outcome <> 'timeout') AS mean_delay_s
FROM o GROUP BY ALL
"""


def complete_interval_history(card: DataFrame, radio: DataFrame) -> DataFrame:
    """Every SD-card interval, and radio readings for local times that the card lacks.

    Of several counts heard for one time the first received counts, then the
    smallest.
    """
    first = F.min(F.struct("first_received", "pulses", "ts")).alias("first")
    heard = (radio.groupBy("meter_id", "local_ts").agg(first)
             .join(card, ["meter_id", "local_ts"], "left_anti")
             .select("meter_id", "first.ts", "local_ts", "first.pulses", F.lit("radio").alias("source")))
    return card.select("meter_id", "ts", "local_ts", "pulses", F.lit("card").alias("source")).unionByName(heard)
