"""Radio packets: validate, expand into readings, deduplicate deliveries.

A payload reads ``yyyy/MM/dd HH:mm:ss n step v1 … vn sum``: the local start
time, the number of values, the minutes between them, the counts and their
sum.  Gateways resend unconfirmed packets (sometimes grown with newer
values) and two gateways may hear the same packet, so a reading is the
triple (meter, local time, count) and each is delivered once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from meterflow.functions import localtime as lt

WEAK_RSSI = -150
HEADER = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}"
INTEGER = r"^-?\d+$"
# Checks in the order they are applied; the first that fails names the status.
#: About 190,000 years, within the range of timestamps.
MOST_MINUTES = 100_000_000_000
STATUSES = ["weak_signal", "bad_header", "malformed", "bad_checksum", "ok"]


def _tokens() -> Column:
    return F.split(F.col("payload"), " ", -1)


def _header_time(tok: Column) -> Column:
    date_ok = F.get(tok, 0).rlike(r"^\d{4}/\d{2}/\d{2}$")
    time_ok = F.get(tok, 1).rlike(r"^\d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat_ws(" ", F.get(tok, 0), F.get(tok, 1)),
                                F.lit("yyyy/MM/dd HH:mm:ss")).cast("timestamp_ntz")
    return F.when(date_ok & time_ok, parsed)


def packet_status(packets: DataFrame) -> DataFrame:
    """Every received row with its first failed check, or ``ok``."""
    tok = _tokens()
    size = F.size(tok)
    numbers = F.slice(tok, 3, F.greatest(size - 2, F.lit(1)))
    all_ints = (size >= 5) & F.forall(numbers, lambda x: x.rlike(INTEGER))
    n = F.get(tok, 2).try_cast("int")
    step = F.get(tok, 3).try_cast("int")
    well_formed = (_header_time(tok).isNotNull() & all_ints & (n >= 1) & (step >= 1)
                   & (size - 5 == n))
    values = F.transform(F.slice(tok, 5, F.greatest(n, F.lit(1))), lambda x: x.try_cast("bigint"))
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda a, x: F.try_add(a, x))
    last = F.element_at(tok, -1).try_cast("bigint")
    status = (F.when(F.col("rssi") <= WEAK_RSSI, "weak_signal")
              .when(~F.coalesce(F.col("payload").rlike(HEADER), F.lit(False)), "bad_header")
              .when(~F.coalesce(well_formed, F.lit(False)), "malformed")
              .when(~F.coalesce(total == last, F.lit(False)), "bad_checksum")
              .otherwise("ok"))
    return (packets.select("received_at", "gateway_id", "meter_id", "rssi", "payload")
            .withColumn("status", status)
            .withColumn("n_values", F.when(F.col("status") == "ok", n)))


def rejected_packets(packets: DataFrame) -> DataFrame:
    """The quarantine: packets that fail a check, with their status."""
    return packet_status(packets).where(F.col("status") != "ok")


def packet_values(packets: DataFrame) -> DataFrame:
    """One reading per value of every valid packet, at its own local time."""
    ok = packet_status(packets).where(F.col("status") == "ok")
    tok = _tokens()
    step = F.get(tok, 3).cast("int")
    values = F.slice(tok, 5, F.col("n_values"))
    exploded = ok.select("meter_id", "received_at", "gateway_id",
                         _header_time(tok).alias("_start"), step.alias("_step"),
                         F.posexplode(values).alias("pos", "_v"))
    minutes = F.col("pos").cast("bigint") * F.col("_step")
    # an absurd step gives a far date, or none where dates end
    local = F.when(minutes < MOST_MINUTES, F.col("_start") + F.make_dt_interval(
        F.floor(minutes / 1440).cast("int"), F.lit(0), (minutes % 1440).cast("int"), F.lit(0)))
    return (exploded.withColumn("local_ts", local)
            .select("meter_id", "received_at", "gateway_id", F.col("pos").cast("int").alias("pos"),
                    "local_ts", lt.earlier_instant(F.col("local_ts")).alias("ts"),
                    F.col("_v").cast("bigint").alias("pulses")))


def distinct_readings(values: DataFrame) -> DataFrame:
    """One row per (meter, local time, count) with its earliest reception."""
    return (values.groupBy("meter_id", "local_ts", "pulses")
            .agg(F.min("ts").alias("ts"), F.min("received_at").alias("first_received")))


def load_packets(packets: DataFrame) -> DataFrame:
    """Delivered readings: one per (meter, local time, count)."""
    return with_conflicts(distinct_readings(packet_values(packets)))


def with_conflicts(readings: DataFrame) -> DataFrame:
    """Mark local times with more than one count.

    It takes the whole delivered table, as the counts may come in separate runs.
    The window is over one meter and time, so it holds only the few counts seen
    for it.
    """
    w = Window.partitionBy("meter_id", "local_ts")
    return (readings.withColumn("conflict", F.count(F.lit(1)).over(w) > 1)
            .select("meter_id", "local_ts", "pulses", "ts", "first_received", "conflict"))


def new_readings(readings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Readings whose (meter, local time, count) is not yet delivered."""
    return readings.join(delivered.select("meter_id", "local_ts", "pulses"),
                         ["meter_id", "local_ts", "pulses"], "left_anti")


def append_delivered(packets: DataFrame, delivered_path: str, quarantine_path: str,
                     delivered: DataFrame | None = None) -> DataFrame:
    """Quarantine rejected packets and append only new readings.

    ``delivered`` is the table as stored before this run (None when empty).
    Returns the readings appended; ``with_conflicts`` marks those of the table.
    """
    rejected_packets(packets).write.mode("append").parquet(quarantine_path)
    readings = distinct_readings(packet_values(packets))
    fresh = readings if delivered is None else new_readings(readings, delivered)
    fresh.write.mode("append").parquet(delivered_path)
    return fresh


def undelivered_readings(packets: DataFrame, cut) -> DataFrame:
    """Readings received at or after ``cut`` not delivered before it."""
    values = packet_values(packets)
    delivered = (distinct_readings(values).where(F.col("first_received") < F.lit(cut)))
    incoming = values.where(F.col("received_at") >= F.lit(cut))
    fresh = (incoming.groupBy("meter_id", "local_ts", "pulses")
             .agg(F.min("received_at").alias("first_received")))
    return new_readings(fresh, delivered)


def link_quality_by_meter(packets: DataFrame) -> DataFrame:
    """Per meter: packets heard, counts by status, signal and resends.

    A resend is a row whose payload was already received earlier from the
    same meter.  Copies are first counted per (meter, payload, instant), so
    no group holds more than one payload's receptions.
    """
    st = packet_status(packets)
    counts = [F.count(F.lit(1)).alias("packets")] + [
        F.count_if(F.col("status") == s).alias(s) for s in STATUSES if s != "ok"]
    per_meter = st.groupBy("meter_id").agg(
        *counts[:1], F.count_if(F.col("status") == "ok").alias("ok"), *counts[1:],
        F.min("rssi").alias("rssi_min"), F.max("rssi").alias("rssi_max"),
        F.avg("rssi").cast("double").alias("rssi_mean"))
    heard = st.groupBy("meter_id", "payload", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    resent = (heard.groupBy("meter_id", "payload")
              .agg((F.sum("_n") - F.min_by("_n", "received_at")).alias("_r"))
              .groupBy("meter_id").agg(F.sum("_r").cast("long").alias("resent")))
    return (per_meter.join(resent, "meter_id", "left")
            .withColumn("resent", F.coalesce(F.col("resent"), F.lit(0)).cast("long"))
            .select("meter_id", "packets", "ok", "weak_signal", "bad_header", "malformed",
                    "bad_checksum", F.col("rssi_min").cast("int").alias("rssi_min"),
                    F.col("rssi_max").cast("int").alias("rssi_max"), "rssi_mean", "resent"))


def packet_sd_reconciliation(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Radio readings against SD-card rows per meter and local time.

    Only meters on both sides, and only local times within the meter's
    radio range.  The per-meter range table has one row per meter.
    """
    radio = (readings.groupBy("meter_id", "local_ts")
             .agg(F.min("pulses").alias("radio_pulses"),
                  F.collect_set("pulses").alias("_counts")))
    card = (intervals.groupBy("meter_id", "local_ts")
            .agg(F.max_by("pulses", "ts").alias("card_pulses")))
    ranges = (readings.groupBy("meter_id")
              .agg(F.min("local_ts").alias("_lo"), F.max("local_ts").alias("_hi"))
              .join(intervals.select("meter_id").distinct(), "meter_id"))
    both = (radio.join(card, ["meter_id", "local_ts"], "full")
            .join(ranges, "meter_id")
            .where(F.col("local_ts").between(F.col("_lo"), F.col("_hi"))))
    state = (F.when(F.col("radio_pulses").isNull(), "card_only")
             .when(F.col("card_pulses").isNull(), "radio_only")
             .when(F.array_contains("_counts", F.col("card_pulses")), "match")
             .otherwise("mismatch"))
    return both.select("meter_id", "local_ts", "radio_pulses", "card_pulses", state.alias("state"))


# Plain SQL (DuckDB dialect, tables as views by name) for the packet
# checks; the test suite compares packet_status with it.
PACKET_STATUS_SQL = r"""
WITH p AS (SELECT *, string_split(payload, ' ') AS tok FROM radio_packets),
q AS (
  SELECT *, len(tok) AS n_tok,
         TRY_CAST(tok[3] AS INTEGER) AS n, TRY_CAST(tok[4] AS INTEGER) AS step,
         regexp_matches(tok[1], '^\d{4}/\d{2}/\d{2}$')
           AND regexp_matches(tok[2], '^\d{2}:\d{2}:\d{2}$')
           AND try_strptime(tok[1] || ' ' || tok[2], '%Y/%m/%d %H:%M:%S') IS NOT NULL AS time_ok,
         len(tok) >= 5
           AND list_bool_and(list_transform(tok[3:], lambda x: regexp_matches(x, '^-?\d+$'))) AS ints_ok
  FROM p),
s AS (
  SELECT *,
         CASE WHEN rssi <= -150 THEN 'weak_signal'
              WHEN NOT regexp_matches(payload, '^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN 'bad_header'
              WHEN NOT coalesce(time_ok AND ints_ok AND n >= 1 AND step >= 1 AND n_tok = n + 5, false)
                THEN 'malformed'
              WHEN NOT coalesce(list_sum(list_transform(tok[5:4 + n], lambda x: TRY_CAST(x AS BIGINT)))
                                = TRY_CAST(tok[n_tok] AS BIGINT), false) THEN 'bad_checksum'
              ELSE 'ok' END AS status
  FROM q)
SELECT received_at, gateway_id, meter_id, rssi, payload, status,
       CASE WHEN status = 'ok' THEN n END AS n_values
FROM s
"""

# Plain SQL (DuckDB dialect) for packet values and delivered readings, on
# top of the packet checks; in a repeated local hour the earlier instant is
# taken.
PACKET_VALUES_SQL = r"""
WITH s AS (""" + PACKET_STATUS_SQL + r"""),
v AS (
  SELECT meter_id, received_at, gateway_id, CAST(i - 1 AS INTEGER) AS pos,
         strptime(split_part(payload, ' ', 1) || ' ' || split_part(payload, ' ', 2),
                  '%Y/%m/%d %H:%M:%S')
           + to_minutes(CAST((i - 1) * CAST(split_part(payload, ' ', 4) AS INTEGER) AS BIGINT))
           AS local_ts,
         CAST(string_split(payload, ' ')[4 + i] AS BIGINT) AS pulses
  FROM (SELECT *, unnest(range(1, n_values + 1)) AS i FROM s WHERE status = 'ok')),
z AS (SELECT *, timezone('Europe/Lisbon', local_ts) AS _t FROM v)
SELECT meter_id, received_at, gateway_id, pos, local_ts,
       CASE WHEN timezone('Europe/Lisbon', _t - INTERVAL 1 HOUR) = local_ts
            THEN _t - INTERVAL 1 HOUR ELSE _t END AS ts,
       pulses
FROM z
"""

LOAD_PACKETS_SQL = r"""
WITH v AS (""" + PACKET_VALUES_SQL + r"""),
d AS (SELECT meter_id, local_ts, pulses, min(ts) AS ts, min(received_at) AS first_received
      FROM v GROUP BY meter_id, local_ts, pulses)
SELECT meter_id, local_ts, pulses, ts, first_received,
       count(*) OVER (PARTITION BY meter_id, local_ts) > 1 AS conflict
FROM d
"""

UNDELIVERED_READINGS_SQL = r"""
WITH v AS (""" + PACKET_VALUES_SQL + r"""),
delivered AS (
  SELECT meter_id, local_ts, pulses FROM v GROUP BY ALL
  HAVING min(received_at) < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
incoming AS (
  SELECT meter_id, local_ts, pulses, min(received_at) AS first_received
  FROM v WHERE received_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY ALL)
SELECT i.* FROM incoming i ANTI JOIN delivered d USING (meter_id, local_ts, pulses)
"""
