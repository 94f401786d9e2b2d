import datetime as dt

from meterflow.operators import radio as R
from meterflow.sources import packets as PK

T0 = dt.datetime(2024, 11, 4, 13, 0, 0)
PSCHEMA = "received_at timestamp, gateway_id string, meter_id string, rssi int, payload string"


def test_packet_checks_in_order(spark):
    rows = [(T0, "g1", "A", -150, "2024/11/04 10:00:00 1 60 5 5"),
            (T0, "g1", "A", -90, "2024-11-04 10:00:00 1 60 5 5"),
            (T0, "g1", "A", -90, "2024/11/04 10:00:00 2 60 5 5"),
            (T0, "g1", "A", -90, "2024/11/04 10:00:00 2 60 5 x 5"),
            (T0, "g1", "A", -90, "2024/13/04 10:00:00 1 60 5 5"),
            (T0, "g1", "A", -90, "2024/11/04 10:00:00  1 60 5 5"),
            (T0, "g1", "A", -90, "2024/11/04 10:00:00 2 60 5 5 9"),
            (T0, "g1", "A", -90, "2024/11/04 10:00:00 2 60 5 4 9")]
    got = [(r.status, r.n_values) for r in PK.packet_status(spark.createDataFrame(rows, PSCHEMA)).collect()]
    assert got == [("weak_signal", None), ("bad_header", None), ("malformed", None),
                   ("malformed", None), ("malformed", None), ("malformed", None),
                   ("bad_checksum", None), ("ok", 2)]


def test_values_expand_and_deliver_once(spark):
    rows = [(T0, "g1", "A", -90, "2024/11/04 10:00:00 2 15 1 2 3"),
            (T0 + dt.timedelta(minutes=30), "g1", "A", -90, "2024/11/04 10:00:00 3 15 1 2 4 7"),
            (T0 + dt.timedelta(seconds=1), "g2", "A", -90, "2024/11/04 10:00:00 2 15 1 2 3"),
            (T0, "g1", "A", -90, "2024/11/04 10:00:00 2 15 1 5 6")]
    packets = spark.createDataFrame(rows, PSCHEMA)
    vals = PK.packet_values(packets).collect()
    assert len(vals) == 9
    out = {(r.local_ts.minute, r.pulses): r for r in PK.load_packets(packets).collect()}
    assert sorted(out) == [(0, 1), (15, 2), (15, 5), (30, 4)]
    assert out[(15, 2)].conflict and out[(15, 5)].conflict and not out[(0, 1)].conflict
    assert out[(0, 1)].first_received == T0
    assert out[(0, 1)].ts == dt.datetime(2024, 11, 4, 10, 0)
    cut = T0 + dt.timedelta(minutes=10)
    fresh = sorted((r.local_ts.minute, r.pulses) for r in PK.undelivered_readings(packets, cut).collect())
    assert fresh == [(30, 4)]


def test_link_quality_counts_resends(spark):
    p = "2024/11/04 10:00:00 1 15 1 1"
    rows = [(T0, "g1", "A", -90, p), (T0, "g1", "A", -90, p),
            (T0 + dt.timedelta(minutes=5), "g2", "A", -160, p),
            (T0, "g1", "A", -100, "bad")]
    r = PK.link_quality_by_meter(spark.createDataFrame(rows, PSCHEMA)).collect()[0]
    assert (r.packets, r.ok, r.weak_signal, r.bad_header, r.resent) == (4, 2, 1, 1, 1)
    assert (r.rssi_min, r.rssi_max) == (-160, -90)


def test_send_outcomes_window_is_half_open(spark):
    ms = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [("A", ms(0), "tx", None), ("A", ms(20), "rx", 0xFFFF),
            ("A", ms(100), "tx", None), ("A", ms(119.999), "rx", 0x00FF), ("A", ms(101), "rx", 0x01FF),
            ("A", ms(200), "tx", None), ("A", ms(205), "rx", 0x10000 | 0x00FF),
            ("A", ms(200), "tx", None)]
    log = spark.createDataFrame(rows, "meter_id string, logged_at timestamp, direction string, word int")
    out = {r.sent_at: r for r in R.send_outcomes(log).collect()}
    assert len(out) == 3
    assert out[ms(0)].outcome == "timeout" and out[ms(0)].reply_at is None
    assert out[ms(100)].outcome == "accepted" and out[ms(100)].reply_at == ms(101)
    assert out[ms(200)].outcome == "rejected"
    rep = R.link_delivery_report(R.send_outcomes(log)).collect()[0]
    assert (rep.sends, rep.accepted, rep.rejected, rep.timeouts) == (3, 1, 1, 1)
    assert abs(rep.mean_delay_s - 3.0) < 1e-9


def test_reconciliation_states_within_the_radio_range(spark):
    lt = lambda m: dt.datetime(2024, 11, 4, 10, 0) + dt.timedelta(minutes=m)
    radio = spark.createDataFrame(
        [("A", lt(0), 5), ("A", lt(0), 3), ("A", lt(15), 2), ("A", lt(30), 4), ("A", lt(60), 1),
         ("B", lt(0), 1)],
        "meter_id string, local_ts timestamp_ntz, pulses long")
    card = spark.createDataFrame(
        [("A", lt(-15), lt(-15), 9), ("A", lt(0), lt(0), 3), ("A", lt(15), lt(15), 7),
         ("A", lt(45), lt(45), 6), ("A", lt(60), lt(60), 8), ("A", lt(60), lt(120), 1),
         ("A", lt(75), lt(75), 2), ("C", lt(0), lt(0), 1)],
        "meter_id string, local_ts timestamp_ntz, ts timestamp_ntz, pulses long")
    card = card.withColumn("ts", card.ts.cast("timestamp"))
    got = sorted((r.meter_id, r.local_ts, r.radio_pulses, r.card_pulses, r.state)
                 for r in PK.packet_sd_reconciliation(radio, card).collect())
    assert got == [("A", lt(0), 3, 3, "match"), ("A", lt(15), 2, 7, "mismatch"),
                   ("A", lt(30), 4, None, "radio_only"), ("A", lt(45), None, 6, "card_only"),
                   ("A", lt(60), 1, 1, "match")]


def test_counts_of_separate_runs_conflict(spark, tmp_path):
    schema = "received_at timestamp, gateway_id string, meter_id string, rssi int, payload string"
    table, bad = f"{tmp_path}/delivered", f"{tmp_path}/rejected"
    for run, count in enumerate((4, 5, 5)):
        heard = spark.createDataFrame([(dt.datetime(2024, 11, 4, 12 + run), "g1", "A", -90,
                                        f"2024/11/04 10:00:00 1 15 {count} {count}")], schema)
        PK.append_delivered(heard, table, bad, spark.read.parquet(table) if run else None)
    got = PK.with_conflicts(spark.read.parquet(table)).collect()
    assert sorted((r.pulses, r.conflict) for r in got) == [(4, True), (5, True)]
