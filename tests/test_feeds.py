"""The record-by-record feed and the hourly table that late readings correct."""

from datetime import datetime, timedelta

from pyspark.sql import Row

from keyflow.operators import scan
from keyflow.plans import readings
from keyflow.sinks.records import RecordFile, RecordLinesDataSource, RecordLinesWriter
from keyflow.streaming import rollup

READINGS = "seq long, id string, timestamp long, temperature double"


def test_feed_file_opens_before_the_first_record_and_closes_after_the_last(scratch, spark):
    calls = []

    class Traced(RecordFile):
        def open(self):
            calls.append("open")
            super().open()

        def write(self, record):
            calls.append(record["n"])
            super().write(record)

        def close(self):
            calls.append("close")
            super().close()

    writer = RecordLinesWriter(scratch, Traced)
    done = writer.write(iter([Row(n=1), Row(n=2)]))
    assert calls == ["open", 1, 2, "close"]
    assert spark.read.schema("n long").json(scratch).count() == 0  # hidden until committed
    writer.commit([done])
    assert sorted(r.n for r in spark.read.schema("n long").json(scratch).collect()) == [1, 2]


def test_feed_keeps_every_record(scratch, spark):
    spark.dataSource.register(RecordLinesDataSource)
    rows = [("a\n\"b\"", 1), (None, 2), ("上升", 3), ("上升", 3)]
    df = spark.createDataFrame(rows, "t string, n long").repartition(3)
    df.write.format("record_lines").mode("append").save(scratch)
    got = spark.read.schema("t string, n long").json(scratch).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows, key=repr)


def test_alert_feed_labels_jumps_and_rises(scratch, spark):
    at = [datetime(2025, 6, 1, 12, 0, s) for s in (0, 1, 20)]
    rows = [(1, "k", 0, 20.0, at[0]), (2, "k", 1, 31.5, at[1]), (3, "other", 2, -1.0, at[2])]
    table = spark.createDataFrame(rows, READINGS + ", arrival_time timestamp")
    table.write.parquet(f"{scratch}/sensor_readings.parquet")
    feed = readings.labelled_alert_feed(spark, scratch)
    got = sorted((r.label, r.id, r.alert_time.second, r.message) for r in feed.collect())
    assert got == [("jump", "k", 1, "(k,20.0,31.5)"), ("rising", "k", 10, "k连续10s上升")]


def test_late_and_replayed_readings_correct_the_hourly_table(scratch, spark):
    def table():
        return sorted(map(tuple, rollup.read_rollup(spark, scratch).collect()))

    write = rollup.rollup_writer(scratch)
    first = spark.createDataFrame([(1, "a", 10, 1.0), (1, "a", 10, 1.0), (2, "a", 3600, 5.0), (3, "b", -1, 2.0),
                                   (4, None, 5, 1.0), (5, "a", 20, float("nan"))], READINGS)
    write(first, 0)
    assert table() == [("a", 0, 1, 1.0, 1.0, 1.0), ("a", 3600, 1, 5.0, 5.0, 5.0), ("b", -3600, 1, 2.0, 2.0, 2.0)]
    write(spark.createDataFrame([(9, "a", 30, 4.0), (1, "a", 10, 1.0)], READINGS), 1)
    corrected = table()
    assert corrected[0] == ("a", 0, 2, 1.0, 4.0, 2.5) and len(corrected) == 3
    write(first, 0)
    write(first.limit(0), 2)
    assert table() == corrected


def test_incidents_look_for_hot_sensors_once_per_table(scratch, spark, monkeypatch):
    """Once among the readings, for both kinds of alert, and once among the alerts. All readings are made up for the test."""
    searches, search = [], scan._hot_keys
    monkeypatch.setattr(scan, "_hot_keys", lambda *args: searches.append(args) or search(*args))
    start = datetime(2025, 6, 1)
    rows = [(1, "a", 0, 20.0, 0), (2, "a", 0, 31.0, 12), (2, "a", 0, 31.0, 12), (3, None, 0, 50.0, 13), (4, "a", None, 9.0, 14),
            (5, "a", 0, None, 15), (6, "a", 0, float("nan"), 16), (7, "", 0, -5.0, 60), (8, "", 0, 6.0, 60)]
    spark.createDataFrame([(*row, start + timedelta(seconds=at)) for *row, at in rows],
                          "seq long, id string, timestamp long, temperature double, arrival_time timestamp"
                          ).write.parquet(f"{scratch}/sensor_readings.parquet")
    got = sorted(((r.started_at - start).seconds, (r.ended_at - start).seconds, r.id, r.n_jump, r.n_rising)
                 for r in readings.alert_incidents(spark, scratch).collect())
    assert got == [(10, 22, "a", 1, 2), (60, 60, "", 1, 0)]
    assert len(searches) == 2
