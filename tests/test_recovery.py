"""Partial runs, cut-off writes and odd lines never lose or stop anything silently."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflow.operators import routing
from keyflow.plans import readings
from keyflow.sinks.keyed import read_keyed_table, upsert_keyed_table
from keyflow.sources.lines import ingest_lines
from keyflow.streaming import jobs
from keyflow.streaming.processors import RisingAlertProcessor


def test_lines_with_line_breaks_and_far_times(spark):
    lines = ["a,9223372036854775807,1.0", "a,123\r,5.0", "a,123\n,5.0", "a,1,21.5\u0085", "a,1,21.5\r", "a,60,2.5"]
    rows = [(i, "f.csv", i, line) for i, line in enumerate(lines)]
    good, bad = ingest_lines(spark.createDataFrame(rows, jobs.LINES_SCHEMA))
    found = {r.line_id: r.event_time for r in good.withColumn("event_time", F.unix_seconds("event_time")).collect()}
    assert found == {0: None, 4: 1, 5: 60}
    assert {r.line_id: r.reason for r in bad.collect()} == {1: "timestamp", 2: "timestamp", 3: "temperature"}


def test_a_run_that_is_cut_short_raises(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/in")
    stream = jobs.file_stream(spark, f"{scratch}/in", "id long")
    with pytest.raises(TimeoutError):
        jobs.run_available(stream, f"{scratch}/checkpoint", "parquet", f"{scratch}/out", timeout_s=0.001)
    jobs.run_available(stream, f"{scratch}/checkpoint", "parquet", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 10


def test_unfinished_version_of_a_keyed_table_is_passed_over(spark, scratch):
    import os

    path = f"{scratch}/table"
    upsert_keyed_table(spark, path, spark.createDataFrame([("a", 1)], "id string, n int"), "id", ["n"])
    os.makedirs(f"{path}/v000002/_temporary")
    upsert_keyed_table(spark, path, spark.createDataFrame([("b", 2)], "id string, n int"), "id", ["n"])
    assert {tuple(r) for r in read_keyed_table(spark, path).collect()} == {("a", 1), ("b", 2)}


def test_late_fall_does_not_remove_a_due_alert():
    class Clock:
        now = 0

        def getCurrentProcessingTimeInMs(self):
            return self.now

    class State:
        value = None

        def exists(self):
            return self.value is not None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    class Handle:
        timers = set()

        def registerTimer(self, at):
            self.timers.add(at)

        def deleteTimer(self, at):
            self.timers.discard(at)

    alert, clock = RisingAlertProcessor(10), Clock()
    alert.state, alert.handle = State(), Handle()
    rows = [pd.DataFrame({"seq": [seq], "id": ["a"], "temperature": [value]}) for seq, value in ((1, 20.0), (2, 10.0))]
    assert list(alert.handleInputRows(("a",), iter(rows[:1]), clock)) == []
    clock.now = 12_000
    fired = list(alert.handleInputRows(("a",), iter(rows[1:]), clock))
    assert [len(x) for x in fired] == [1] and not alert.handle.timers


def test_live_rising_alert_sets_one_timer_per_batch():
    """Whatever a sensor's readings do in one micro-batch, the state store hears of one timer."""
    class State:
        value = None

        def exists(self):
            return self.value is not None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    class Clock:
        def getCurrentProcessingTimeInMs(self):
            return 1000

    class Handle:
        calls = []

        def registerTimer(self, at):
            self.calls.append(("register", at))

        def deleteTimer(self, at):
            self.calls.append(("delete", at))

    alert = RisingAlertProcessor(10)
    alert.state, alert.handle = State(), Handle()

    def send(start, *values):
        rows = pd.DataFrame({"seq": range(start, start + len(values)), "id": "a", "temperature": values})
        assert list(alert.handleInputRows(("a",), iter([rows]), Clock())) == []
        calls, alert.handle.calls = alert.handle.calls, []
        return calls

    assert send(0, *[1.0, 2.0, 1.0] * 50, 3.0) == [("register", 11_000)]
    assert send(200, 3.0, 4.0) == []
    assert send(210, 5.0, 4.0, 4.0) == [("delete", 11_000)]
    assert send(220, 4.0, 3.0) == [] and alert.state.value == (221, 3.0, None)


def test_side_output_is_a_folder_of_its_own(spark, data_root, scratch):
    readings.low_temp_side_output(spark, f"{data_root}/sf0.001", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/output=main").where("temperature <= 30").isEmpty()
    assert spark.read.parquet(f"{scratch}/out/output=lowTemp").where("temperature > 30").isEmpty()


def test_shuffled_readings_are_even(spark, data_root):
    rows = readings.shuffle_readings(spark, f"{data_root}/sf0.001").where(F.col("id") == "20417")
    sizes = [r["count"] for r in rows.groupBy("partition").count().collect()]
    assert len(sizes) == 4 and min(sizes) > 0.15 * sum(sizes)


def test_shuffled_partitions_are_read_by_several_tasks(spark):
    rows = routing.shuffle_rows(spark.range(4000), 2).withColumn("task", F.spark_partition_id())
    tasks = rows.groupBy("partition", "task").count().collect()
    assert {r.partition for r in tasks} == {0, 1} and max(r["count"] for r in tasks) < 1000
