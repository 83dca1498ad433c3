"""Plan shape: native jobs stay in the JVM and never gather whole tables in one task."""

import re
from datetime import datetime, timedelta

import pytest

from keyflow.plans import landing, readings, text

NATIVE = [readings.temperature_jump_alert, readings.rolling_sum, readings.count_window_avg,
          readings.keyed_running_count, readings.retract_changelog, readings.upsert_changelog,
          readings.rising_temperature_alert, readings.late_row_classes,
          readings.event_time_window_max, readings.group_count_avg,
          readings.stream_running_count, readings.tumbling_window_count,
          landing.file_rolling_max, landing.union_sources, text.stream_word_count,
          text.batch_word_count]
PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_plan(spark, data_root, job):
    lines = plan_lines(job(spark, f"{data_root}/sf0.001"))
    assert not any(PYTHON_NODES.search(line) for line in lines)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only aggregated rows (a bucket summary or a global total) meet in one task.
            assert "Aggregate" in lines[i + 1], "\n".join(lines[i:i + 3])


def test_filters_and_columns_reach_the_scan(spark, data_root):
    lines = plan_lines(readings.csv_table_count_avg(spark, f"{data_root}/sf0.001"))
    scan = [line for line in lines if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("EqualTo(id,20417)" in line for line in scan)
    # timestamp is read for the validity filter; arrival_time is never read.
    assert all("arrival_time" not in line for line in scan)


def test_topic_is_parsed_once(spark, scratch):
    """Each step of the lookup reads the stored values, not the topic. All rows are made up for the test."""
    at = [datetime(2025, 6, 1) + timedelta(minutes=n) for n in range(4)]
    rows = [(1, "a", 0, 20.0, at[0]), (2, "a", 0, 31.0, at[2]), (2, "a", 0, 31.0, at[2]), (3, "", 0, 5.0, at[3]), (4, "b", 0, 5.0, at[3]),
            (5, None, 0, 5.0, at[3]), (6, "a", None, 5.0, at[3]), (7, "a", 0, None, at[3]), (8, "a", 0, float("nan"), at[3])]
    values = ["a,0,20.5", "a,0,x", None, ",0,4", "a ,0,1", "a,0,30"]
    times = [at[1], at[2], at[2], at[3], at[2], at[3]]
    spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double, arrival_time timestamp").write.parquet(
        f"{scratch}/sensor_readings.parquet")
    messages = [(None, v and v.encode(), "t", 0, n, t, 0) for n, (v, t) in enumerate(zip(values, times))]
    spark.createDataFrame(messages, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
                          ).write.parquet(f"{scratch}/topic_messages.parquet")
    got = landing.readings_against_topic(spark, scratch)
    assert not any("topic_messages" in file for file in got.inputFiles())
    assert sorted((r.seq, r.id, r.topic_temperature, r.judgement) for r in got.collect()) == [
        (1, "a", None, "unknown"), (2, "a", 20.5, "jump"), (3, "", 4.0, "ok"), (4, "b", None, "unknown")]
