"""Property tests: keyed scans equal a row-by-row model on arbitrary small inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import routing
from keyflow.operators.scan import Running, keyed_running
from tests import models

SCHEMA = "seq long, id string, timestamp long, temperature double"

readings = st.lists(
    st.tuples(st.integers(1, 60), st.sampled_from(["a", "b", " a", "hot"]),
              st.integers(0, 100), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 2))),
    min_size=1, max_size=40, unique_by=lambda r: r[0])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, copies=st.integers(0, 3), bucket_rows=st.integers(1, 8))
def test_keyed_scan_matches_model(spark, rows, copies, bucket_rows):
    data = rows + rows[:copies]
    df = spark.createDataFrame(data, SCHEMA)
    specs = [Running("cnt", "count"), Running("s", "sum", "temperature"),
             Running("m", "max", "temperature"), Running("p", "prev", "temperature")]
    got = {r.seq: r for r in keyed_running(df, ["id"], ["seq"], specs, dedupe=True,
                                           bucket_rows=bucket_rows).collect()}
    expected = models.running(data)
    assert len(got) == len(expected)
    for seq, key, n, s, m, _first, prev, _ps in expected:
        r = got[seq]
        assert r.cnt == n and math.isclose(r.s, s, abs_tol=1e-9) and r.m == m and r.p == prev


def test_partition_by_key_places_each_key_once(spark):
    rows = [(i, f"k{i % 7}", i, float(i)) for i in range(300)]
    df = routing.partition_by_key(spark.createDataFrame(rows, SCHEMA), 4)
    placed = df.select("id", F.spark_partition_id().alias("p")).distinct().collect()
    by_key = {}
    for r in placed:
        by_key.setdefault(r.id, set()).add(r.p)
    assert all(len(parts) == 1 for parts in by_key.values())
    assert df.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in df.collect()) == sorted(rows)
