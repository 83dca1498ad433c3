from pyspark.sql import functions as F

from keyflow.sinks import files, keyed
from keyflow.operators.changelog import latest_per_key
from keyflow.sources.kafka import MESSAGES, header_text


def test_csv_round_trip_keeps_odd_ids(spark, scratch):
    rows = [("a", 1.5), (" b ", 2.25), ("c,d", 3.0), ('e"f', 1e7), ("", -0.5), ("x\ny", 35.01)]
    df = spark.createDataFrame(rows, "id string, temp double")
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", "id string, temp double").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_text_sink_writes_every_line(spark, scratch):
    df = spark.createDataFrame([("l1",), ("l2",), ("l2",)], "line string")
    files.write_text(df, "line", f"{scratch}/txt")
    assert sorted(r.value for r in files.read_text(spark, f"{scratch}/txt").collect()) == ["l1", "l2", "l2"]


def test_upsert_keeps_untouched_rows_and_is_idempotent(spark, scratch):
    board = spark.createDataFrame([("a", 1.0), ("b", None), ("old", 9.0)], "id string, temp double")
    readings = spark.createDataFrame(
        [(1, "a", 5.0), (3, "a", 6.0), (2, "c", 7.0), (4, "c ", 8.0)],
        "seq long, id string, temperature double")
    updates = latest_per_key(readings, ["temperature"]).select(
        "id", F.col("temperature").alias("temp"), "seq")
    path = f"{scratch}/table"
    first = keyed.upsert_keyed_table(spark, path, updates, "id", ["temp"], "seq", initial=board)
    expected = {("a", 6.0), ("b", None), ("old", 9.0), ("c", 7.0), ("c ", 8.0)}
    assert {(r.id, r.temp) for r in first.collect()} == expected
    again = keyed.upsert_keyed_table(spark, path, updates, "id", ["temp"], "seq")
    assert {(r.id, r.temp) for r in again.collect()} == expected
    stale = spark.createDataFrame([("a", 0.0, 2)], "id string, temp double, seq long")
    after = keyed.upsert_keyed_table(spark, path, stale, "id", ["temp"], "seq")
    assert {(r.id, r.temp) for r in after.collect()} == expected


def test_topic_table_keeps_messages_as_sent(spark, scratch):
    rows = spark.createDataFrame([(1, "a", "x,1"), (2, None, "上升"), (2, None, "上升")], "n int, k string, value string")
    keyed.publish(rows, "alerts", key="k", headers=["n"], fmt="parquet", path=scratch)
    sent = spark.read.schema(MESSAGES).parquet(scratch)
    got = sent.select("topic", F.col("key").cast("string"), F.col("value").cast("string"), header_text("n"), header_text("other"))
    expected = [("alerts", "a", "x,1", "1", None), *[("alerts", None, "上升", "2", None)] * 2]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


class FakeHashClient:
    """Stands in for a Redis-style client in this test."""

    def __init__(self):
        self.hashes = {}

    def hset(self, name, mapping):
        self.hashes.setdefault(name, {}).update(mapping)


class FakeBulkClient:
    """Stands in for a search-cluster client in this test."""

    def __init__(self):
        self.docs = {}

    def bulk(self, operations):
        for action, body in zip(operations[::2], operations[1::2]):
            meta = action["index"]
            self.docs[(meta["_index"], meta["_id"])] = body


def test_store_writers_are_idempotent():
    rows = [{"field": "a", "value": "35.0"}, {"field": "b", "value": "1.0E7"}]
    client = FakeHashClient()
    write = keyed.hash_set_writer("temps")
    write(client, rows)
    write(client, rows)
    assert client.hashes == {"temps": {"a": "35.0", "b": "1.0E7"}}
    docs = [{"doc_id": "7", "id": "a", "tem": "35.0"}]
    bulk = FakeBulkClient()
    index = keyed.bulk_index_writer("myindex", "doc_id", ["id", "tem"])
    index(bulk, docs)
    index(bulk, docs)
    assert bulk.docs == {("myindex", "7"): {"id": "a", "tem": "35.0"}}


def test_merge_sql_quotes_identifiers():
    sql = keyed.jdbc_merge_sql("temps", "temps_staging", "id", ["temp"])
    assert sql.startswith('MERGE INTO "temps" t USING "temps_staging" s ON t."id" = s."id"')
    assert 'INSERT ("id", "temp")' in sql
