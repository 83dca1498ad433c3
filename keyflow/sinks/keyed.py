"""Keyed last-write-wins sinks.

A keyed sink (hash fields, search documents, database rows) holds one value
per key, and the value of the latest write wins.  Writing each row in
arrival order makes the final state depend on delivery order and repeats
work for a hot key; instead the latest row per key is computed with a
map-side-combined aggregate and written once per key.  Every write carries
the order value it came from, so replaying input that was already applied
is a no-op: an older or equal order never overwrites a newer one.

:func:`merge_snapshot` applies such updates to a keyed Parquet table with
Spark itself (a full outer join on the key).  The client writers push the
same rows to an external store from each partition, opening one client per
task; the client is supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_snapshot(target: DataFrame, updates: DataFrame, key: str,
                   values: Sequence[str], order: str | None = None) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``.

    Keys only in ``target`` keep their row, null values included; keys in
    ``updates`` take the update's values (when both sides carry ``order``,
    only a newer or equal update wins).  Keys match exactly.  Both sides
    hold one row per key, so the join has no hot key.
    """
    t = target.select(key, *[F.col(v).alias(f"_t_{v}") for v in values],
                      *([F.col(order).alias("_t_o")] if order and order in target.columns else []))
    u = updates.select(key, *[F.col(v).alias(f"_u_{v}") for v in values],
                       *([F.col(order).alias("_u_o")] if order else []), F.lit(True).alias("_u"))
    joined = t.join(u, on=key, how="full_outer")
    take = F.col("_u").isNotNull()
    if order and "_t_o" in joined.columns:
        take = take & (F.col("_t_o").isNull() | (F.col("_u_o") >= F.col("_t_o")))
    cols = [F.col(key)]
    for v in values:
        cols.append(F.when(take, F.col(f"_u_{v}")).otherwise(F.col(f"_t_{v}")).alias(v))
    if order:
        keep_order = F.col("_u_o") if "_t_o" not in joined.columns else \
            F.when(take, F.col("_u_o")).otherwise(F.col("_t_o"))
        cols.append(keep_order.alias(order))
    return joined.select(*cols)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Materialise a keyed table version as Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, client_factory: Callable[[], Any],
                     write_batch: Callable[[Any, list], None], batch_size: int = 500) -> None:
    """Send rows to an external store in batches, one client per task.

    ``write_batch(client, rows)`` must be idempotent per key (HSET, index
    with a document id, MERGE), which makes task retries safe.
    """

    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch = []
            for row in rows:
                batch.append(row)
                if len(batch) >= batch_size:
                    write_batch(client, batch)
                    batch = []
            if batch:
                write_batch(client, batch)
        finally:
            close = getattr(client, "close", None)
            if callable(close):
                close()

    df.foreachPartition(run)


def hash_set_writer(hash_name: str, field: str = "field", value: str = "value"):
    """``write_batch`` for a Redis-style hash: one pipelined HSET per batch."""
    if not hash_name:
        raise ValueError("hash_name is required")

    def write_batch(client: Any, rows: list) -> None:
        client.hset(hash_name, mapping={r[field]: r[value] for r in rows})

    return write_batch


def bulk_index_writer(index: str, doc_id: str, body: Sequence[str]):
    """``write_batch`` for a search index: bulk index actions with explicit ids."""

    def write_batch(client: Any, rows: list) -> None:
        actions = []
        for r in rows:
            actions.append({"index": {"_index": index, "_id": r[doc_id]}})
            actions.append({c: r[c] for c in body})
        client.bulk(operations=actions)

    return write_batch


def jdbc_merge_sql(table: str, staging: str, key: str, values: Sequence[str]) -> str:
    """Standard SQL MERGE from a staging table into ``table`` by ``key``."""
    sets = ", ".join(f'"{v}" = s."{v}"' for v in values)
    cols = ", ".join(f'"{c}"' for c in [key, *values])
    src = ", ".join(f's."{c}"' for c in [key, *values])
    return (f'MERGE INTO "{table}" t USING "{staging}" s ON t."{key}" = s."{key}" '
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({src})")


def jdbc_upsert(df: DataFrame, url: str, table: str, key: str, values: Sequence[str],
                properties: dict[str, str]) -> None:
    """Upsert one row per key into a database table through a staging table.

    Spark's JDBC writer loads the rows in parallel into ``<table>_staging``;
    one MERGE then applies them, so a retried load leaves the target as a
    single application would.  Needs the database's JDBC driver on the
    classpath.
    """
    if not url or not table:
        raise ValueError("url and table are required")
    staging = f"{table}_staging"
    df.select(key, *values).write.mode("overwrite").jdbc(url, staging, properties=properties)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(jdbc_merge_sql(table, staging, key, values))
        stmt.close()
    finally:
        conn.close()


def publish(df: DataFrame, topic: str, *, value: str = "value", key: str | None = None,
            headers: Sequence[str] = (), fmt: str = "kafka", **options: str) -> None:
    """Send one message per row to ``topic``; columns in ``headers`` travel as its headers.

    With ``fmt="kafka"`` (which needs the Spark Kafka connector) ``options`` name
    the brokers, and delivery is at least once: a retried task may send its rows
    again.  With a file format and a ``path`` the messages are kept as a table
    with a Kafka record's columns.
    """
    def data(column: str) -> Column:
        return F.col(column).cast("string").cast("binary")

    sent = [F.struct(F.lit(h).alias("key"), data(h).alias("value")) for h in headers]
    columns = [F.lit(topic).alias("topic"), (data(key) if key else F.lit(None).cast("binary")).alias("key"),
               data(value).alias("value"), *([F.array(*sent).alias("headers")] if sent else [])]
    df.select(*columns).write.format(fmt).options(**options).mode("append").save()


def _versions(spark, path: str, finished: bool = True) -> list[str]:
    """Version folders ``v000001`` ... below ``path``, oldest first.

    A write that ended early leaves a folder without ``_SUCCESS``; it only
    counts when ``finished`` is false.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    names = sorted(n for n in names if n.startswith("v") and n[1:].isdigit())
    done = jvm.org.apache.hadoop.fs.Path
    return [n for n in names if not finished or fs.exists(done(f"{path}/{n}/_SUCCESS"))]


def read_keyed_table(spark, path: str) -> DataFrame | None:
    """Current version of a keyed Parquet table, or None when it has none yet."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path}/{versions[-1]}") if versions else None


def upsert_keyed_table(spark, path: str, updates: DataFrame, key: str, values: Sequence[str],
                       order: str | None = None, initial: DataFrame | None = None) -> DataFrame:
    """Merge ``updates`` into the keyed Parquet table at ``path`` and return the new version.

    Each merge writes a new version folder, so readers never see a partly
    written table, and a merge that fails or is cut off leaves the previous
    version current: only finished versions are read.
    ``initial`` seeds the table when it has no version yet.  Replaying
    updates that were already applied yields the same content.
    """
    current = read_keyed_table(spark, path)
    if current is None:
        current = initial
    if current is None:
        schema_cols = [key, *values, *([order] if order else [])]
        current = updates.select(*schema_cols).limit(0)
    return write_version(spark, path, merge_snapshot(current, updates, key, values, order))


def write_version(spark, path: str, table: DataFrame) -> DataFrame:
    """Make ``table`` the current version of the table at ``path`` and read it back."""
    versions = _versions(spark, path, finished=False)
    target = f"{path}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    write_snapshot(table, target)
    return spark.read.parquet(target)
