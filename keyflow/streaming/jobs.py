"""Streaming jobs: readings in, per-record or per-key results out.

Each ``*_writer`` function gives a ``foreachBatch`` sink with per-record results
(:mod:`keyflow.streaming.continued` says what it writes), each ``*_stream``
function a streaming DataFrame.  :func:`run_available` drives a query over what
has arrived so far and stops, which is how a scheduled incremental job runs.
Restarting with the same checkpoint folder continues where the last run
stopped: offsets, state and sink commits live in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.changelog import retract_messages, upsert_messages
from keyflow.operators.routing import write_outputs
from keyflow.operators.scan import Running
from keyflow.operators.text import line_tokens
from keyflow.sources.lines import route_lines
from keyflow.sources.readings import is_valid_reading
from keyflow.streaming.continued import running_writer
from keyflow.streaming.processors import RisingAlertProcessor

READINGS_SCHEMA = ("seq long, id string, timestamp long, temperature double, "
                   "arrival_time timestamp")
LINES_SCHEMA = "line_id long, file_name string, line_no int, line string"
TEXT_LINES_SCHEMA = "line_id long, file_name string, line string"
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int")


def file_stream(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``path`` as a stream, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def valid_stream(df: DataFrame) -> DataFrame:
    """Drop readings with a missing field or a NaN temperature."""
    return df.where(is_valid_reading())


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store, which ``transformWithState`` requires.

    Only a session still on the default provider is changed; a provider
    chosen by the cluster is kept.
    """
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def jump_alert_writer(path: str, threshold: float = 10.0) -> Callable:
    """Sink of temperature jump alerts, each sensor's last reading kept as state."""
    jumped = F.abs(F.col("temperature") - F.col("previous_temperature")) > threshold
    return running_writer(path, [Running("previous_temperature", "prev", "temperature")],
                          lambda rows: rows.where(jumped).select("seq", "id", "previous_temperature", "temperature"), columns=[])


def record_high_writer(path: str, records: DataFrame) -> Callable:
    """Sink of readings above the highest temperature that their sensor ever had.

    ``records`` has each known sensor's ``id`` and highest ``temperature`` before
    the stream began.  The first reading of any other sensor is its record, silently.
    """
    before_all = F.lit(-(1 << 63)).alias("seq")
    return running_writer(path, [Running("previous_record", "prev_max", "temperature")],
                          lambda rows: rows.where("temperature > previous_record").select("seq", "id", "temperature", "previous_record"),
                          columns=[], start=records.select("id", before_all, F.col("temperature").alias("previous_record")))


def running_count_writer(path: str) -> Callable:
    """Sink of the per-sensor running count at every reading."""
    return running_writer(path, [Running("running_count", "count")],
                          lambda rows: rows.select("seq", "id", "running_count"), columns=[])


def rolling_max_writer(path: str) -> Callable:
    """Sink of the per-record rolling maximum, timestamp of the sensor's first reading."""
    specs = [Running("max_temperature", "max", "temperature"), Running("first_timestamp", "first", "timestamp")]
    return running_writer(path, specs, lambda rows: rows.select(
        "seq", "id", F.col("first_timestamp").alias("timestamp"), "max_temperature"), columns=[])


def changelog_writer(path: str, retract: bool = False) -> Callable:
    """Sink of the per-record upsert or retract changelog of each sensor's count and mean."""
    specs = [Running("cnt", "count"), Running("_sum", "sum", "temperature")]
    if retract:
        return running_writer(path, [*specs, Running("_prev_sum", "prev_sum", "temperature")], retract_messages, columns=[])
    return running_writer(path, specs, upsert_messages, columns=[])


def rolling_sum_writer(path: str, reduce_ts: int | None = None) -> Callable:
    """Sink of the per-record running temperature sum.

    With ``reduce_ts`` the timestamp becomes that constant from a sensor's second
    reading on, as in a reducing state.
    """
    specs = [Running("_n", "count"), Running("temperature_sum", "sum", "temperature")]
    stamp = F.col("timestamp") if reduce_ts is None else F.when(F.col("_n") == 1, F.col("timestamp")).otherwise(reduce_ts)
    return running_writer(path, specs, lambda rows: rows.select(
        "seq", "id", stamp.cast("bigint").alias("timestamp"), "temperature_sum"), columns=["timestamp"])


def word_count_writer(path: str) -> Callable:
    """Sink of the running count per word at each occurrence in text lines."""
    return running_writer(path, [Running("running_count", "count")],
                          lambda rows: rows.select("line_id", "pos", "word", "running_count"),
                          key="word", order=["line_id", "pos"], dedupe=False,
                          prepare=lambda lines: line_tokens(lines.dropDuplicates(["line_id"]), token="word"))


def rising_alert_stream(df: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """Rising-temperature alerts with real processing-time timers."""
    rows = valid_stream(df).select("seq", "id", "temperature")
    use_rocksdb_state(df.sparkSession)
    return rows.groupBy("id").transformWithStateInPandas(
        statefulProcessor=RisingAlertProcessor(interval_seconds),
        outputStructType=RisingAlertProcessor.OUTPUT, outputMode="Append",
        timeMode="ProcessingTime")


def count_avg_stream(df: DataFrame, copies_within: str = "1 hour") -> DataFrame:
    """Count and mean per sensor, updated as readings arrive; run it in update mode.

    Copies of a reading share its ``seq`` and ``arrival_time``.  Those that come
    within ``copies_within`` of it are told apart by ``seq``, later ones are
    behind the watermark and dropped, so no state is kept for old readings.
    """
    rows = valid_stream(df).withWatermark("arrival_time", copies_within).dropDuplicatesWithinWatermark(["seq"])
    return rows.groupBy("id").agg(F.count("id").alias("cnt"), F.avg("temperature").alias("avgTemp"))


def updates_writer(path: str) -> Callable:
    """``foreachBatch`` sink of an update-mode stream: each micro-batch adds the rows it changed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/updates-{batch_id}")

    return write


def read_updated(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """The table that :func:`updates_writer` keeps: the latest row of every key."""
    rows = spark.read.option("recursiveFileLookup", True).parquet(path)
    values = [c for c in rows.columns if c not in (key, "batch")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(key, "last.*")


def event_time_window_max_stream(df: DataFrame, size: str = "4 seconds",
                                 delay: str = "3 seconds") -> DataFrame:
    """Hottest reading per sensor and event-time window, emitted when the watermark passes."""
    rows = (valid_stream(df)
            .withColumn("event_time", F.timestamp_seconds("timestamp"))
            .withWatermark("event_time", delay))
    best = F.max_by(F.struct("seq", "timestamp", "temperature"),
                    F.struct(F.col("temperature"), -F.col("seq")))
    return (rows.groupBy("id", F.window("event_time", size).alias("w")).agg(best.alias("b"))
                .select("id", F.unix_seconds(F.col("w.start")).alias("window_start"),
                        F.unix_seconds(F.col("w.end")).alias("window_end"),
                        "b.seq", "b.timestamp", "b.temperature"))


def run_available(df: DataFrame, checkpoint: str, sink: Callable | str, path: str | None = None,
                  output_mode: str = "append", timeout_s: float | None = None) -> None:
    """Process everything that has arrived, then stop.

    ``sink`` is a file format (``"parquet"``) written below ``path``, or a
    ``foreachBatch`` function ``(batch_df, batch_id)``.  The run takes as long
    as it needs; with ``timeout_s`` it ends in a ``TimeoutError`` when that
    passes first, and the next run goes on from the checkpoint.
    """
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(sink).option("path", path)
    query: StreamingQuery = writer.start()
    try:
        finished = query.awaitTermination() if timeout_s is None else query.awaitTermination(timeout_s)
        if query.exception():
            raise query.exception()
        if timeout_s is not None and not finished:
            raise TimeoutError(f"the input was not processed within {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()


def run_live(df: DataFrame, checkpoint: str, path: str, settle_s: float,
             trigger: str = "1 second", fmt: str = "parquet", timeout_s: float | None = None) -> None:
    """Run a processing-time query until its input is drained and timers had time to fire.

    Processing-time timers fire on the wall clock in later micro-batches, so the
    query is stopped after a whole micro-batch that began at least ``settle_s``
    seconds after the last one with input, however long each of them takes.  With ``timeout_s`` the run
    ends in a ``TimeoutError`` when that passes first.
    """
    import time

    query = (df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(processingTime=trigger).format(fmt).option("path", path).start())
    started = time.monotonic()
    last_input = None
    try:
        while True:
            if timeout_s is not None and time.monotonic() - started >= timeout_s:
                raise TimeoutError(f"the input was not processed within {timeout_s} s")
            time.sleep(0.5)
            if query.exception():
                break
            began = None
            for batch in query.recentProgress:
                began = datetime.fromisoformat(batch["timestamp"])
                if last_input is None or batch["numInputRows"] > 0:
                    last_input = began
            if began and (began - last_input).total_seconds() >= settle_s:
                break
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def ingest_writer(path: str, route: Callable[[DataFrame], DataFrame] = route_lines) -> Callable:
    """``foreachBatch`` sink splitting each micro-batch into readings and quarantine in one pass.

    ``route`` is :func:`keyflow.sources.lines.route_lines` for landed lines
    or :func:`keyflow.sources.kafka.route_records` for Kafka records.  Each
    batch writes to its own ``batch=<id>`` folder, so a batch replayed
    after a failure replaces its earlier output.
    :func:`keyflow.operators.routing.read_output` reads either table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_outputs(route(batch), f"{path}/batch={batch_id}")

    return write
