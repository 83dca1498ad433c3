"""Per-record keyed results over a stream, continued from micro-batch to micro-batch.

A micro-batch is a table, so its running values come from the scan that batch
jobs use (:mod:`keyflow.operators.scan`), which spreads a hot key over tasks.
Earlier micro-batches leave one small row per key (a count window: the rows that
later windows still need), which is joined to the new rows and continued.

Each ``foreachBatch`` sink here keeps three folders below its path:

* ``results/batch=N``: the results of micro-batch N;
* ``skipped/batch=N``: rows at or before the last one applied for their key,
  that is redelivered copies and rows that arrive out of order.  They change no
  result, and none of them is lost;
* ``state``: what micro-batch N leaves for the next one, in one of two folders
  that take turns.

Micro-batch N reads the state of N - 1 and replaces only that of N - 2 and its own
results, so one that is replayed after a failure neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.lateness import allowed_lateness_sum, late_classes, late_side_output, with_watermark_before
from keyflow.operators.scan import DEFAULT_BUCKET_ROWS, Running, keyed_count_window_mean, keyed_running
from keyflow.sources.readings import valid_readings

_BEFORE = "_before"


class BatchState:
    """What a sink carries from one micro-batch to the next.

    ``start`` is what the first micro-batch finds, such as the results of a batch job.
    """

    def __init__(self, path: str, start: DataFrame | None = None) -> None:
        self.path = path
        self.start = start

    def before(self, spark: SparkSession, batch_id: int, empty: DataFrame) -> DataFrame:
        """What the previous micro-batch left; ``empty`` gives the columns where there is nothing yet."""
        if batch_id:
            return spark.read.parquet(self._folder(batch_id - 1))
        return empty.where(F.lit(False)) if self.start is None else self.start

    def write(self, state: DataFrame, batch_id: int) -> None:
        state.write.mode("overwrite").parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'even' if batch_id % 2 == 0 else 'odd'}"


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """All results that a sink of this module has written below ``path``."""
    return spark.read.parquet(f"{path}/results").drop("batch")


def _position(order: Sequence[str], prefix: str = "") -> Column:
    columns = [F.col(f"{prefix}{c}") for c in order]
    return columns[0] if len(columns) == 1 else F.struct(*[c.alias(n) for c, n in zip(columns, order)])


def _new_rows(rows: DataFrame, ends: DataFrame, key: str, order: Sequence[str], skipped_path: str) -> DataFrame:
    """Rows after the last one applied for their key, which ``ends`` holds.

    All other rows are written to ``skipped_path``.  Rows after the last one applied
    for any key are new in any case; only older ones are held against their key's.
    """
    newest = ends.agg(F.max(order[0])).first()[0]
    if newest is None or rows.select(F.coalesce(F.min(order[0]) > F.lit(newest), F.lit(True))).first()[0]:
        rows.where(F.lit(False)).write.mode("overwrite").parquet(skipped_path)
        return rows
    last = ends.select(key, F.struct(*order).alias(_BEFORE))
    older = rows.where(F.col(order[0]) <= F.lit(newest)).join(last, key, "left")
    applied = F.coalesce(_position(order) <= _position(order, f"{_BEFORE}."), F.lit(False))
    older.where(applied).select(*rows.columns).write.mode("overwrite").parquet(skipped_path)
    later = rows.where(F.coalesce(F.col(order[0]) > F.lit(newest), F.lit(True)))
    return later.unionByName(older.where(~applied).select(*rows.columns))


def _continued(spec: Running, specs: Sequence[Running]) -> Column:
    """A running value of the micro-batch, continued from the key's earlier rows."""
    value = F.col(spec.name)
    if spec.kind == "prev_sum":
        total = F.col(f"{_BEFORE}.{_sum_name(spec, specs)}")
        return F.coalesce(total + value, value, total)
    before = F.col(f"{_BEFORE}.{spec.name}")
    return {"count": lambda: F.coalesce(before, F.lit(0)) + value,
            "sum": lambda: F.coalesce(before + value, value),
            "max": lambda: F.greatest(before, value),
            "prev_max": lambda: F.greatest(before, value),
            "first": lambda: F.coalesce(before, value),
            "prev": lambda: F.coalesce(value, before)}[spec.kind]()


def _sum_name(spec: Running, specs: Sequence[Running]) -> str:
    return next(s.name for s in specs if s.kind == "sum" and s.column == spec.column)


def _left_behind(spec: Running) -> Column:
    """What a key's last row leaves for the next micro-batch."""
    value = F.col(spec.name)
    if spec.kind == "prev":
        value = F.col(spec.column)
    elif spec.kind == "prev_max":
        value = F.greatest(value, F.col(spec.column))
    return value.alias(spec.name)


def running_writer(path: str, specs: Sequence[Running], result: Callable[[DataFrame], DataFrame], *,
                   key: str = "id", order: Sequence[str] = ("seq",), dedupe: bool = True,
                   prepare: Callable[[DataFrame], DataFrame] = valid_readings, columns: Sequence[str] | None = None,
                   start: DataFrame | None = None, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Callable:
    """``foreachBatch`` sink of per-record results made from running values.

    ``prepare`` turns a micro-batch into rows, ``specs`` are added to them as in
    :func:`keyflow.operators.scan.keyed_running`, and ``result`` turns those rows
    into results.  The columns that ``specs`` name hold no nulls; ``prev_sum``
    needs a ``sum`` of the same column beside it.  With ``columns``, ``result`` gets only
    these besides the key, the order and what ``specs`` name, and no others are shuffled.  ``start`` has one row per key
    with the running values to go on from, and order values below all others.
    """
    order = list(order)
    state = BatchState(f"{path}/state", start)
    kept = [s for s in specs if s.kind != "prev_sum"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch)
        blank = [(F.col(s.column) if s.column else F.lit(0).cast("bigint")).alias(s.name) for s in kept]
        ends = state.before(batch.sparkSession, batch_id, rows.select(key, *order, *blank))
        new = _new_rows(rows, ends, key, order, f"{path}/skipped/batch={batch_id}")
        if columns is not None:
            used = {key, *order, *columns, *[s.column for s in specs]}
            new = new.select(*[c for c in rows.columns if c in used])
        running = keyed_running(new, [key], order, specs, dedupe=dedupe, bucket_rows=bucket_rows)
        before = ends.select(key, F.struct(*[s.name for s in kept]).alias(_BEFORE))
        running = running.join(before, key, "left").select(*new.columns, *[_continued(s, specs).alias(s.name) for s in specs]).persist()
        try:
            result(running).write.mode("overwrite").parquet(f"{path}/results/batch={batch_id}")
            last = running.select(key, *order, *[_left_behind(s) for s in kept]).unionByName(ends)
            newest = [F.max_by(c, _position(order)).alias(c) for c in ends.columns if c != key]
            state.write(last.groupBy(key).agg(*newest), batch_id)
        finally:
            running.unpersist()

    return write


def count_window_writer(path: str, size: int = 10, slide: int = 2, *, value: str = "temperature",
                        key: str = "id", order: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Callable:
    """``foreachBatch`` sink of count-window means: at every ``slide``-th row of a key, over its last ``size``.

    The state holds each key's last ``size - 1`` rows (at least one) with their numbers.
    """
    state = BatchState(f"{path}/state")
    keep = max(size - 1, 1)
    mean = f"avg_{value}"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = valid_readings(batch)
        tails = state.before(batch.sparkSession, batch_id, rows.select(key, order, value, F.lit(0).cast("bigint").alias("n")))
        ends = tails.groupBy(key).agg(F.max(order).alias(order), (F.max("n") - F.count("n")).alias("gone"))
        new = _new_rows(rows, ends, key, [order], f"{path}/skipped/batch={batch_id}")
        both = (new.select(key, order, value, F.lit(True).alias("new"))
                   .unionByName(tails.select(key, order, value, F.lit(False).alias("new"))))
        # Rows that left the state count towards a row's number, but are in no window any more.
        both = both.join(ends.select(key, "gone"), key, "left").fillna(0, ["gone"])
        means = keyed_count_window_mean(both, [key], [order], value, size, 1, dedupe=True,
                                        bucket_rows=bucket_rows)
        means = means.withColumn("n", F.col("n") + F.col("gone")).persist()
        try:
            due = means.where(F.col("new") & (F.col("n") % slide == 0)).select(order, key, "n", mean)
            due.write.mode("overwrite").parquet(f"{path}/results/batch={batch_id}")
            last = means.groupBy(key).agg(F.max("n").alias("last"))
            tail = means.join(last, key).where(F.col("n") > F.col("last") - keep)
            state.write(tail.select(key, order, value, "n"), batch_id)
        finally:
            means.unpersist()

    return write


def sensors_by_count_writer(path: str, *, key: str = "id", order: str = "seq") -> Callable:
    """``foreachBatch`` sink that counts the keys with each ``cnt``, from retract changelog messages alone.

    An add counts its key under its ``cnt``, a retraction takes it away again.
    Both are summed map-side, so a hot key's messages cancel out before they are
    shuffled.  Messages at or before the last one applied for their key are
    skipped, so a replayed changelog changes nothing.  :func:`read_sensors_by_count`
    reads the table.
    """
    applied, table = BatchState(f"{path}/applied"), BatchState(f"{path}/table")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ends = applied.before(spark, batch_id, batch.select(key, order))
        new = _new_rows(batch.select(key, order, "cnt", "is_add"), ends, key, [order], f"{path}/skipped/batch={batch_id}")
        signed = new.select("cnt", F.when(F.col("is_add"), 1).otherwise(-1).cast("bigint").alias("n_sensors"))
        before = table.before(spark, batch_id, signed.withColumn("batch", F.lit(0))).drop("batch")
        counts = signed.unionByName(before).groupBy("cnt").agg(F.sum("n_sensors").alias("n_sensors"))
        table.write(counts.where("n_sensors <> 0").withColumn("batch", F.lit(batch_id)), batch_id)
        applied.write(new.select(key, order).unionByName(ends).groupBy(key).agg(F.max(order).alias(order)), batch_id)

    return write


def read_sensors_by_count(spark: SparkSession, path: str) -> DataFrame:
    """The table kept by :func:`sensors_by_count_writer`, as its last micro-batch left it."""
    versions = spark.read.schema("cnt long, n_sensors long, batch int").option("recursiveFileLookup", True).parquet(f"{path}/table")
    latest = versions.select(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == latest).drop("batch")


def silence_writer(path: str, gap_seconds: int = 10, delay_seconds: int = 3, *, key: str = "id",
                   ts: str = "timestamp", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Callable:
    """``foreachBatch`` sink of alerts for keys that send nothing for ``gap_seconds`` of event time.

    Every reading sets a timer.  It is due when the watermark, which readings of
    all keys move on, passes its time by the gap, and gives an alert unless the key
    has a later reading within the gap.  The watermark moves on at every
    reading and those behind it are ignored, so alerts do not depend on how the
    stream is cut.  The state holds the timers not yet due, the newest reading's among them.
    """
    timers = BatchState(f"{path}/state")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = valid_readings(batch).select("seq", key, ts)
        before = timers.before(batch.sparkSession, batch_id, rows.select(key, ts))
        seen = before.agg(F.max(ts)).first()[0]
        in_time = with_watermark_before(rows, delay_seconds, ts=ts, seen=seen).where(f"watermark is null or {ts} > watermark")
        moments = in_time.select(key, ts).unionByName(before).distinct().withColumn("_back", -F.col(ts)).persist()
        try:
            due = moments.agg(F.max(ts)).first()[0]
            is_due = F.col(ts) + gap_seconds <= F.lit(due) - delay_seconds
            spaced = keyed_running(moments, [key], ["_back"], [Running("_next", "prev", ts)], bucket_rows=bucket_rows)
            silent = F.coalesce(F.col("_next") > F.col(ts) + gap_seconds, F.lit(True))
            spaced.where(is_due & silent).select(
                key, F.col(ts).alias(f"last_{ts}"), ((F.col(ts) + gap_seconds) * 1000).alias("fire_ms")
            ).write.mode("overwrite").parquet(f"{path}/results/batch={batch_id}")
            timers.write(moments.where(~is_due).select(key, ts), batch_id)
        finally:
            moments.unpersist()

    return write


def late_data_writer(path: str, size_seconds: int = 15, delay_seconds: int = 3, lateness_seconds: int = 60) -> Callable:
    """``foreachBatch`` sink of window sums with allowed lateness, and of readings too late for them.

    The watermark moves on at every reading, as in :mod:`keyflow.operators.lateness`,
    so results do not depend on how the stream is cut.  ``results`` has the new
    sums of the windows that a micro-batch changed (the latest row of a window
    holds), ``late/batch=N`` the readings that came too late.  Windows are kept
    until the watermark passes their end by the allowed lateness.
    """
    last_state, window_state = BatchState(f"{path}/state"), BatchState(f"{path}/windows")
    window = ["id", "window_start", "window_end"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = valid_readings(batch).select("seq", "id", "timestamp", "temperature")
        ends = last_state.before(spark, batch_id, rows.select("id", "seq", "timestamp"))
        seen = ends.agg(F.max("timestamp")).first()[0]
        new = _new_rows(rows, ends, "id", ["seq"], f"{path}/skipped/batch={batch_id}")
        classes = late_classes(new, size_seconds, delay_seconds, lateness_seconds, seen=seen).persist()
        try:
            late_side_output(classes).write.mode("overwrite").parquet(f"{path}/late/batch={batch_id}")
            sums = allowed_lateness_sum(classes)
            kept = window_state.before(spark, batch_id, sums)
            totals = (sums.withColumn("changed", F.lit(True)).unionByName(kept.withColumn("changed", F.lit(False)))
                          .groupBy(*window).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in window],
                                                F.max("changed").alias("changed")))
            totals.where("changed").drop("changed").write.mode("overwrite").parquet(f"{path}/results/batch={batch_id}")
            last = classes.select("id", "seq", "timestamp").unionByName(ends).groupBy("id").agg(
                F.max("seq").alias("seq"), F.max("timestamp").alias("timestamp"))
            newest = last.agg(F.max("timestamp")).first()[0] or 0
            still_open = F.col("window_end") + lateness_seconds > newest - delay_seconds
            window_state.write(totals.where(still_open).drop("changed"), batch_id)
            last_state.write(last, batch_id)
        finally:
            classes.unpersist()

    return write
