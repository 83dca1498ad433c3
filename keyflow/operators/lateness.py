"""Event-time windows with a watermark, allowed lateness and late-row capture.

In batch the watermark is replayed exactly: before each row (in arrival
order) it is the largest event time of all earlier rows, across keys, less
the delay.  This models a watermark that advances after every record.  The
running maximum is a global scan done per arrival bucket (see
:mod:`keyflow.operators.scan`), so no partition ever holds all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_BUCKET_ROWS, Running, keyed_running

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def window_start(ts: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned window ``[k*size, (k+1)*size)`` holding ``ts``."""
    return ts - F.pmod(ts, F.lit(size_seconds))


def with_watermark_before(df: DataFrame, delay_seconds: int, *, order: str = "seq",
                          ts: str = "timestamp", dedupe: bool = True, seen: int | None = None,
                          bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``watermark``: max ``ts`` of all rows earlier in ``order``, less the delay.

    ``seen`` is the largest ``ts`` before the rows of ``df``; without it the
    watermark of the first row is null.  Redelivered copies are dropped.
    """
    out = keyed_running(df, [], [order], [Running("_wm", "prev_max", ts)],
                        dedupe=dedupe, bucket_rows=bucket_rows)
    return out.withColumn("watermark", F.greatest("_wm", F.lit(seen)) - F.lit(delay_seconds)).drop("_wm")


def late_classes(df: DataFrame, size_seconds: int = 15, delay_seconds: int = 3,
                 lateness_seconds: int = 60, *, order: str = "seq", ts: str = "timestamp",
                 seen: int | None = None, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Classify rows as on time, late but accepted, or too late for their window.

    Adds ``window_start``, ``window_end``, ``watermark`` and ``class``:
    ``on_time`` while the watermark is below the window end, ``late_accepted``
    up to ``lateness_seconds`` after it, ``too_late`` from then on.
    """
    out = with_watermark_before(df, delay_seconds, order=order, ts=ts, seen=seen, bucket_rows=bucket_rows)
    start = window_start(F.col(ts), size_seconds)
    out = (out.withColumn("window_start", start)
              .withColumn("window_end", start + F.lit(size_seconds)))
    wm, end = F.col("watermark"), F.col("window_end")
    cls = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
            .when(wm < end + F.lit(lateness_seconds), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))
    return out.withColumn("class", cls)


def allowed_lateness_sum(classified: DataFrame, value: str = "temperature",
                         key: str = "id") -> DataFrame:
    """Final window sums counting on-time and accepted late rows.

    ``late_rows`` is the number of revisions the window emitted.  A plain
    partial/final hash aggregate: a hot key is combined map-side first.
    """
    counted = classified.where(F.col("class") != F.lit(TOO_LATE))
    return (counted.groupBy(key, "window_start", "window_end")
            .agg(F.sum(value).alias(f"sum_{value}"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.count(F.when(F.col("class") == F.lit(LATE_ACCEPTED), 1)).alias("late_rows")))


def late_side_output(classified: DataFrame) -> DataFrame:
    """Rows too late even for the allowed lateness of their window."""
    return classified.where(F.col("class") == F.lit(TOO_LATE))


def window_max_by(df: DataFrame, size_seconds: int = 4, delay_seconds: int = 3, *,
                  key: str = "id", order: str = "seq", ts: str = "timestamp",
                  value: str = "temperature",
                  bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Whole hottest row per key and event-time window under a watermark.

    Rows whose window has closed (window end at or below the watermark
    before them) are dropped.  Ties go to the earliest arrival.
    ``delay_seconds=0`` gives the ascending-timestamp watermark.
    """
    marked = with_watermark_before(df.select(order, key, ts, value), delay_seconds,
                                   order=order, ts=ts, bucket_rows=bucket_rows)
    start = window_start(F.col(ts), size_seconds)
    end = start + F.lit(size_seconds)
    kept = (marked.withColumn("window_start", start).withColumn("window_end", end)
                  .where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))))
    best = F.max_by(F.struct(F.col(order), F.col(ts), F.col(value)),
                    F.struct(F.col(value), -F.col(order)))
    return (kept.groupBy(key, "window_start", "window_end").agg(best.alias("_best"))
                .select(key, "window_start", "window_end",
                        F.col(f"_best.{order}").alias(order), F.col(f"_best.{ts}").alias(ts),
                        F.col(f"_best.{value}").alias(value)))


def behind_counts(df: DataFrame, *, order: str = "seq", ts: str = "timestamp",
                  bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Rows per number of seconds that ``ts`` lies behind the largest earlier one (0 if ahead)."""
    seen = with_watermark_before(df.select(order, ts), 0, order=order, ts=ts, bucket_rows=bucket_rows)
    behind = F.greatest(F.col("watermark") - F.col(ts), F.lit(0).cast("bigint"))
    return seen.groupBy(behind.alias("behind_seconds")).agg(F.count(F.lit(1)).alias("n_readings"))


def share_within(counts: DataFrame) -> DataFrame:
    """Add to :func:`behind_counts` the share of all rows at most that far behind."""
    running = keyed_running(counts, [], ["behind_seconds"], [Running("_within", "sum", "n_readings")])
    total = counts.select(F.sum("n_readings")).scalar()
    return running.select("behind_seconds", "n_readings", (F.col("_within") / total).alias("share_within"))
