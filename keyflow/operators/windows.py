"""Tumbling windows over a clock column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.lateness import window_start
from keyflow.sources.readings import drop_redeliveries


def tumbling_count(df: DataFrame, size: str = "10 seconds", *, key: str = "id",
                   clock: str = "arrival_time") -> DataFrame:
    """Rows per key and epoch-aligned window of ``clock``; empty windows give no row.

    Returns ``key``, ``window_start``, ``window_end_ms`` (window end as epoch
    milliseconds) and ``count``.  The aggregate is combined map-side, so a
    hot key costs one partial row per task.
    """
    return (df.groupBy(key, F.window(F.col(clock), size).alias("w"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select(key, F.col("w.start").alias("window_start"),
                      F.unix_millis(F.col("w.end")).alias("window_end_ms"), "count"))


def far_from_median(df: DataFrame, threshold: float = 10.0, size_seconds: int = 600, *, key: str = "id",
                    order: str = "seq", ts: str = "timestamp", value: str = "temperature") -> DataFrame:
    """Rows whose value lies more than ``threshold`` from the median of their key's window.

    Medians are exact.  Each task first counts the distinct values of its part
    of a window, so a hot key's rows never meet in one task.  Only windows whose
    lowest or highest value is far from the median can hold such rows; the
    others are dropped before rows and medians are joined.  Redelivered
    copies (rows sharing ``order``) count once.
    """
    rows = df.select(order, key, window_start(F.col(ts), size_seconds).alias("window_start"), value)
    median = f"median_{value}"
    medians = drop_redeliveries(rows, order).groupBy(key, "window_start").agg(
        F.median(value).alias(median), F.min(value).alias("_low"), F.max(value).alias("_high"))
    wide = medians.where((F.col(median) - F.col("_low") > threshold) | (F.col("_high") - F.col(median) > threshold))
    far = rows.join(wide.drop("_low", "_high"), [key, "window_start"]).where(F.abs(F.col(value) - F.col(median)) > threshold)
    return drop_redeliveries(far, order).select(order, key, "window_start", value, median)
