"""Per-key count and mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.sources.readings import drop_redeliveries


def count_avg(df: DataFrame, value: str = "temperature", *, key: str = "id",
              dedupe_on: str | None = "seq") -> DataFrame:
    """``(key, cnt, avgTemp)`` per key, after dropping redelivered copies."""
    rows = drop_redeliveries(df.select(dedupe_on, key, value), dedupe_on) if dedupe_on else df
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avgTemp"))


def filtered_count_avg(df: DataFrame, target_id: str, value: str = "temperature", *,
                       key: str = "id", dedupe_on: str | None = "seq") -> DataFrame:
    """Count and mean of one key; the equality filter reaches the Parquet scan."""
    return count_avg(df.where(F.col(key) == F.lit(target_id)), value, key=key, dedupe_on=dedupe_on)
