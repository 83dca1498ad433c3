"""An hourly table per sensor that late readings correct.

Every micro-batch appends its readings to a store partitioned by day and then
recomputes the days it touched from that store.  No state has to outlive a
batch, no reading is too late, and copies (rows sharing a ``seq``) count once
whichever batch brings them, so replaying input changes nothing.  A batch reads
back only those days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.lateness import window_start
from keyflow.sources.readings import distinct_valid_readings, valid_readings

HOUR = 3600
DAY = 24 * HOUR
# Days are stored in a ring of partitions, so that neither their number nor the
# list of touched ones grows with the spread of the timestamps.
SLOTS = 1024
STORED = "seq long, id string, timestamp long, temperature double, slot int"
ROLLUP = ("id string, hour_start long, n_readings long, min_temperature double, "
          "max_temperature double, avg_temperature double")


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Count, lowest, highest and mean temperature per sensor and event-time hour."""
    hour = window_start(F.col("timestamp"), HOUR)
    return (distinct_valid_readings(readings).groupBy("id", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature")))


def _slot(seconds: str) -> Column:
    return F.pmod(F.floor(F.col(seconds) / DAY), F.lit(SLOTS)).cast("int")


def rollup_writer(path: str) -> Callable:
    """``foreachBatch`` sink keeping the hourly table below ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = valid_readings(batch).select("seq", "id", "timestamp", "temperature", _slot("timestamp").alias("slot"))
        rows.hint("rebalance", "slot").write.mode("append").partitionBy("slot").parquet(f"{path}/readings")
        touched = [r.slot for r in rows.select("slot").distinct().collect()]
        stored = spark.read.schema(STORED).parquet(f"{path}/readings").where(F.col("slot").isin(touched))
        hours = hourly_rollup(stored).withColumn("slot", _slot("hour_start"))
        (hours.hint("rebalance", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("slot").parquet(f"{path}/hours"))

    return write


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The hourly table kept by :func:`rollup_writer`."""
    return spark.read.schema(f"{ROLLUP}, slot int").parquet(f"{path}/hours").drop("slot")
