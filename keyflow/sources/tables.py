"""Loading named Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Columns and filters applied later are pushed into the Parquet scan by
    Catalyst, so callers select only what they use.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
