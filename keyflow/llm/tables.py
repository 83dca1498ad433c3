"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyflow.session import run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The result no longer depends on the steps before it: a lost executor costs
    a read, not a recomputation, and Spark knows the table's size when it
    chooses how to join it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
