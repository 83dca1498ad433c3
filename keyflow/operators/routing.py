"""Routing rows to named outputs and merging streams.

A route is a column, not a separate job: one pass tags each row and every
output is a filter on the tag, so the input is read once whatever the
number of outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def tag_outputs(df: DataFrame, condition: Column, main: str = "main",
                side: str = "lowTemp", tag: str = "output") -> DataFrame:
    """Tag rows ``main`` where ``condition`` holds and ``side`` otherwise."""
    return df.withColumn(tag, F.when(condition, F.lit(main)).otherwise(F.lit(side)))


def outputs(tagged: DataFrame, names: Sequence[str], tag: str = "output") -> dict[str, DataFrame]:
    """One DataFrame per output name (a filter on the tag column)."""
    return {name: tagged.where(F.col(tag) == F.lit(name)) for name in names}


def write_outputs(tagged: DataFrame, path: str, tag: str = "output", fmt: str = "parquet") -> None:
    """Write every output in one pass, one sub-folder per tag value."""
    tagged.write.mode("overwrite").partitionBy(tag).format(fmt).save(path)


def read_output(spark: SparkSession, path: str, name: str, schema: str, tag: str = "output") -> DataFrame:
    """The rows of one output that :func:`write_outputs` wrote at or below ``path``."""
    columns = StructType.fromDDL(schema).names
    rows = spark.read.schema(f"{schema}, {tag} string").parquet(path)
    return rows.where(F.col(tag) == name).select(*columns)


def split_high_low(df: DataFrame, threshold: float = 37.0, value: str = "temperature",
                   route: str = "route") -> DataFrame:
    """Route to ``high`` strictly above ``threshold``, ``low`` otherwise."""
    return df.withColumn(route, F.when(F.col(value) > F.lit(threshold), F.lit("high"))
                                 .otherwise(F.lit("low")))


def connect(first: DataFrame, second: DataFrame, first_map: Sequence[Column],
            second_map: Sequence[Column]) -> DataFrame:
    """Map each input with its own projection and merge them into one schema."""
    return first.select(*first_map).unionByName(second.select(*second_map))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge same-schema inputs, keeping every row."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def labelled(df: DataFrame, label: str, column: str = "label") -> DataFrame:
    """Mark every row with a label, as a labelled print sink prefixes its lines."""
    return df.withColumn(column, F.lit(label))


def shuffle_rows(df: DataFrame, n: int, column: str = "partition") -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin), keys ignored; ``column`` is a row's partition.

    A partition is dealt in slices, each read by a task of its own, so that with
    few partitions a task does not grow to an ``n``-th of all rows.  There are
    about as many slices as the session has shuffle partitions.
    """
    slices = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n)
    return df.repartition(n * slices).withColumn(column, F.spark_partition_id() % n)


def partition_by_key(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """Hash-partition into ``n`` partitions so each key lies in exactly one."""
    return df.repartition(n, F.col(key))
