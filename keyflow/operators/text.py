"""Line tokens, word counts and line measures over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import space_tokens, utf16_length
from keyflow.operators.scan import DEFAULT_BUCKET_ROWS, Running, keyed_running


def line_tokens(df: DataFrame, *, line_id: str = "line_id", line: str = "line",
                token: str = "token") -> DataFrame:
    """One row per token: ``line_id``, 0-based ``pos`` and the token as written."""
    return df.select(line_id, F.posexplode(space_tokens(F.col(line))).alias("pos", token))


def word_count(df: DataFrame, *, line: str = "line") -> DataFrame:
    """Count of every distinct token over all lines (exact text, empty token included).

    Partial aggregation before the shuffle keeps the commonest word cheap.
    """
    return (df.select(F.explode(space_tokens(F.col(line))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def running_word_count(df: DataFrame, *, line_id: str = "line_id", line: str = "line",
                       bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running count per word at each occurrence, in (line_id, pos) order.

    A frequent word is split by line-id bucket instead of being counted in
    one task.
    """
    tokens = line_tokens(df, line_id=line_id, line=line, token="word")
    out = keyed_running(tokens, ["word"], [line_id, "pos"], [Running("running_count", "count")],
                        bucket_rows=bucket_rows)
    return out.select(line_id, "pos", "word", F.col("running_count").cast("bigint"))


def line_lengths(df: DataFrame, *, line_id: str = "line_id", line: str = "line") -> DataFrame:
    """Length of every line in UTF-16 code units."""
    return df.select(line_id, utf16_length(F.col(line)).alias("length"))


def exact_line_filter(df: DataFrame, target: str, *, line_id: str = "line_id",
                      line: str = "line") -> DataFrame:
    """Lines exactly equal to ``target`` (no trimming or case folding)."""
    return df.where(F.col(line) == F.lit(target)).select(line_id, line)
