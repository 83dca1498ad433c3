"""Jobs over free-text shift-log lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import text
from keyflow.sources.tables import read_table

# Tokens in SQL: the Java split on ' ' (leading and inner empties kept,
# trailing ones dropped; '' gives one empty token; spaces only give none).
_TOKENS_SQL = """WITH tok AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM text_lines),
tokens AS (
  SELECT line_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
         unnest(tokens) AS token
  FROM tok)
"""


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line."""
    return text.line_tokens(read_table(spark, data_dir, "text_lines"))


LINE_TOKENS_SQL = _TOKENS_SQL + "SELECT line_id, pos, token FROM tokens\n"


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every token over all lines."""
    return text.word_count(read_table(spark, data_dir, "text_lines"))


BATCH_WORD_COUNT_SQL = _TOKENS_SQL + "SELECT token AS word, count(*) AS count FROM tokens GROUP BY token\n"


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per word at each occurrence, in line order."""
    return text.running_word_count(read_table(spark, data_dir, "text_lines"))


STREAM_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT line_id, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS running_count
FROM tokens
"""


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every line in UTF-16 code units."""
    return text.line_lengths(read_table(spark, data_dir, "text_lines"))


LINE_LENGTHS_SQL = r"""
SELECT line_id, CAST(length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g'))
                     AS INTEGER) AS length
FROM text_lines
"""


def exact_line_filter(spark: SparkSession, data_dir: str, target: str = "checked ok") -> DataFrame:
    """Lines exactly equal to ``target``."""
    return text.exact_line_filter(read_table(spark, data_dir, "text_lines"), target)


EXACT_LINE_FILTER_SQL = "SELECT line_id, line FROM text_lines WHERE line = 'checked ok'\n"
