"""Tokenising and measuring text the way the record-at-a-time jobs do.

Both functions are plain Catalyst expressions, so they run inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Split ``line`` on U+0020 with Java's ``String.split(" ")`` rule.

    Empty tokens between two spaces and before a leading space are kept,
    trailing empty tokens are dropped, an empty line gives one empty token
    and a line of spaces only gives none.  Tabs, zero-width spaces and
    punctuation stay inside tokens.  ``rtrim`` strips only U+0020, which is
    exactly the trailing-empties rule.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
             .when(trimmed == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ")))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: code points above U+FFFF count twice."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
