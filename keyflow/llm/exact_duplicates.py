"""Exact duplicates, found by comparing lists of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import written
from keyflow.sources.tables import read_table

#: A chunk ends at the first punctuation mark after its 256th character, or
#: after 1,024 characters without one.
CHUNK = r"(?s)(?:.{256,1023}?\p{Punct}|.{1,1024})"


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    A row without an id only stays for lack of another and is never ``kept``;
    of a row that occurs twice both copies are.  The characters U+0009 to U+000D and U+0020 are
    deleted before texts are compared; a null text counts as empty, and all
    empty texts are equal.  Of equal texts, that with the most characters
    before the deletion stays, then that with the smallest ``doc_id``.

    1. One pass cuts every whole text into chunks at places that its content
       chooses, and keeps a short identifier and a SHA-256 digest per chunk.
    2. An identifier is verified when all its chunks have one digest.  Should
       two chunks ever share an identifier, the digests take its place.
    3. Texts are equal when their ordered identifier lists are.  Long texts
       never move between executors.

    Returns ``doc_id``, ``keep_id`` (the document that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the compared text), one row per document.
    """
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    recipes = written(
        docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), bare.alias("bare"))
        .select("doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"), F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)).alias("chunks"))
        .select("doc_id", "n_chars", "text_sha256",
                F.transform("chunks", lambda chunk: F.xxhash64(chunk)).alias("ids"),
                F.transform("chunks", lambda chunk: F.unhex(F.sha2(chunk, 256))).alias("digests")), "exact-duplicate-recipes")
    chunks = recipes.select(F.explode(F.arrays_zip("ids", "digests")).alias("chunk")).select("chunk.*")
    clashes = chunks.groupBy("ids").agg(F.min("digests").alias("low"), F.max("digests").alias("high")).where("low <> high")
    recipe = "ids" if clashes.isEmpty() else "digests"

    rows = recipes.select("doc_id", "n_chars", "text_sha256", F.col(recipe).alias("recipe"))
    # The complement of an id orders ids the other way round.
    groups = rows.groupBy("recipe").agg(
        F.max(F.struct(F.col("doc_id").isNotNull(), "n_chars", F.bitwise_not("doc_id").alias("rest"))).alias("best"), F.count("*").alias("group_size"))
    groups = groups.select("recipe", F.bitwise_not("best.rest").alias("keep_id"), "group_size")
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))
