"""From a table of documents to a deduplicated, clean and balanced corpus.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns they came with; the last one returns the mix.  ``docs``
has ``doc_id`` (long), ``text``, ``lang`` and ``source``.  Documents without a
``doc_id`` cannot be told apart and are dropped by the exact-duplicate stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.benchmark_overlap import benchmark_matches
from keyflow.llm.exact_duplicates import exact_duplicate_groups
from keyflow.llm.languages import UNKNOWN, language_of, learn_languages
from keyflow.llm.near_duplicates import near_duplicate_groups
from keyflow.llm.source_mixing import mix_sources, words_taken
from keyflow.llm.tables import written
from keyflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, whose language cannot be told.

    Short texts whose words several languages share stay.
    """
    found = language_of(docs["text"], spark, learn_languages(docs))
    return docs.where(found["lang_pred"] != UNKNOWN)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal apart from white space.

    Rows that repeat a document, id and all, count once.
    """
    kept = exact_duplicate_groups(docs).where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("repeats"))
    repeated = not kept.where("repeats > 1").isEmpty()
    docs = docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi")
    return docs.dropDuplicates(["doc_id", "text"]) if repeated else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the ``benchmark`` table."""
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return words_taken(*mix_sources(docs))


STAGES = [
    ("languages", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing the result of each."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
