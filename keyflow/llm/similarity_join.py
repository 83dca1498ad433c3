"""All documents whose word runs are alike, joined by the rare runs they must share.

Two linked sets share most of their members.  Under any order of all
shingles, each set's first few (its prefix) must then hold a common one.  The
join uses several orders: all put rare shingles first and break ties by
different hashes.  The first order finds candidates; sharing a prefix shingle under
the others too is the condition for comparing them.

A shingle in the prefix of many documents would pair them all.
:mod:`keyflow.llm.group_links` finds the links of such a group without doing so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.llm.group_links import TRAITS, likely_among, links_in_groups, prefix, shingle_counts, shingle_sets, traits
from keyflow.llm.tables import written
from keyflow.llm.words import mix, text_slices
from keyflow.sources.tables import read_table


def similar_documents(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """Connected components of documents whose shingle sets are alike.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are separated by white space and A-Z count as a-z.  A document's set
    holds its distinct runs of ``shingle_words`` words; a shorter text is one
    run; a null, empty or blank text has an empty set and is linked with
    nothing.  Two documents are linked when the shared part of their sets is at
    least ``percent`` % of the joint set.  No link between components is missed.

    Rows that repeat an id belong together if their texts are alike; rows
    without an id are returned, but link nothing.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id`` (the smallest id that links reach),
    one row per document.
    """
    texts = docs.select("doc_id", "text")
    counts = shingle_counts(texts, shingle_words)
    signed = written(texts.mapInArrow(
        lambda batches: _sign(batches, shingle_words, percent, counts),
        f"doc_id long, low long, high long, prefix array<long>, {TRAITS}"), "similar-signatures")
    same_set = ["n_shingles", "low", "high"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    members = written(signed.select("doc_id", *same_set).join(classes, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "similar-classes")

    # Copies that are kept by chance are linked like any other document.
    classed = likely_among(signed.select("doc_id", "prefix", "n_shingles", "weight"), members.where("doc_id = class_id").select(F.col("doc_id").alias("id")))
    groups = classed.select(F.explode("prefix").alias("key"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "weight")
    links = links_in_groups(groups, signed, texts, shingle_words, percent, counts)
    roots = components(links, "similar-components").select(F.col("id").alias("class_id"), "root")
    return members.join(roots, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("root", "class_id").alias("component_id"))


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Fingerprint, prefix and traits of every set."""
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            rows = []
            for own in shingle_sets(batch.column(1)[start:stop], width):
                low, high = (int(x.sum(dtype=np.uint64).view(np.int64)) for x in (own, mix(own)))
                rows.append((low, high, prefix(own, counts, 0, percent).view(np.int64), *traits(own, counts, percent)))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), *[pa.binary()] * 3]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[start:stop], *(pa.array(x, kind) for x, kind in zip(zip(*rows), types))],
                names=["doc_id", "low", "high", "prefix", "n_shingles", "weight", "parity", "short", "others"])


def document_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the ``documents`` table that share 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))
