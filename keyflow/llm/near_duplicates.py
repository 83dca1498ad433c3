"""Near-duplicate documents, found with an LSH forest of sorted signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.llm.group_links import TRAITS, confirmed_links, links_in_groups, shingle_counts, traits
from keyflow.llm.neighbours import sorted_neighbours
from keyflow.llm.tables import written
from keyflow.llm.words import WHITE_SPACE, binary_column, hash_shingles, hash_words, mix, odd_numbers, text_slices
from keyflow.sources.tables import read_table

#: Sorted orders of the forest and min-hashes that each order starts with.
TREES, LEAVES = 16, 6
#: Min-hashes two documents must share in some order to be compared in full.
#: At a similarity of 0.8 all 16 orders miss a pair once in 100,000 times.
DEPTH = 3
#: Places between compared neighbours of an order.
REACH = 2


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Rows that repeat an id share a group; a row without an id is never kept.
    Words are separated by white space and A-Z count as a-z.  A document's set holds its distinct runs of ``shingle_words`` words;
    a shorter text is one run; a null, empty or blank text has an empty set and
    is like no other.  Two documents are linked when the shared part of their
    sets is at least ``percent`` % of the joint set.

    1. Every text gets the size and a 128-bit fingerprint of its set, and
       ``TREES * LEAVES`` min-hashes.  Documents with equal sets form a class,
       represented by its smallest id; only representatives go on.
    2. Each tree of the forest sorts the representatives by its own min-hashes.
       Neighbours share the longest prefixes; they are the candidates.
    3. Candidates are compared on their full sets, taken from the whole texts.
    4. A region of the forest (documents that share ``DEPTH`` min-hashes of a
       tree) may hold more members than compared places.  There, short bit patterns
       of all members that are still apart are compared, so that no link is missed.
    5. Connected components of the confirmed links give the groups.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of
    the group) and ``kept`` (true for that document), one row per document.
    """
    texts = docs.select("doc_id", "text")
    counts = shingle_counts(texts, shingle_words)
    signed = written(texts.mapInArrow(
        lambda batches: _sign(batches, shingle_words, percent, counts),
        f"doc_id long, low long, high long, signature binary, {TRAITS}"), "near-duplicate-signatures")
    same_set = ["n_shingles", "low", "high"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    members = written(signed.select("doc_id", *same_set).join(classes, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "near-duplicate-classes")
    forest = signed.where("n_shingles > 0").select("doc_id", "signature", "n_shingles", "weight").join(members.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")

    rows = forest.select(F.explode(F.array(*_prefixes(2 * LEAVES))).alias("key"), F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("pos"))
    pairs = sorted_neighbours(rows, 1 + 2 * DEPTH, REACH, "near-duplicate-candidates")
    pairs = written(
        pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).where("a < b").distinct(), "near-duplicate-pairs")
    links = confirmed_links(pairs, signed, texts, shingle_words, percent)

    regions = forest.select(F.explode(F.array(*(F.xxhash64(x) for x in _prefixes(2 * DEPTH)))).alias("key"), F.col("doc_id").alias("id"),
                            F.col("n_shingles").alias("size"), "weight")
    crowded = regions.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > REACH + 1).select("key")
    links = links_in_groups(regions.join(crowded, "key"), signed, texts, shingle_words, percent, counts, links)
    roots = components(links, "near-duplicate-groups").select(F.col("id").alias("class_id"), "root")
    group = F.coalesce("root", "class_id")
    return members.join(roots, "class_id", "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(False)).alias("kept"))


def _prefixes(size: int) -> list[Column]:
    """The first ``size`` bytes of a signature in every tree, behind the tree's number."""
    doubled = F.concat("signature", "signature")
    return [F.concat(F.lit(bytes([tree])), F.substring(doubled, 1 + 2 * LEAVES * tree, size)) for tree in range(TREES)]


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    factors = odd_numbers(TREES * LEAVES, 11)
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            shingles, bounds = hash_shingles(*hash_words(batch.column(1)[start:stop], WHITE_SPACE), width)
            n = stop - start
            rows = []
            low, high = (np.zeros(n, np.uint64) for _ in range(2))
            for i in range(n):
                own = np.unique(shingles[bounds[i]:bounds[i + 1]])
                low[i], high[i] = own.sum(), mix(own).sum()
                rows.append(traits(own, counts, percent))
            leaves = np.zeros((n, len(factors)), np.uint16)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                for j, factor in enumerate(factors):
                    leaves[full, j] = mix(np.minimum.reduceat(shingles * factor, bounds[full])) & np.uint64(0xFFFF)
            types = [pa.int64(), pa.int64(), *[pa.binary()] * 3]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[start:stop], *(pa.array(x.view(np.int64)) for x in (low, high)), binary_column(leaves),
                 *(pa.array(x, kind) for x, kind in zip(zip(*rows), types))],
                names=["doc_id", "low", "high", "signature", "n_shingles", "weight", "parity", "short", "others"])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, at 85 % of three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
