"""Mixing the texts of several sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import written
from keyflow.sources.tables import read_table

#: Words in a block, and blocks in an output shard.
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
#: Weights of the sources in order, repeating, and how often a source may be used.
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Documents that one task puts in order.
BUCKET_ROWS = 10_000
#: Slots that are made by one task.
RUN_SLOTS = 1 << 14
#: Rounds of the pseudorandom permutation.
ROUNDS = 24


def mix_sources(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Place the documents' words in output shards, each source by its weight.

    ``docs`` has ``doc_id`` (long), ``text`` and ``source``; other columns are
    ignored.  A row without an id counts as empty.  Words are separated by white space; null, empty
    and blank texts have none and are never placed.

    1. Sources in code-point order, null last, weigh 1, 2, 3, 1, ...  Together
       they fill as many words as there are.  A source is used three times at
       most; what it leaves is shared among the others by weight.
    2. The words of each source are packed into blocks of ``BLOCK_WORDS``; the
       last block of a source may be shorter.
    3. Every source puts as many slots as its target needs into one deck.  A
       pseudorandom permutation deals the deck to the shards.  The counts of
       the sources in a shard are a multinomial draw, on the condition that all
       shards together hit the targets.
    4. Another permutation per source maps its slots to its blocks, so every
       block is used before one is used again.  Slots and blocks are joined by
       source and block index.

    Runs with the same rows and seed agree.  Returns the documents (``doc_id``,
    ``size``, ``source_id``, ``source_size``, ``target``) and the mix
    (``shard``, ``place``, ``doc_id``, ``first_word``, ``n_words``), one row for
    each part of a document in a slot.
    """
    text = F.when(F.col("doc_id").isNotNull(), F.coalesce("text", F.lit(""))).otherwise("")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = written(docs.select("doc_id", "source", words.alias("size")), "mix-sizes")
    sources = written(_targets(sized), "mix-sources")
    rows = sized.join(sources, sized.source.eqNullSafe(sources.source)).select(
        "doc_id", "size", "source_id", "source_size", "target")

    parts = _packed(rows)
    slots = _dealt(sources, seed)
    # Slots grow from a few rows per source, so their estimated size is far too
    # small; without the hints Spark would broadcast them all.
    mix = slots.hint("merge").join(parts, ["source_id", "block"]).select("shard", "place", "doc_id", "first_word", "n_words")
    return rows, mix


def _targets(sized: DataFrame) -> DataFrame:
    """One row per source: its number, size, target and numbers of blocks and slots."""
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_id") % len(WEIGHTS) + 1).cast("int"))
    by_name, by_need, all_rows = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("need", "source_id"), Window.partitionBy()
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_id", (F.row_number().over(by_name) - 1).cast("long"))
        .withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_REPEATS)
        .withColumn("need", F.col("most") / F.col("weight")))
    # Sources fill up in the order of ``need``.  The share of a unit of weight
    # rises while full sources leave words to the rest, then would fall.
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0))
    share = left / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    sources = sources.withColumn("share", share).withColumn("share", F.max("share").over(all_rows))
    target = F.least(F.col("share") * F.col("weight"), F.col("most").cast("double"))
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") / F.col("source_size") - passes) * F.col("n_blocks")).cast("long")
    return (
        sources.withColumn("target", target).withColumn("n_blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn("n_slots", F.when(F.col("source_size") > 0, passes * F.col("n_blocks") + rest).otherwise(0))
        .select("source", "source_id", "source_size", "target", "n_blocks", "n_slots",
                (F.sum("n_slots").over(by_name) - F.col("n_slots")).alias("first_slot"), F.sum("n_slots").over(all_rows).alias("all_slots")))


def _packed(rows: DataFrame) -> DataFrame:
    """The parts of documents in each block of their source, laid end to end."""
    buckets = 1 + rows.count() // BUCKET_ROWS
    rows = rows.where("size > 0").select("doc_id", "size", "source_id", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"))
    in_source = Window.partitionBy("source_id").orderBy("bucket")
    starts = rows.groupBy("source_id", "bucket").agg(F.sum("size").alias("words")).select(
        "source_id", "bucket", (F.sum("words").over(in_source) - F.col("words")).alias("bucket_start"))
    in_bucket = Window.partitionBy("source_id", "bucket").orderBy("doc_id")
    start, end = F.col("start"), F.col("start") + F.col("size")
    first = F.greatest(start, F.col("block") * BLOCK_WORDS)
    return (
        rows.withColumn("before", F.sum("size").over(in_bucket) - F.col("size"))
        .join(starts, ["source_id", "bucket"]).withColumn("start", F.col("bucket_start") + F.col("before"))
        .withColumn("block", F.explode(F.sequence(F.floor(start / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
        .select("source_id", "block", "doc_id", (first - start).alias("first_word"),
                (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - first).alias("n_words")))


def _dealt(sources: DataFrame, seed: int) -> DataFrame:
    """Every slot with its shard, its place there, and the block that fills it."""
    runs = sources.where("n_slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_slots") - 1) / RUN_SLOTS))))
    # A run is one row until its slots are made, so Spark would put all runs in one task; a given number of partitions stays.
    n_runs = runs.count()
    slots = runs.repartition(max(n_runs, 1), "source_id", "run").withColumn("slot", F.explode(F.sequence(
        F.col("run") * RUN_SLOTS, F.least(F.col("n_slots"), (F.col("run") + 1) * RUN_SLOTS) - 1)))
    place = permuted(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit(seed), F.lit(-1).cast("long"))
    block = permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), F.lit(seed), F.col("source_id"))
    return slots.select("source_id", block.alias("block"), place.alias("place")).select(
        "source_id", "block", F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"), (F.col("place") % SHARD_BLOCKS).alias("place"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Map 0 ... size - 1 one to one onto the same numbers, pseudorandomly.

    In each round a number and its mirror image about a random point change
    places or do not, as a hash of the larger of the two decides.
    """
    def swap(x: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, step), size) - x, size)
        return F.when(F.xxhash64(*key, step, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index.cast("long"), swap)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each row of the ``documents`` table.

    ``taken`` counts repeats; ``first_shard`` is the first output shard with a
    part of the document, or null.
    """
    return words_taken(*mix_sources(read_table(spark, data_dir, "documents")))


def words_taken(rows: DataFrame, mix: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words taken from it."""
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("shard").alias("first_shard"))
    return rows.join(taken.hint("merge"), "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_shard")
