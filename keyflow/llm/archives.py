"""Writing web pages to WARC archives and reading verified records back."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import written
from keyflow.session import run_dir
from keyflow.sources.tables import read_table

#: How every record begins; the reader cuts archives wherever it stands.
MAGIC = "WARC/1."
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record for each page, equal payloads only once.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``; other columns are
    ignored, and so are rows without an id.  A row that occurs twice makes two
    records.  The payload is the HTML in UTF-8; null counts
    as empty.  Of pages with equal payloads of ``min_revisit_bytes`` or more,
    that with the largest id becomes a response record and the others revisit
    records without a payload, which refer to it.  Each task writes one file.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    sized = pages.select("page_id", "digest", F.octet_length("html").alias("size")).where(F.col("size") >= min_revisit_bytes)
    shared = sized.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only the revisits are joined to the pages: Spark sends them to the tasks
    # when they are few, and moves pages only when they are many.
    revisits = written(sized.join(shared, "digest").where("page_id <> refers_to").select("page_id", "refers_to"), "archive-revisits")

    line = "\r\n"
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit(f"{MAGIC}1{line}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{line}WARC-Record-ID: <urn:page:"), "page_id", F.lit(f">{line}WARC-Target-URI: "), _plain_url(F.col("url")),
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), _base32(F.col("digest")), F.lit(f"{line}WARC-Payload-Length: "), F.octet_length("html"),
        F.when(revisit, F.concat(F.lit(f"{line}WARC-Refers-To: <urn:page:"), "refers_to", F.lit(f">{line}WARC-Profile: {_PROFILE}"))).otherwise(F.lit("")),
        F.lit(f"{line}Content-Length: "), F.octet_length(body), F.lit(line + line), body, F.lit(line))
    # The writer ends each record with the second of its two closing line breaks.
    pages.join(revisits, "page_id", "left").select(record.alias("value")).write.option("lineSep", line).text(path)


def _base32(digest: Column) -> Column:
    """RFC 4648 base32 of a SHA-1 digest given in hexadecimal: 5 bits to a letter."""
    bits = F.concat(*(F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 2), 40, "0") for i in range(4)))
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.concat_ws("", F.transform(
        F.sequence(F.lit(0), F.lit(31)), lambda i: F.substring(letters, F.conv(F.substring(bits, i * 5 + 1, F.lit(5)), 2, 10).cast("int") + 1, F.lit(1))))


def _plain_url(url: Column) -> Column:
    """A URL without white space and without the mark that starts a record."""
    return F.replace(F.regexp_replace(url, r"\s", "%20"), F.lit(MAGIC), F.lit(MAGIC[:-1] + "%2E"))


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the records of uncompressed WARC archives, each file in many tasks.

    A payload can contain what looks like the start of a record.  A record is
    therefore only believed when a chain of lengths leads to it:

    1. Each task finds all candidate starts in its part of a file, and where
       each candidate's length says that its successor starts.
    2. Within a part, the links are followed to the first start beyond it.
       Between parts, pointers are doubled from the start of every file, so a
       file of n parts takes about log2(n) rounds.
    3. Candidates that no chain reaches are text inside a payload, and go back
       to the record that they were cut from.

    A file is read up to the first record whose length leads nowhere; a record
    that the file's end cuts short is left out.  Returns ``file``, ``offset``,
    ``headers`` (by lower-case name), ``payload`` (null without ``payloads``),
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1 of the bytes read),
    one row per record.
    """
    pieces = _placed(_parts(spark, path), payloads)
    links = written(pieces.where("next is not null and offset >= 0").select("file", "part", "end", "offset", "next"), "archive-links")
    records = written(_reached(links), "archive-records")
    found = pieces.join(records, ["file", "offset"])
    result = found.where("payload_digest is not null")

    split = written(found.where("payload_digest is null").select("file", "offset", "next"), "archive-split-records")
    files = [row.file for row in split.select("file").distinct().collect()]
    if files:
        raw = pieces if payloads else _placed(_parts(spark, files), True)
        result = result.select(*_RECORD).unionByName(_rejoined(split, raw, payloads))
    return result.select(*_RECORD)


_RECORD = ["file", "offset", "headers", "payload", "payload_bytes", "payload_digest"]
_PARSED = "headers map<string,string>, payload binary, payload_bytes long, payload_digest string"
#: Width of the stretches of a file by which pieces find the record they belong to.
_STRETCH = 1 << 20


def _parts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The bytes between start marks, in the order of each part of each file."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("value"))


def _placed(parts: DataFrame, raw: bool) -> DataFrame:
    """Pieces with the offset of the start mark ahead of them; ``raw`` keeps their bytes."""
    cut = written(parts.mapInArrow(
        lambda batches: _cut(batches, raw), f"file string, part long, at long, size long, length long, raw binary, {_PARSED}"), "archive-pieces")
    by_part = Window.partitionBy("file").orderBy("part")
    end = F.sum("span").over(by_part)
    spans = cut.groupBy("file", "part").agg(F.sum("size").alias("span")).select("file", "part", end.alias("end"), (end - F.col("span")).alias("start"))
    offset = F.col("start") + F.col("at") - len(MAGIC)
    return cut.join(spans, ["file", "part"]).select(
        "file", "part", (F.col("end") - len(MAGIC)).alias("end"), offset.alias("offset"), (offset + F.col("length")).alias("next"), "raw", *_RECORD[2:])


def _parsed(value: bytes, raw: bool) -> tuple:
    """Length, headers, payload, its size and digest of the record that follows a start mark."""
    head = value.find(b"\r\n\r\n")
    fields = {}
    for line in value[:max(head, 0)].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, rest = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), rest.strip())
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        return None, None, None, None, None
    begin, end = head + 4, head + 4 + int(size)
    length = len(MAGIC) + end + 4
    if end > len(value):
        return length, fields, None, None, None
    payload = value[begin:end]
    return length, fields, payload if raw else None, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


_PARSED_TYPES = [pa.map_(pa.string(), pa.string()), pa.binary(), pa.int64(), pa.string()]


def _cut(batches: Iterator[pa.RecordBatch], raw: bool) -> Iterator[pa.RecordBatch]:
    here, at = None, 0
    for batch in batches:
        rows = []
        for file, part, value in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, part) != here:
                here, at = (file, part), 0
            length, fields, *rest = _parsed(value, raw)
            size = len(value) + len(MAGIC)
            rows.append((file, part, at, size, length, value if raw else None, fields and list(fields.items()), *rest))
            at += size
        kinds = [pa.string(), *[pa.int64()] * 4, pa.binary(), *_PARSED_TYPES]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)],
            names=["file", "part", "at", "size", "length", "raw", *_RECORD[2:]])


def _reached(links: DataFrame) -> DataFrame:
    """The offsets that a chain of links from the start of their file leads to."""
    exits = links.groupBy("file", "part").applyInPandas(_leave, "file string, offset long, next long")
    targets = exits.select("file", F.col("next").alias("offset")).distinct()
    jumps = written(exits.join(targets, ["file", "offset"], "left_semi").unionByName(exits.where("offset = 0")).distinct(), "archive-jumps")
    reached = jumps.select("file", F.lit(0).cast("long").alias("offset")).distinct().unionByName(
        links.where("offset = 0").select("file", "offset")).distinct()
    parts = links.groupBy("file").agg(F.countDistinct("part").alias("n")).agg(F.max("n")).first()[0] or 0
    for _ in range(int(parts).bit_length() if parts > 1 else 0):
        step = jumps.select("file", "offset", F.col("next").alias("over"))
        reached = written(reached.unionByName(reached.join(step, ["file", "offset"]).select("file", F.col("over").alias("offset"))).distinct(), "archive-reached")
        then = jumps.select("file", F.col("offset").alias("over"), "next")
        jumps = written(step.join(then, ["file", "over"]).select("file", "offset", "next"), "archive-jumps")
    return (
        links.join(reached.withColumn("entry", F.lit(True)), ["file", "offset"], "left")
        .groupBy("file", "part").applyInPandas(_walk, "file string, offset long"))


def _leave(part: pd.DataFrame) -> pd.DataFrame:
    """For each candidate, the first link of its chain that leads out of the part."""
    part = part.sort_values("offset", ascending=False)
    out: dict[int, int | None] = {}
    for offset, target, end in zip(part["offset"], part["next"], part["end"]):
        out[offset] = target if target >= end else out.get(target)
    found = [(offset, target) for offset, target in out.items() if target is not None]
    return pd.DataFrame({"file": part["file"].iloc[0], "offset": [x for x, _ in found], "next": [x for _, x in found]})


def _walk(part: pd.DataFrame) -> pd.DataFrame:
    """The candidates that lie on a chain from an entry of the part."""
    follow = dict(zip(part["offset"], part["next"]))
    found = set()
    for offset in part["offset"][part["entry"].notna()]:
        while offset in follow and offset not in found:
            found.add(offset)
            offset = follow[offset]
    return pd.DataFrame({"file": part["file"].iloc[0], "offset": sorted(found)})


def _rejoined(split: DataFrame, pieces: DataFrame, payloads: bool) -> DataFrame:
    """Records put together again from the pieces that marks in their payload cut them into."""
    stretches = F.sequence(F.floor(F.col("offset") / _STRETCH), F.floor(F.col("next") / _STRETCH))
    records = split.withColumn("stretch", F.explode(stretches))
    parts = pieces.select("file", F.col("offset").alias("place"), "raw", F.floor(F.col("offset") / _STRETCH).alias("stretch"))
    return (
        records.join(parts, ["file", "stretch"]).where("place >= offset and place < next")
        .groupBy("file", "offset").agg(F.array_sort(F.collect_list(F.struct("place", "raw"))).alias("pieces"))
        .select("file", "offset", F.col("pieces.raw").alias("pieces"))
        .mapInArrow(lambda batches: _join(batches, payloads), f"file string, offset long, {_PARSED}").where("payload_digest is not null"))


def _join(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pieces in batch.column(2).to_pylist():
            _, fields, *rest = _parsed(MAGIC.encode().join(pieces), payloads)
            rows.append((fields and list(fields.items()), *rest))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 4, _PARSED_TYPES))],
            names=_RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list the records that the archives then hold.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.  A revisit has no payload of its own; its size and
    digest are those of the payload that it stands for.
    """
    path = run_dir(spark, "page-archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    records = read_archive(spark, path, payloads=False)
    header = records["headers"]
    revisit = header["warc-type"] == "revisit"

    def page(name: str) -> Column:
        return F.regexp_extract(header[name], r"urn:page:(-?\d+)", 1).cast("long")

    return records.select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, header["warc-payload-length"].cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(header["warc-payload-digest"], ":", -1)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        header["warc-type"].alias("record_type"), F.when(revisit, page("warc-refers-to")).alias("refers_to"))
