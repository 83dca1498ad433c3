"""Rearranging texts so that a model learns to fill in their middle.

Texts are kept as short compressed frames that can be read one by one.  A
frame knows how many lines and characters the text has up to its end, so the
frames in which a text is cut are found without reading the others, and whole
frames move to their new place as they are.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.words import text_slices
from keyflow.sources.tables import read_table

#: Marks ahead of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters in a frame.
FRAME_CHARS = 1 << 16

_FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("lines", pa.int64()), ("chars", pa.int64())]))
#: Order in which the parts of a text (0 prefix, 1 middle, 2 suffix) stand in each form.
_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


def compressed_frames(docs: DataFrame, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Store every text as independent zstandard frames.

    ``docs`` has ``doc_id`` (long) and ``text``; a null or empty text has no
    frames.  Returns ``doc_id``, ``marked`` (the text holds one of the marks)
    and ``frames``: the bytes of each frame, with the lines and characters up
    to its end.  A line ends with a line feed; the last one may lack it.
    """
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    return docs.select("doc_id", marked.alias("marked"), text.alias("text")).mapInArrow(
        lambda batches: _compress(batches, frame_chars), "doc_id long, marked boolean, frames array<struct<data: binary, lines: long, chars: long>>")


def fill_in_middle(stored: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Cut texts in three between lines and put the middle last.

    ``stored`` comes from ``compressed_frames``.  Both cuts, the choice of
    ``percent`` % of the texts and, of these, of ``spm_percent`` % that begin
    with the suffix depend on ``seed`` and ``doc_id`` only.  All other texts,
    empty ones and those that hold a mark already stay ``plain``.  Rows that
    repeat an id are cut by the same numbers; a missing id counts as the text ``None``.

    Returns ``doc_id``, ``n`` (lines), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``: the
    frames of the new text in order.  Joined, they are one zstandard stream.
    """
    return stored.select("doc_id", "marked", "frames").mapInArrow(
        lambda batches: _rearrange(batches, seed, percent, spm_percent),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def output_texts(transformed: DataFrame) -> DataFrame:
    """The new texts themselves: ``doc_id``, ``form`` and ``text``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = b"".join(_contents(batch.column(2)[i].as_py())).decode()
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[i:i + 1] for k in (0, 1)), pa.array([text])], names=["doc_id", "form", "text"])

    return transformed.select("doc_id", "form", "output").mapInArrow(read, "doc_id long, form string, text string")


def with_digests(transformed: DataFrame) -> DataFrame:
    """Replace ``output`` by the SHA-256 of the new text and of the text put back in its old order.

    Frames are read one after the other, so no text is ever held whole.
    """
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new, old = [], []
            for form, frames in zip(batch.column("form").to_pylist(), batch.column("output")):
                frames = frames.as_py()
                new.append(_sha256(frames))
                old.append(new[-1] if form == "plain" else _sha256(restored(frames, form)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(new, pa.string()), pa.array(old, pa.string())],
                names=[*kept, "output_sha256", "restored_sha256"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return transformed.select(*kept, "output").mapInArrow(digest, schema)


def restored(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the original text, from those of its new form."""
    if form == "plain":
        return output
    marks = _mark_frames()
    order = _ORDERS[form]
    places = [output.index(marks[part]) for part in order] + [len(output)]
    parts = {part: output[a + 1:b] for part, a, b in zip(order, places, places[1:])}
    return parts[0] + parts[1] + parts[2]


def _mark_frames() -> list[bytes]:
    """The frames of the marks, in the order prefix, middle, suffix."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return [squeeze(mark.encode()) for mark in (PREFIX, MIDDLE, SUFFIX)]


def _contents(frames: Iterable[bytes]) -> Iterator[bytes]:
    reader = zstandard.ZstdDecompressor()
    return (reader.decompress(frame) for frame in frames)


def _sha256(frames: Iterable[bytes]) -> str:
    total = hashlib.sha256()
    for data in _contents(frames):
        total.update(data)
    return total.hexdigest()


def _compress(batches: Iterator[pa.RecordBatch], frame_chars: int) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for start, stop in text_slices(batch.column(2)):
            rows = []
            for text in batch.column(2)[start:stop].to_pylist():
                frames, lines = [], 0
                for at in range(0, len(text), frame_chars):
                    piece = text[at:at + frame_chars]
                    lines += piece.count("\n")
                    last = at + len(piece) == len(text)
                    frames.append({"data": squeeze(piece.encode()), "lines": lines + (last and not piece.endswith("\n")), "chars": at + len(piece)})
                rows.append(frames)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k)[start:stop] for k in (0, 1)), pa.array(rows, _FRAMES)], names=["doc_id", "marked", "frames"])


def _rearrange(batches: Iterator[pa.RecordBatch], seed: int, percent: int, spm_percent: int) -> Iterator[pa.RecordBatch]:
    squeeze, marks = zstandard.ZstdCompressor(level=1).compress, _mark_frames()
    for batch in batches:
        rows = []
        for doc_id, marked, frames in zip(*(batch.column(k).to_pylist() for k in range(3))):
            n = frames[-1]["lines"] if frames else 0
            digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
            one, other, chosen, swapped = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
            if not frames or marked or chosen % 100 >= percent:
                rows.append((n, "plain", None, None, [frame["data"] for frame in frames]))
                continue
            form = "spm" if swapped % 100 < spm_percent else "psm"
            first, second = sorted((one % (n + 1), other % (n + 1)))
            parts, chars = _parts(frames, (first, second), squeeze)
            output = [frame for part in _ORDERS[form] for frame in (marks[part], *parts[part])]
            rows.append((n, form, chars[0], chars[1] - chars[0], output))
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * 5, types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _parts(frames: list[dict], cuts: tuple[int, int], squeeze) -> tuple[list[list[bytes]], list[int]]:
    """The frames ahead of, between and behind two cuts, and the characters ahead of each cut.

    A cut is given as the lines ahead of it.  Only frames that hold a cut are read.
    """
    read = cache(lambda i: next(_contents([frames[i]["data"]])))

    def place(cut: int) -> tuple[int, int, int]:
        if cut == 0:
            return 0, 0, 0
        if cut == frames[-1]["lines"]:
            return len(frames), 0, frames[-1]["chars"]
        i = bisect_left(frames, cut, key=itemgetter("lines"))
        lines, chars = (frames[i - 1]["lines"], frames[i - 1]["chars"]) if i else (0, 0)
        end = 0
        for _ in range(cut - lines):
            end = read(i).index(b"\n", end) + 1
        return i, end, chars + len(read(i)[:end].decode())

    def between(i: int, start: int, j: int, stop: int) -> list[bytes]:
        if i == j:
            return [squeeze(read(i)[start:stop])] if start < stop else []
        first = [squeeze(read(i)[start:])] if start else [frames[i]["data"]]
        return first + [frame["data"] for frame in frames[i + 1:j]] + ([squeeze(read(j)[:stop])] if stop else [])

    (i, start, ahead), (j, stop, chars) = map(place, cuts)
    return [between(0, 0, i, start), between(i, start, j, stop), between(j, stop, len(frames), 0)], [ahead, chars]


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-middle forms of the ``documents`` table, with digests of the new and the restored texts."""
    return with_digests(fill_in_middle(compressed_frames(read_table(spark, data_dir, "documents"))))
