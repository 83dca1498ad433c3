"""A data source for landed gateway files: every line with its file and line number.

Files are listed and read through Arrow's file systems, so the folder may
be local, HDFS or an object store URI.

Spark's text source gives lines but not their position in the file, and
the position identifies a line (for quarantine reports and for re-landed
files).  This source reads each file of a folder as one input partition and
yields ``(file_name, line_no, line)``, splitting lines on ``\\n`` only so a
trailing ``\\r`` stays part of the line, as it is in the landed text.

Register once per session, then read like any format::

    spark.dataSource.register(LandedLinesDataSource)
    spark.read.format("landed_lines").option("path", "/landing").load()

The format ``growing_lines`` follows files that still grow, as a stream.  Its rows are
``(file_name, byte_offset, line)``: a line number would need all bytes before it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Bytes read at once, and bytes of files that one task of a stream reads.
CHUNK_BYTES = 1 << 20
PART_BYTES = 64 << 20


class FilePartition(InputPartition):
    """One landed file."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.path = path


class LandedLinesReader(DataSourceReader):
    def __init__(self, folder: str, suffix: str) -> None:
        self.folder = folder
        self.suffix = suffix

    def partitions(self):
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.folder)
        infos = filesystem.get_file_info(fs.FileSelector(base))
        names = sorted(i.base_name for i in infos
                       if i.type == fs.FileType.File and i.base_name.endswith(self.suffix))
        return [FilePartition(posixpath.join(self.folder, n)) for n in names]

    def read(self, partition: FilePartition):
        from pyarrow import fs

        filesystem, path = fs.FileSystem.from_uri(partition.path)
        name = posixpath.basename(path)
        with filesystem.open_input_file(path) as handle:
            size = handle.size()
            number = 0
            for number, (_, line) in enumerate(finished_lines(handle, 0, size), start=1):
                yield name, number, line
            start = line_start(handle, size)
            if rest := handle.read_at(size - start, start):
                yield name, number + 1, rest.decode("utf-8", errors="replace")


def line_start(handle, at: int) -> int:
    """Where the line that holds byte ``at`` begins."""
    while at:
        before = max(0, at - CHUNK_BYTES)
        found = handle.read_at(at - before, before).rfind(b"\n")
        if found >= 0:
            return before + found + 1
        at = before
    return 0


def finished_lines(handle, start: int, end: int) -> Iterator[tuple[int, str]]:
    """The lines whose line feed lies in bytes ``start`` to ``end``, each with its own first byte.

    A file can be cut into ranges anywhere: each line belongs to one of them.
    """
    begin = line_start(handle, start)
    pieces = [handle.read_at(start - begin, begin)]
    for at in range(start, end, CHUNK_BYTES):
        *lines, rest = handle.read_at(min(CHUNK_BYTES, end - at), at).split(b"\n")
        for line in lines:
            pieces.append(line)
            data = b"".join(pieces)
            yield begin, data.decode("utf-8", errors="replace")
            begin += len(data) + 1
            pieces = []
        pieces.append(rest)


@dataclass
class Ranges(InputPartition):
    """Byte ranges ``(path, start, end)`` that one task reads."""

    ranges: list[tuple[str, int, int]]


class GrowingLinesReader(DataSourceStreamReader):
    """Follows a folder of files that only grow and gives every line once its line feed has arrived.

    The offset of the stream is the size of every file, so a batch that is
    replayed reads the same bytes.  Large additions are shared among tasks, small
    ones are read together.
    """

    def __init__(self, folder: str, suffix: str, part_bytes: int) -> None:
        self.folder = folder
        self.suffix = suffix
        self.part_bytes = part_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.folder)
        files = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
        return {f.base_name: f.size for f in sorted(files, key=lambda f: f.base_name)
                if f.type == fs.FileType.File and f.base_name.endswith(self.suffix)}

    def partitions(self, start: dict, end: dict) -> list[Ranges]:
        parts, room = [], 0
        for name, size in end.items():
            at = start.get(name, 0)
            while at < size:
                if not room:
                    parts.append(Ranges([]))
                    room = self.part_bytes
                stop = min(size, at + room)
                parts[-1].ranges.append((posixpath.join(self.folder, name), at, stop))
                room -= stop - at
                at = stop
        return parts

    def read(self, partition: Ranges) -> Iterator[tuple[str, int, str]]:
        from pyarrow import fs

        for uri, start, end in partition.ranges:
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_file(path) as handle:
                for begin, line in finished_lines(handle, start, end):
                    yield posixpath.basename(path), begin, line


class LandedLinesDataSource(DataSource):
    """Format ``landed_lines``: options ``path`` (a folder), ``suffix`` (default ``.csv``) and, for streams, ``part_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "landed_lines"

    def schema(self) -> str:
        return "file_name string, line_no int, line string"

    def _folder(self) -> str:
        folder = self.options.get("path")
        if not folder:
            raise ValueError("option 'path' is required")
        return folder

    def reader(self, schema) -> LandedLinesReader:
        return LandedLinesReader(self._folder(), self.options.get("suffix", ".csv"))


class GrowingLinesDataSource(LandedLinesDataSource):
    """Format ``growing_lines``: the stream of :class:`GrowingLinesReader`, with the options of ``landed_lines``."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file_name string, byte_offset long, line string"

    def streamReader(self, schema) -> GrowingLinesReader:
        return GrowingLinesReader(self._folder(), self.options.get("suffix", ".csv"), int(self.options.get("part_bytes", PART_BYTES)))
