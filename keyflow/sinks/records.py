"""A sink that writes records one by one: JSON lines, one file per task.

Each task opens its file before its first record and closes it after its last.
Files have hidden names until all tasks are done, so a failed or repeated task
adds nothing to the feed.  The folder may be local, HDFS or an object store URI
that all executors can write.

Register once per session, then write like any format::

    spark.dataSource.register(RecordLinesDataSource)
    alerts.write.format("record_lines").mode("append").save("/feeds/alerts")

A stream written in this format commits batch by batch: the folder ``batches``
names the files of each micro-batch, and :func:`read_batches` reads only those.  A
micro-batch that is replayed takes the place of its first run.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class RecordFile:
    """One task's output: ``open``, ``write`` per record, ``close``."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.name = f"part-{uuid.uuid4().hex}.json"

    def open(self) -> None:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(base)
        self.stream = filesystem.open_output_stream(posixpath.join(base, f"_{self.name}"))

    def write(self, record: dict) -> None:
        self.stream.write(json.dumps(record).encode() + b"\n")

    def close(self) -> None:
        self.stream.close()


class RecordLinesWriter(DataSourceWriter):
    def __init__(self, folder: str, record_file: type[RecordFile] = RecordFile) -> None:
        self.folder = folder
        self.record_file = record_file

    def write(self, iterator) -> WrittenFile:
        out = self.record_file(self.folder)
        out.open()
        try:
            for row in iterator:
                out.write(row.asDict())
        finally:
            out.close()
        return WrittenFile(out.name)

    def commit(self, messages) -> None:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            filesystem.move(posixpath.join(base, f"_{message.name}"), posixpath.join(base, message.name))


class RecordLinesStreamWriter(DataSourceStreamWriter):
    """Writes the records of a micro-batch like a batch job, and then names their files in one step."""

    def __init__(self, folder: str, record_file: type[RecordFile] = RecordFile) -> None:
        self.folder = folder
        self.files = RecordLinesWriter(f"{folder}/records", record_file)

    def write(self, iterator) -> WrittenFile:
        return self.files.write(iterator)

    def commit(self, messages, batchId: int) -> None:
        from pyarrow import fs

        self.files.commit(messages)
        filesystem, base = fs.FileSystem.from_uri(f"{self.folder}/batches")
        filesystem.create_dir(base)
        hidden = posixpath.join(base, f"_{batchId}.json")
        with filesystem.open_output_stream(hidden) as stream:
            stream.write(json.dumps({"files": [message.name for message in messages]}).encode())
        filesystem.move(hidden, posixpath.join(base, f"{batchId}.json"))

    def abort(self, messages, batchId: int) -> None:
        pass  # files that no batch names are never read


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The records of all committed micro-batches below ``path``."""
    batches = spark.read.schema("files array<string>").json(f"{path}/batches")
    files = [f"{path}/records/{name}" for row in batches.collect() for name in row.files]
    return spark.read.schema(schema).json(files) if files else spark.createDataFrame([], schema)


class RecordLinesDataSource(DataSource):
    """Format ``record_lines``: appends rows of texts and numbers to the folder ``path``."""

    @classmethod
    def name(cls) -> str:
        return "record_lines"

    def writer(self, schema, overwrite: bool) -> RecordLinesWriter:
        if overwrite:
            raise ValueError("record_lines only appends")
        return RecordLinesWriter(self.options["path"])

    def streamWriter(self, schema, overwrite: bool) -> RecordLinesStreamWriter:
        return RecordLinesStreamWriter(self.options["path"])
