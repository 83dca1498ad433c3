"""Files that grow while they are followed, the writer that commits batch by batch, and salvaged records."""

import os
import random

from keyflow.sinks.records import RecordLinesDataSource, RecordLinesStreamWriter, read_batches
from keyflow.sources.kafka import salvaged_records
from keyflow.sources.landed import GrowingLinesDataSource
from keyflow.streaming import jobs

LINES = "file_name string, byte_offset long, line string"


def test_growing_files_give_each_line_once(spark, scratch):
    """Bytes are appended anywhere, half lines and half characters included."""
    rnd = random.Random(1)
    texts = {f"gw{n}.csv": "".join(rnd.choice(["a,1,2\n", "é漢\r\n", "\n", "x" * 90 + "\n"]) for _ in range(40)).encode() for n in range(4)}
    texts["gw9.csv"] = b"no line feed yet"
    want = []
    for name, data in texts.items():
        at = 0
        for line in data.split(b"\n")[:-1]:
            want.append((name, at, line.decode()))
            at += len(line) + 1
    folder, done = f"{scratch}/landing", dict.fromkeys(texts, 0)
    os.mkdir(folder)
    spark.dataSource.register(GrowingLinesDataSource)
    spark.dataSource.register(RecordLinesDataSource)
    for run in range(4):
        for name, data in texts.items():
            end = len(data) if run == 3 else rnd.randint(done[name], len(data))
            with open(f"{folder}/{name}", "ab") as file:
                file.write(data[done[name]:end])
            done[name] = end
        stream = spark.readStream.format("growing_lines").option("path", folder).option("part_bytes", 100).load()
        jobs.run_available(stream, f"{scratch}/cp", "record_lines", f"{scratch}/out")
    assert sorted(map(tuple, read_batches(spark, f"{scratch}/out", LINES).collect())) == sorted(want)


def test_a_replayed_batch_adds_no_record(spark, scratch):
    class Row(dict):
        asDict = dict.copy

    writer = RecordLinesStreamWriter(scratch)
    for batch, line in ((0, "a"), (1, "b"), (1, "b")):
        writer.commit([writer.write([Row(file_name="f", byte_offset=batch, line=line)])], batch)
    writer.write([Row(file_name="f", byte_offset=9, line="never committed")])
    assert sorted(r.line for r in read_batches(spark, scratch, LINES).collect()) == ["a", "b"]


def test_salvaged_records(spark):
    # Made-up records with one fault each, a few with none or more.
    values = [
        b"a,1,35.\xb0C", b"a;1;2.5", b"a,2025-06-01T00:00:01,3", b"a,2025-02-30T00:00:01,3", b"b , 7 ,4", b"a,1,2", None, b"a;1", b"a; 5;1",
        b"a,1,nan\xb0C", b"", b"a,1,2,\xff"]
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    assert sorted(tuple(r)[1:] for r in salvaged_records(rows).collect()) == [
        (0, "encoding", "a", 1, 35.0), (1, "separator", "a", 1, 2.5), (2, "time_format", "a", 1748736001, 3.0),
        (4, "time_space", "b ", 7, 4.0), (11, "encoding", "a", 1, 2.0)]
