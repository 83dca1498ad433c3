import os

from pyspark.sql import functions as F

from keyflow.sources.landed import LandedLinesDataSource
from keyflow.sources.lines import ingest_lines


def test_landed_files_keep_line_numbers(spark, scratch):
    # Made-up gateway files: a header, a CR line ending, a bad line and a retry copy.
    files = {
        "gw001_20250601_00.csv": "id,timestamp,temperature\n100017,1748736000,21.5\n",
        "gw002_20250601_00.csv": "20417,1748736001,30.25\r\nbroken line\n20417,1748736002,1e1",
        "gw002_20250601_00-retry1.csv": "20417,1748736001,30.25\r\n",
        "notes.txt": "ignored\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as handle:
            handle.write(text)
    spark.dataSource.register(LandedLinesDataSource)
    df = spark.read.format("landed_lines").option("path", scratch).load()
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted([
        ("gw001_20250601_00.csv", 1, "id,timestamp,temperature"),
        ("gw001_20250601_00.csv", 2, "100017,1748736000,21.5"),
        ("gw002_20250601_00.csv", 1, "20417,1748736001,30.25\r"),
        ("gw002_20250601_00.csv", 2, "broken line"),
        ("gw002_20250601_00.csv", 3, "20417,1748736002,1e1"),
        ("gw002_20250601_00-retry1.csv", 1, "20417,1748736001,30.25\r"),
    ])
    lines = df.withColumn("line_id", F.monotonically_increasing_id())
    good, bad = ingest_lines(lines)
    assert good.count() == 4
    assert sorted(r.reason for r in bad.collect()) == ["fields", "timestamp"]
