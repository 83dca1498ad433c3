"""Jobs that write readings to files and keyed stores and read the result back.

Keyed stores (a hash of latest temperatures, search-index documents,
database tables) are materialised here as versioned keyed Parquet tables
below the session's shared folder; :mod:`keyflow.sinks.keyed` also has
per-partition writers that push the same rows to a live Redis, search
cluster or database through a caller-supplied client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.formatting import java_double_string, reading_text
from keyflow.operators.changelog import latest_per_key, updated_history
from keyflow.session import run_dir
from keyflow.sinks import files, keyed
from keyflow.sources.readings import distinct_valid_readings, valid_readings
from keyflow.sources.tables import read_table
from keyflow.plans.readings import VALID_READINGS_SQL


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(read_table(spark, data_dir, "sensor_readings"))


def readings_text_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid reading's text form as one line to text files.

    Returns ``(seq, line)`` for the lines written.
    """
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    lines = rows.select("seq", reading_text(F.col("id"), F.col("timestamp"),
                                            F.col("temperature")).alias("line"))
    files.write_text(lines, "line", out_dir or run_dir(spark, "readings_text_files"))
    return lines


READINGS_TEXT_FILES_SQL = VALID_READINGS_SQL + """
SELECT seq, 'SensorReading{id=''' || id || ''', timestamp=' || CAST("timestamp" AS VARCHAR)
       || ', temperature=' || CAST(temperature AS VARCHAR) || '}' AS line
FROM valid
"""


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``id,temp`` of every valid reading as headerless CSV and read it back."""
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    path = out_dir or run_dir(spark, "csv_export")
    files.write_csv(rows.select("id", F.col("temperature").alias("temp")), path)
    return files.read_csv(spark, path, "id string, temp double")


CSV_EXPORT_SQL = VALID_READINGS_SQL + "SELECT id, temperature AS temp FROM valid\n"


def latest_temp_hash(spark: SparkSession, data_dir: str, hash_name: str = "sensor_temp",
                     store_dir: str | None = None) -> DataFrame:
    """Hash of each sensor's latest temperature as text; the last write by seq wins."""
    latest = latest_per_key(_valid(spark, data_dir), ["temperature"])
    updates = latest.select(F.col("id").alias("field"),
                            java_double_string(F.col("temperature")).alias("value"), "seq")
    path = f"{store_dir or run_dir(spark, 'hash')}/{hash_name}"
    table = keyed.upsert_keyed_table(spark, path, updates, "field", ["value"], order="seq")
    return table.select("field", "value")


LATEST_TEMP_HASH_SQL = VALID_READINGS_SQL + """
SELECT id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value FROM valid GROUP BY id
"""


def index_documents(spark: SparkSession, data_dir: str, index: str = "myindex",
                    store_dir: str | None = None) -> DataFrame:
    """One JSON document ``{id, tem}`` per reading, document id the seq."""
    rows = _valid(spark, data_dir)
    docs = rows.select(F.col("seq").cast("string").alias("doc_id"), "id",
                       java_double_string(F.col("temperature")).alias("tem"), "seq")
    docs = document_json(docs.dropDuplicates(["doc_id", "id"]), ["id", "tem"])
    path = f"{store_dir or run_dir(spark, 'index')}/{index}"
    table = keyed.upsert_keyed_table(spark, path, docs, "doc_id", ["body"], order="seq")
    return table.select("doc_id", F.from_json("body", "id string, tem string").alias("body")).select("doc_id", "body.*")


INDEX_DOCUMENTS_SQL = VALID_READINGS_SQL + """
SELECT CAST(seq AS VARCHAR) AS doc_id, id, CAST(temperature AS VARCHAR) AS tem FROM valid
"""


def document_json(df: DataFrame, fields: list[str]) -> DataFrame:
    """The JSON body of each document, as sent to the index."""
    return df.withColumn("body", F.to_json(F.struct(*[F.col(f) for f in fields])))


def index_count_upsert(spark: SparkSession, data_dir: str, index: str = "sensor_counts",
                       store_dir: str | None = None) -> DataFrame:
    """One document per sensor with its reading count, upserted by id."""
    rows = distinct_valid_readings(_valid(spark, data_dir))
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    docs = document_json(counts.select(F.col("id").alias("doc_id"), "id", "count"), ["id", "count"])
    path = f"{store_dir or run_dir(spark, 'index')}/{index}"
    table = keyed.upsert_keyed_table(spark, path, docs, "doc_id", ["body"])
    return table.select("doc_id", F.from_json("body", "id string, count bigint").alias("body")).select("doc_id", "body.*")


INDEX_COUNT_UPSERT_SQL = VALID_READINGS_SQL + """
SELECT id AS doc_id, id, count(*) AS count FROM valid GROUP BY id
"""


def jdbc_temp_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert each sensor's latest temperature into the existing ``(id, temp)`` table."""
    board = read_table(spark, data_dir, "temp_board").select("id", "temp")
    latest = latest_per_key(_valid(spark, data_dir), ["temperature"])
    updates = latest.select("id", F.col("temperature").alias("temp"), "seq")
    path = store_dir or run_dir(spark, "temp_table")
    table = keyed.upsert_keyed_table(spark, path, updates, "id", ["temp"], order="seq",
                                     initial=board)
    return table.select("id", "temp")


JDBC_TEMP_UPSERT_SQL = VALID_READINGS_SQL + """
, latest AS (SELECT id, arg_max(temperature, seq) AS temp FROM valid GROUP BY id)
SELECT coalesce(l.id, b.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.temp ELSE b.temp END AS temp
FROM temp_board b FULL OUTER JOIN latest l ON b.id = l.id
"""


def board_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every state that the keyed temperature table ever had, with its period of validity.

    Each run applies the readings to the stored history and writes its next version.
    The rows of ``temp_board`` are the first states.
    """
    path = store_dir or run_dir(spark, "board_history")
    history = keyed.read_keyed_table(spark, path)
    if history is None:
        none = F.lit(None).cast("timestamp")
        history = read_table(spark, data_dir, "temp_board").select(
            "id", F.lit(1).cast("long").alias("version"), "temp", none.alias("valid_from"), none.alias("valid_to"), F.lit(-1).cast("long").alias("seq"))
    return keyed.write_version(spark, path, updated_history(history, _valid(spark, data_dir))).drop("seq")


BOARD_HISTORY_SQL = VALID_READINGS_SQL + """
, states AS (
  SELECT id, -1 AS seq, temp, NULL AS moment FROM temp_board UNION ALL
  SELECT id, seq, temperature, arrival_time FROM valid),
changed AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY seq)
  QUALIFY row_number() OVER w = 1 OR temp IS DISTINCT FROM lag(temp) OVER w)
SELECT id, row_number() OVER w AS version, temp, moment AS valid_from, lead(moment) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY id ORDER BY seq)
"""


def jdbc_count_table(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep ``(id, cnt)`` per sensor current in a keyed table."""
    rows = distinct_valid_readings(_valid(spark, data_dir))
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    path = store_dir or run_dir(spark, "count_table")
    table = keyed.upsert_keyed_table(spark, path, counts, "id", ["cnt"])
    return table.select("id", "cnt")


JDBC_COUNT_TABLE_SQL = VALID_READINGS_SQL + "SELECT id, count(*) AS cnt FROM valid GROUP BY id\n"
