"""Jobs over landed CSV lines (``reading_lines``) and Kafka records (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.formatting import csv_field, reading_text
from keyflow.operators import rolling
from keyflow.operators.aggregates import count_avg
from keyflow.operators.routing import read_output, union_all, write_outputs
from keyflow.operators.states import with_latest
from keyflow.sources.kafka import MESSAGES, decode_values, header_text, salvaged_records, topic_readings, value_text
from keyflow.sources.lines import QUARANTINED_LINES, READING_LINES, ingest_lines, parse_lines, route_lines
from keyflow.sources.readings import distinct_valid_readings, valid_readings
from keyflow.session import run_dir
from keyflow.sinks.files import READ_CSV_OPTIONS
from keyflow.sinks.keyed import publish, write_snapshot
from keyflow.sources.tables import read_table

# Line rules in SQL: fields split on ',', field 2 a signed integer, field 3 a
# finite decimal number once characters up to U+0020 are stripped.
_PARSE_SQL = r"""
  SELECT *, len(f) AS nf,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
              THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[3],
                   '[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*')
              THEN TRY_CAST(regexp_extract(f[3],
                   '[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*', 1)
                   AS DOUBLE) END AS temp
"""
LINES_SQL = "WITH split AS (SELECT *, string_split(line, ',') AS f FROM reading_lines),\n" \
    "parsed AS (" + _PARSE_SQL + """  FROM split),
checked AS (SELECT *, CASE WHEN nf < 3 THEN 'fields' WHEN ts IS NULL THEN 'timestamp'
                           WHEN temp IS NULL OR isinf(temp) THEN 'temperature' END AS reason
            FROM parsed)
"""
TOPIC_SQL = """topic_split AS (
  SELECT *, string_split(TRY(decode(value)), ',') AS f FROM topic_messages
  WHERE value IS NOT NULL AND TRY(decode(value)) IS NOT NULL),
topic_parsed AS (""" + _PARSE_SQL + """  FROM topic_split),
topic_valid AS (SELECT * FROM topic_parsed
                WHERE nf >= 3 AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isinf(temp))
"""


def parsed_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed lines as typed readings, computed without writing tables."""
    return ingest_lines(read_table(spark, data_dir, "reading_lines"))[0]


def ingest_landed_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write valid lines to ``output=readings`` and the rest to ``output=quarantine`` below ``out_dir``.

    One pass parses the lines and fills both tables.  They are replaced as a
    whole, so running again on the same input leaves them unchanged.
    """
    write_outputs(route_lines(read_table(spark, data_dir, "reading_lines")), out_dir)


def ingest_reading_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest landed lines into readings and quarantine tables; return the readings table."""
    base = out_dir or run_dir(spark, "ingest_reading_lines")
    ingest_landed_lines(spark, data_dir, base)
    return read_output(spark, base, "readings", READING_LINES)


INGEST_READING_LINES_SQL = LINES_SQL + """
SELECT line_id, file_name, f[1] AS id, ts AS "timestamp", temp AS temperature,
       to_timestamp(ts) AS event_time
FROM checked WHERE reason IS NULL
"""


def quarantined_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingest job's quarantine table: failing lines with the first rule they break."""
    base = out_dir or run_dir(spark, "quarantined_lines")
    ingest_landed_lines(spark, data_dir, base)
    return read_output(spark, base, "quarantine", QUARANTINED_LINES)


QUARANTINED_LINES_SQL = LINES_SQL + """
SELECT line_id, file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""


def _file_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_reading_lines(spark, data_dir)


def file_rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling maximum per sensor over landed lines, timestamp of the sensor's first line."""
    rows = _file_readings(spark, data_dir)
    return rolling.rolling_max(rows, order="line_id", dedupe=False).select(
        "line_id", "id", "timestamp", "max_temperature")


FILE_ROLLING_MAX_SQL = LINES_SQL + """
, v AS (SELECT line_id, f[1] AS id, ts, temp FROM checked WHERE reason IS NULL)
SELECT line_id, id, first_value(ts) OVER (PARTITION BY id ORDER BY line_id) AS "timestamp",
       max(temp) OVER (PARTITION BY id ORDER BY line_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM v
"""


def file_rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling reduce over landed lines: running maximum with the line's own timestamp."""
    rows = _file_readings(spark, data_dir)
    return rolling.rolling_reduce_max(rows, order="line_id", dedupe=False).select(
        "line_id", "id", "timestamp", "max_temperature")


FILE_ROLLING_REDUCE_SQL = LINES_SQL + """
, v AS (SELECT line_id, f[1] AS id, ts, temp FROM checked WHERE reason IS NULL)
SELECT line_id, id, ts AS "timestamp",
       max(temp) OVER (PARTITION BY id ORDER BY line_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM v
"""


def kafka_source_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's value decoded as UTF-8 text, as a string-schema consumer gives it."""
    return decode_values(read_table(spark, data_dir, "topic_messages"))


def ingest_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings parsed from the topic's CSV values, keyed by source offset."""
    return topic_readings(read_table(spark, data_dir, "topic_messages"))[0]


INGEST_TOPIC_MESSAGES_SQL = "WITH " + TOPIC_SQL + """
SELECT "partition", "offset", f[1] AS id, ts AS "timestamp", temp AS temperature,
       to_timestamp(ts) AS event_time, "timestamp" AS record_time
FROM topic_valid
"""


def _published(rows: DataFrame, topic: str, source: dict[str, str], brokers: str | None) -> DataFrame:
    """Publish each row's ``value``, its ``source`` columns as headers, and return source and value as sent.

    Without ``brokers`` the topic is a table in the shared folder, and is read back.
    """
    if brokers:
        publish(rows, topic, headers=list(source), **{"kafka.bootstrap.servers": brokers})
        return rows.select(*source, "value")
    path = run_dir(rows.sparkSession, topic)
    publish(rows, topic, headers=list(source), fmt="parquet", path=path)
    sent = rows.sparkSession.read.schema(MESSAGES).parquet(path)
    return sent.select(*[header_text(c).cast(t).alias(c) for c, t in source.items()], value_text(F.col("value")).alias("value"))


def kafka_csv_table_relay(spark: SparkSession, data_dir: str, target_id: str = "20417",
                          bootstrap_servers: str | None = None,
                          output_topic: str = "sensor-readings-relay") -> DataFrame:
    """Relay one sensor's (id, timestamp) from the readings topic to another topic as CSV.

    The topic's parsed readings are registered as the table
    ``kafka_input_table`` (id, temestamp, temp) and queried by name; each
    kept record becomes one unkeyed CSV message.
    """
    parsed = topic_readings(read_table(spark, data_dir, "topic_messages"))[0]
    parsed.select("partition", "offset", "id", F.col("timestamp").alias("temestamp"),
                  F.col("temperature").alias("temp")).createOrReplaceTempView("kafka_input_table")
    kept = spark.table("kafka_input_table").where(F.col("id") == F.lit(target_id))
    value = F.concat(csv_field(F.col("id")), F.lit(","), F.col("temestamp").cast("string"))
    sent = _published(kept.withColumn("value", value), output_topic, {"partition": "int", "offset": "bigint"}, bootstrap_servers)
    fields = F.from_csv("value", F.lit("id string, temestamp bigint"), READ_CSV_OPTIONS)
    return sent.select("partition", "offset", fields.alias("fields"), "value").select("partition", "offset", "fields.*", "value")


KAFKA_CSV_TABLE_RELAY_SQL = "WITH " + TOPIC_SQL + """
SELECT "partition", "offset", f[1] AS id, ts AS temestamp, f[1] || ',' || CAST(ts AS VARCHAR) AS value
FROM topic_valid WHERE f[1] = '20417'
"""


def kafka_relay_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of every sensor in the readings topic, which the relay job reports but does not publish."""
    return count_avg(ingest_topic_messages(spark, data_dir), dedupe_on=None)


def readings_to_kafka_text(spark: SparkSession, data_dir: str,
                           bootstrap_servers: str | None = None,
                           output_topic: str = "sensor-text") -> DataFrame:
    """Publish the text form of every valid landed reading as a message without a key."""
    text = reading_text(F.col("id"), F.col("timestamp"), F.col("temperature"))
    rows = parsed_reading_lines(spark, data_dir).withColumn("value", text)
    return _published(rows, output_topic, {"line_id": "bigint"}, bootstrap_servers)


READINGS_TO_KAFKA_TEXT_SQL = LINES_SQL + """
SELECT line_id, 'SensorReading{id=''' || f[1] || ''', timestamp=' || CAST(ts AS VARCHAR)
       || ', temperature=' || CAST(temp AS VARCHAR) || '}' AS value
FROM checked WHERE reason IS NULL
"""


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from the table, the landed files and the topic as one stream."""
    table = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings")).select(
        F.lit("table").alias("source"), "id", "timestamp", "temperature")
    files = parsed_reading_lines(spark, data_dir).select(
        F.lit("file").alias("source"), "id", "timestamp", "temperature")
    topic = ingest_topic_messages(spark, data_dir).select(
        F.lit("topic").alias("source"), "id", "timestamp", "temperature")
    return union_all([table, files, topic])


UNION_SOURCES_SQL = LINES_SQL + ", " + TOPIC_SQL + """,
valid AS (
  SELECT DISTINCT seq, id, "timestamp", temperature FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature))
SELECT 'table' AS source, id, "timestamp", temperature FROM valid
UNION ALL
SELECT 'file', f[1], ts, temp FROM checked WHERE reason IS NULL
UNION ALL
SELECT 'topic', f[1], ts, temp FROM topic_valid
"""


KAFKA_RELAY_COUNT_AVG_SQL = "WITH " + TOPIC_SQL + """
SELECT f[1] AS id, count(*) AS cnt, avg(temp) AS avgTemp FROM topic_valid GROUP BY f[1]
"""


def salvaged_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate readings from the topic's rejected records, by the fault that was repaired."""
    return salvaged_records(read_table(spark, data_dir, "topic_messages"))


def highest_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's highest temperature in the landed files."""
    return parsed_reading_lines(spark, data_dir).groupBy("id").agg(F.max("temperature").alias("temperature"))


RECORD_HIGH_ALERT_SQL = LINES_SQL + """
, valid AS (
  SELECT DISTINCT seq, id, temperature FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature)),
landed AS (SELECT f[1] AS id, max(temp) AS record FROM checked WHERE reason IS NULL GROUP BY ALL),
ranked AS (
  SELECT seq, v.id, temperature, greatest(record, max(temperature) OVER (
           PARTITION BY v.id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS previous_record
  FROM valid v LEFT JOIN landed l ON v.id = l.id)
SELECT * FROM ranked WHERE temperature > previous_record
"""


def readings_against_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each reading by the last temperature that the topic gave for its sensor before it arrived.

    ``judgement`` is ``unknown`` without such a value, ``jump`` if the two
    differ by more than 10 degrees, else ``ok``.
    """
    rows = valid_readings(read_table(spark, data_dir, "sensor_readings")).select("seq", "id", "temperature", "arrival_time")
    topic = topic_readings(read_table(spark, data_dir, "topic_messages"))[0].select("id", "record_time", "offset", "partition", "temperature")
    # Stored, as the lookup reads its inputs again for each step: when it counts keys, splits hot ones and carries values on.
    path = run_dir(spark, "readings_against_topic")
    write_snapshot(topic, path)
    topic = spark.read.schema(topic.schema).parquet(path)
    judged = with_latest(rows, topic, "arrival_time", "record_time", ["offset", "partition"], unique="seq")
    known = F.col("latest.temperature")
    judgement = F.when(known.isNull(), "unknown").when(F.abs(F.col("temperature") - known) > 10, "jump").otherwise("ok")
    return judged.select("seq", "id", "temperature", known.alias("topic_temperature"),
                         F.col("latest.record_time").alias("topic_time"), judgement.alias("judgement"))


READINGS_AGAINST_TOPIC_SQL = "WITH " + TOPIC_SQL + """,
valid AS (
  SELECT DISTINCT seq, id, temperature, arrival_time FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature)),
latest AS (
  SELECT f[1] AS id, "timestamp" AS topic_time, arg_max(temp, ("offset", "partition")) AS topic_temperature
  FROM topic_valid GROUP BY ALL)
SELECT seq, v.id, temperature, topic_temperature, topic_time,
       CASE WHEN topic_temperature IS NULL THEN 'unknown'
            WHEN abs(temperature - topic_temperature) > 10 THEN 'jump' ELSE 'ok' END AS judgement
FROM valid v ASOF LEFT JOIN latest l ON v.id = l.id AND v.arrival_time >= l.topic_time
"""


def reading_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each distinct reading once, with how often each source delivered it, and read the table back.

    The table is replaced as a whole, so running again on the same input leaves it unchanged.
    """
    history = union_sources(spark, data_dir).groupBy("id", "timestamp", "temperature").agg(
        *(F.count_if(F.col("source") == source).alias(f"n_{source}") for source in ("table", "file", "topic")))
    path = out_dir or run_dir(spark, "reading_history")
    write_snapshot(history, path)
    return spark.read.schema(history.schema).parquet(path)


READING_HISTORY_SQL = """
SELECT id, "timestamp", temperature, count(*) FILTER (source = 'table') AS n_table,
       count(*) FILTER (source = 'file') AS n_file, count(*) FILTER (source = 'topic') AS n_topic
FROM (""" + UNION_SOURCES_SQL + ") GROUP BY ALL"


def compacted_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record of every key of the topic; a null value deletes its key."""
    rows = read_table(spark, data_dir, "topic_messages").where("key is not null")
    latest = F.max_by(F.struct("value", "partition", "offset", F.col("timestamp").alias("record_time")),
                      F.struct("timestamp", "offset", "partition"))
    return rows.groupBy("key").agg(latest.alias("last")).select("key", "last.*").where("value is not null")


COMPACTED_TOPIC_TABLE_SQL = """
SELECT key, value, "partition", "offset", "timestamp" AS record_time FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS n
  FROM topic_messages WHERE key IS NOT NULL)
WHERE n = 1 AND value IS NOT NULL
"""


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines kept and rejected, event-time range, and whether it repeats another file.

    ``X-retryN.csv`` is a retry of ``X.csv``.  Files are compared by the sum of
    a 128-bit hash over their numbered lines, whatever the lines' order, so that
    each file is reduced to one row before any two of them meet.
    """
    lines = parse_lines(read_table(spark, data_dir, "reading_lines"))
    valid = F.col("_parsed.reason").isNull()
    digest = F.sha2(F.concat_ws(":", "line_no", "line"), 256)
    words = [F.sum(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")) for i in range(4)]
    seconds = F.when(valid, F.col("_parsed.timestamp"))
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(valid).alias("n_valid"), F.count_if(~valid).alias("n_invalid"),
        F.min(seconds).alias("first_timestamp"), F.max(seconds).alias("last_timestamp"),
        F.array(*words).alias("content"))
    name = F.regexp_extract("file_name", r"(?s)^(.*)-retry[0-9]+\.csv\z", 1)
    retried = F.when(F.col("file_name").rlike(r"(?s)^.*-retry[0-9]+\.csv\z"), F.concat(name, F.lit(".csv")))
    originals = files.select(F.col("file_name").alias("retry_of"), F.col("n_lines").alias("_lines"),
                             F.col("content").alias("_content"))
    same = (F.col("n_lines") == F.col("_lines")) & (F.col("content") == F.col("_content"))
    return (files.join(originals, retried == F.col("retry_of"), "left")
                 .select("file_name", "n_lines", "n_valid", "n_invalid", "first_timestamp", "last_timestamp",
                         "retry_of", same.alias("same_lines")))


LANDED_FILE_AUDIT_SQL = LINES_SQL + r"""
, files AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (reason IS NULL) AS n_valid,
         count(*) FILTER (reason IS NOT NULL) AS n_invalid,
         min(ts) FILTER (reason IS NULL) AS first_timestamp, max(ts) FILTER (reason IS NULL) AS last_timestamp,
         list((line_no, line) ORDER BY line_no, line) AS content,
         CASE WHEN regexp_full_match(file_name, '(?s).*-retry[0-9]+\.csv')
              THEN regexp_replace(file_name, '-retry[0-9]+\.csv$', '.csv') END AS retried
  FROM checked GROUP BY file_name)
SELECT f.file_name, f.n_lines, f.n_valid, f.n_invalid, f.first_timestamp, f.last_timestamp,
       o.file_name AS retry_of, f.content = o.content AS same_lines
FROM files f LEFT JOIN files o ON f.retried = o.file_name
"""
