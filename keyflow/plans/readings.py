"""Jobs over the typed readings table ``sensor_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.formatting import java_double_string
from keyflow.operators import aggregates, alerts, changelog, lateness, rolling, routing
from keyflow.operators import states, timers, windows
from keyflow.operators.scan import find_hot_keys
from keyflow.operators.udfs import map_with_lifecycle
from keyflow.session import run_dir
from keyflow.sinks.records import RecordLinesDataSource
from keyflow.sources.readings import distinct_valid_readings, drop_redeliveries, valid_readings
from keyflow.sources.tables import read_table

HOT_SENSOR = "20417"

# Valid readings in SQL: present id, timestamp and temperature, no NaN, one row per seq.
VALID_READINGS_SQL = """WITH valid AS (
  SELECT DISTINCT seq, id, "timestamp", temperature, arrival_time FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature))
"""


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid readings, redeliveries still present."""
    return valid_readings(read_table(spark, data_dir, "sensor_readings"))


def temperature_jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on a change of more than 10 degrees against the sensor's previous reading."""
    return alerts.jump_alert(readings(spark, data_dir), 10.0)


TEMPERATURE_JUMP_ALERT_SQL = VALID_READINGS_SQL + """
SELECT seq, id, previous_temperature, temperature FROM (
  SELECT seq, id, temperature,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous_temperature
  FROM valid)
WHERE previous_temperature IS NOT NULL AND abs(temperature - previous_temperature) > 10
"""


def rising_temperature_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor rose and did not fall for 10 s of arrival time."""
    return alerts.rising_alert(readings(spark, data_dir), 10)


def processing_time_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct timer firings 5 s after each reading's arrival, per sensor."""
    return timers.processing_time_timers(readings(spark, data_dir), 5000)


PROCESSING_TIME_TIMER_SQL = VALID_READINGS_SQL + """
SELECT DISTINCT id, epoch_us(arrival_time) // 1000 + 5000 AS fire_ms FROM valid
"""


def sensor_id_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output of the timer job: the id's UTF-16 length for every reading."""
    return timers.key_lengths(distinct_valid_readings(read_table(spark, data_dir, "sensor_readings")))


def event_time_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event-time firings 10 s after each reading, up to the event-time horizon."""
    return timers.event_time_timers(readings(spark, data_dir), 10)


EVENT_TIME_TIMER_SQL = VALID_READINGS_SQL + """
SELECT DISTINCT id, ("timestamp" + 10) * 1000 AS fire_ms FROM valid
WHERE ("timestamp" + 10) * 1000 <= (SELECT max("timestamp") * 1000 FROM valid)
"""


def low_temp_side_output(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write readings above 30 degrees to the output ``main``, the rest to ``lowTemp``.

    Each output is a folder of its own, ``output=main`` and ``output=lowTemp``;
    one pass over the readings fills both.  Returns what the two then hold.
    """
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    tagged = routing.tag_outputs(rows.select("seq", "id", "timestamp", "temperature"),
                                 F.col("temperature") > 30, "main", "lowTemp")
    path = out_dir or run_dir(spark, "low_temp_side_output")
    routing.write_outputs(tagged, path)
    return spark.read.schema(tagged.schema).parquet(path)


LOW_TEMP_SIDE_OUTPUT_SQL = VALID_READINGS_SQL + """
SELECT seq, id, "timestamp", temperature,
       CASE WHEN temperature > 30 THEN 'main' ELSE 'lowTemp' END AS output
FROM valid
"""


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sum per sensor at every reading."""
    return rolling.rolling_sum(readings(spark, data_dir))


ROLLING_SUM_SQL = VALID_READINGS_SQL + """
SELECT seq, id, "timestamp",
       sum(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_sum
FROM valid
"""


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling maximum per sensor, timestamp kept from the sensor's first reading."""
    return rolling.rolling_max(readings(spark, data_dir))


ROLLING_MAX_SQL = VALID_READINGS_SQL + """
SELECT seq, id,
       first_value("timestamp") OVER (PARTITION BY id ORDER BY seq) AS "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM valid
"""


def keyed_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor counter 1, 2, 3, ... at every reading."""
    return rolling.running_count(readings(spark, data_dir))


KEYED_RUNNING_COUNT_SQL = VALID_READINGS_SQL + """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS running_count FROM valid
"""


def keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor list state: the id repeated once per reading so far."""
    return rolling.keyed_history(readings(spark, data_dir))


KEYED_HISTORY_SQL = VALID_READINGS_SQL + """
SELECT seq, id, list_transform(range(n), lambda x: id) AS history FROM (
  SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM valid)
"""


def keyed_map_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor map state ``{id: latest temperature}`` read back at the end."""
    latest = changelog.latest_per_key(readings(spark, data_dir).select("seq", "id", "temperature"),
                                      ["temperature"])
    return latest.select("id", F.create_map(F.col("id"), F.col("temperature")).alias("state"))


KEYED_MAP_LATEST_SQL = VALID_READINGS_SQL + """
SELECT id, MAP([id], [arg_max(temperature, seq)]) AS state FROM valid GROUP BY id
"""


def keyed_reducing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reducing state: running sum, timestamp 1000 from the second reading on."""
    return rolling.reducing_state_sum(readings(spark, data_dir))


KEYED_REDUCING_STATE_SQL = VALID_READINGS_SQL + """
SELECT seq, id,
       CASE WHEN row_number() OVER w = 1 THEN "timestamp" ELSE 1000 END AS "timestamp",
       sum(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_sum
FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq)
"""


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed running count over all valid readings in arrival order."""
    return rolling.stream_running_count(readings(spark, data_dir))


STREAM_RUNNING_COUNT_SQL = VALID_READINGS_SQL + """
SELECT seq, row_number() OVER (ORDER BY seq) AS running_count FROM valid
"""


def high_low_split_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split into ``high`` (> 37) and ``low``, then connect both back as (id, temperature)."""
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    routed = routing.split_high_low(rows.select("seq", "id", "temperature"), 37.0)
    parts = routing.outputs(routed, ["high", "low"], tag="route")
    cols = [F.col("seq"), F.col("id"), F.col("temperature"), F.col("route")]
    return routing.connect(parts["high"], parts["low"], cols, cols)


HIGH_LOW_SPLIT_CONNECT_SQL = VALID_READINGS_SQL + """
SELECT seq, id, temperature, CASE WHEN temperature > 37 THEN 'high' ELSE 'low' END AS route
FROM valid
"""


def rich_map_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every reading to (id, timestamp) with per-task setup and teardown."""
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))

    def project(batch, _resource):
        return batch[["seq", "id", "timestamp"]]

    return map_with_lifecycle(rows.select("seq", "id", "timestamp"), project,
                              "seq long, id string, timestamp long",
                              open_fn=lambda: {"opened": True}, close_fn=lambda _r: None)


RICH_MAP_PROJECTION_SQL = VALID_READINGS_SQL + """
SELECT seq, id, "timestamp" FROM valid
"""


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seq, all columns unchanged, nulls and NaN included."""
    return drop_redeliveries(read_table(spark, data_dir, "sensor_readings"))


DEDUPE_REDELIVERIES_SQL = """
SELECT seq, id, "timestamp", temperature, arrival_time FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""


def partition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Valid readings hash-partitioned by sensor into ``n`` partitions."""
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    return routing.partition_by_key(rows.select("seq", "id", "timestamp", "temperature"), n)


PARTITION_BY_KEY_SQL = VALID_READINGS_SQL + """
SELECT seq, id, "timestamp", temperature FROM valid
"""


def count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count window of 10 sliding by 2: mean of the last 10 readings at every 2nd."""
    return rolling.count_window_avg(readings(spark, data_dir), size=10, slide=2)


COUNT_WINDOW_AVG_SQL = VALID_READINGS_SQL + """
SELECT seq, id, n, avg_temperature FROM (
  SELECT seq, id, row_number() OVER w AS n,
         avg(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temperature
  FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE n % 2 = 0
"""


def tumbling_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10 s windows of arrival time."""
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    return windows.tumbling_count(rows.select("id", "arrival_time"), "10 seconds")


TUMBLING_WINDOW_COUNT_SQL = VALID_READINGS_SQL + """
SELECT id, to_timestamp((epoch_us(arrival_time) // 10000000) * 10) AS window_start,
       (epoch_us(arrival_time) // 10000000 + 1) * 10000 AS window_end_ms,
       count(*) AS count
FROM valid GROUP BY ALL
"""

# Watermark before each reading: max timestamp of all earlier readings, less the delay.
_WATERMARK_SQL = """, marked AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - {delay} AS watermark,
         "timestamp" - ("timestamp" % {size} + {size}) % {size} AS window_start
  FROM valid)
"""


def event_time_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest reading per sensor and 4 s window under a 3 s bounded-lateness watermark."""
    return lateness.window_max_by(readings(spark, data_dir), 4, 3)


_WINDOW_MAX_SQL = VALID_READINGS_SQL + _WATERMARK_SQL + """
SELECT id, window_start, window_start + {size} AS window_end, seq, "timestamp", temperature
FROM marked WHERE watermark IS NULL OR window_start + {size} > watermark
QUALIFY row_number() OVER (PARTITION BY id, window_start ORDER BY temperature DESC, seq) = 1
"""
EVENT_TIME_WINDOW_MAX_SQL = _WINDOW_MAX_SQL.format(size=4, delay=3)


def ascending_watermark_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest reading per sensor and 4 s window under an ascending (zero-delay) watermark."""
    return lateness.window_max_by(readings(spark, data_dir), 4, 0)


ASCENDING_WATERMARK_WINDOW_MAX_SQL = _WINDOW_MAX_SQL.format(size=4, delay=0)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readings(spark, data_dir).select("seq", "id", "timestamp", "temperature")
    return lateness.late_classes(rows, 15, 3, 60)


def late_row_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """On time, late but accepted, or too late, for 15 s windows, 3 s delay, 60 s lateness."""
    return _classified(spark, data_dir).select("seq", "id", "timestamp", "window_end",
                                               "watermark", "class")


_CLASSES_SQL = VALID_READINGS_SQL + _WATERMARK_SQL.format(size=15, delay=3) + """
, classes AS (
  SELECT *, window_start + 15 AS window_end,
         CASE WHEN watermark IS NULL OR watermark < window_start + 15 THEN 'on_time'
              WHEN watermark < window_start + 15 + 60 THEN 'late_accepted'
              ELSE 'too_late' END AS class
  FROM marked)
"""
LATE_ROW_CLASSES_SQL = _CLASSES_SQL + """
SELECT seq, id, "timestamp", window_end, watermark, class FROM classes
"""


def allowed_lateness_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final 15 s window sums revised by rows within 60 s of allowed lateness."""
    sums = lateness.allowed_lateness_sum(_classified(spark, data_dir))
    return sums.select("id", "window_start", "window_end", "sum_temperature", "n_readings",
                       "late_rows")


ALLOWED_LATENESS_SUM_SQL = _CLASSES_SQL + """
SELECT id, window_start, window_end, sum(temperature) AS sum_temperature,
       count(*) AS n_readings, count(*) FILTER (WHERE class = 'late_accepted') AS late_rows
FROM classes WHERE class <> 'too_late' GROUP BY id, window_start, window_end
"""


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings too late even for the allowed lateness."""
    late = lateness.late_side_output(_classified(spark, data_dir))
    return late.select("seq", "id", "timestamp", "temperature", "window_end", "watermark")


LATE_SIDE_OUTPUT_SQL = _CLASSES_SQL + """
SELECT seq, id, "timestamp", temperature, window_end, watermark FROM classes
WHERE class = 'too_late'
"""


def table_select_where(spark: SparkSession, data_dir: str, target_id: str = HOT_SENSOR) -> DataFrame:
    """Readings of one sensor through a named view: DataFrame form checked against SQL form."""
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    view = "readings_table"
    rows.select("seq", "id", "timestamp", "temperature").createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, temperature FROM {view} WHERE id = :target",
                     args={"target": target_id})


TABLE_SELECT_WHERE_SQL = VALID_READINGS_SQL + """
SELECT seq, id, temperature FROM valid WHERE id = '20417'
"""


def table_select_where_expression(spark: SparkSession, data_dir: str,
                                  target_id: str = HOT_SENSOR) -> DataFrame:
    """The table-expression form of :func:`table_select_where`, over the same view."""
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    rows.select("seq", "id", "timestamp", "temperature").createOrReplaceTempView("readings_table")
    return spark.table("readings_table").where(F.col("id") == F.lit(target_id)).select("seq", "id", "temperature")


def csv_table_count_avg(spark: SparkSession, data_dir: str, target_id: str = HOT_SENSOR) -> DataFrame:
    """Count and mean temperature of one sensor, SQL form over a named view."""
    view = "readings_csv_table"
    readings(spark, data_dir).select("seq", "id", "temperature").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT id, count(*) AS cnt, avg(temperature) AS avgTemp FROM "
        f"(SELECT DISTINCT seq, id, temperature FROM {view} WHERE id = :target) GROUP BY id",
        args={"target": target_id})


def csv_table_count_avg_expression(spark: SparkSession, data_dir: str,
                                   target_id: str = HOT_SENSOR) -> DataFrame:
    """The table-expression form of :func:`csv_table_count_avg`."""
    return aggregates.filtered_count_avg(readings(spark, data_dir), target_id)


CSV_TABLE_COUNT_AVG_SQL = VALID_READINGS_SQL + """
SELECT id, count(*) AS cnt, avg(temperature) AS avgTemp FROM valid WHERE id = '20417' GROUP BY id
"""


def group_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count and mean temperature for every sensor."""
    return aggregates.count_avg(readings(spark, data_dir))


GROUP_COUNT_AVG_SQL = VALID_READINGS_SQL + """
SELECT id, count(*) AS cnt, avg(temperature) AS avgTemp FROM valid GROUP BY id
"""


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract changelog of the per-sensor count and mean."""
    return changelog.retract_changelog(readings(spark, data_dir))


RETRACT_CHANGELOG_SQL = VALID_READINGS_SQL + """
, running AS (
  SELECT seq, id, row_number() OVER w AS cnt,
         sum(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         sum(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps
  FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT seq, true AS is_add, id, cnt, s / cnt AS avgTemp FROM running
UNION ALL
SELECT seq, false AS is_add, id, cnt - 1 AS cnt, ps / (cnt - 1) AS avgTemp FROM running WHERE cnt > 1
"""


def upsert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changelog of the per-sensor count and mean: one message per reading."""
    return changelog.upsert_changelog(readings(spark, data_dir))


UPSERT_CHANGELOG_SQL = VALID_READINGS_SQL + """
SELECT seq, id, row_number() OVER w AS cnt,
       sum(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / row_number() OVER w AS avgTemp
FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq)
"""


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last reading to arrive per sensor."""
    latest = changelog.latest_per_key(readings(spark, data_dir), ["timestamp", "temperature"])
    return latest.select("id", "seq", "timestamp", "temperature")


LATEST_READING_PER_SENSOR_SQL = VALID_READINGS_SQL + """
SELECT id, seq, "timestamp", temperature FROM valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""


SENSOR_ID_LENGTHS_SQL = VALID_READINGS_SQL + r"""
SELECT seq, id, CAST(length(id) + length(regexp_replace(id, '[^\x{10000}-\x{10FFFF}]', '', 'g'))
                     AS INTEGER) AS id_length
FROM valid
"""


def sensor_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, its reporting bursts (readings less than 10 s of arrival time apart)."""
    return rolling.reporting_bursts(readings(spark, data_dir), 10)


SENSOR_BURSTS_SQL = VALID_READINGS_SQL + """
, g AS (
  SELECT *, max(epoch_us(arrival_time)) OVER (PARTITION BY id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM valid),
b AS (
  SELECT *, sum(CASE WHEN pm IS NOT NULL AND epoch_us(arrival_time) >= pm + 10000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM g)
SELECT id, CAST(burst AS BIGINT) AS burst, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS n_readings, min(arrival_time) AS started_at, max(arrival_time) AS ended_at,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM b GROUP BY id, burst
"""


def board_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keyed temperature table with each sensor's latest reading.

    ``status`` is ``missing`` (readings but no row), ``silent`` (a row but no
    readings), ``current`` (equal temperatures) or ``stale``.
    """
    board = read_table(spark, data_dir, "temp_board").select("id", F.col("temp").alias("board_temp"), F.lit(True).alias("listed"))
    rows = valid_readings(read_table(spark, data_dir, "sensor_readings"))
    latest = changelog.latest_per_key(rows, ["temperature"]).select("id", F.col("temperature").alias("latest_temp"))
    status = (F.when(F.col("listed").isNull(), "missing").when(F.col("latest_temp").isNull(), "silent")
               .when(F.col("board_temp") == F.col("latest_temp"), "current").otherwise("stale"))
    return board.join(latest, "id", "full_outer").select("id", "board_temp", "latest_temp", status.alias("status"))


BOARD_DRIFT_SQL = VALID_READINGS_SQL + """
, latest AS (SELECT id, arg_max(temperature, seq) AS t FROM valid GROUP BY id)
SELECT coalesce(b.id, l.id) AS id, b.temp AS board_temp, l.t AS latest_temp,
       CASE WHEN b.id IS NULL THEN 'missing' WHEN l.id IS NULL THEN 'silent'
            WHEN b.temp = l.t THEN 'current' ELSE 'stale' END AS status
FROM temp_board b FULL OUTER JOIN latest l ON b.id = l.id
"""


def shuffle_readings(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Spread the readings evenly over ``n`` partitions, whatever their sensor."""
    rows = distinct_valid_readings(read_table(spark, data_dir, "sensor_readings"))
    return routing.shuffle_rows(rows.select("seq", "id", "timestamp", "temperature"), n)


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far readings arrive behind event time: the basis for a watermark delay and lateness."""
    path = run_dir(spark, "out_of_order_profile")
    lateness.behind_counts(readings(spark, data_dir)).write.parquet(path)
    return lateness.share_within(spark.read.parquet(path))


OUT_OF_ORDER_PROFILE_SQL = VALID_READINGS_SQL + """
, behind AS (
  SELECT greatest(0, coalesce(max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING) - "timestamp", 0)) AS behind_seconds
  FROM valid)
SELECT behind_seconds, count(*) AS n_readings,
       sum(count(*)) OVER (ORDER BY behind_seconds) / sum(count(*)) OVER () AS share_within
FROM behind GROUP BY behind_seconds
"""

HOURLY_SENSOR_ROLLUP_SQL = VALID_READINGS_SQL + """
SELECT id, "timestamp" - ("timestamp" % 3600 + 3600) % 3600 AS hour_start, count(*) AS n_readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM valid GROUP BY ALL
"""


def cooling_switch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a cooling switch per sensor: on above 37 degrees, off below 30, else unchanged."""
    temperature = F.col("temperature")
    sets = F.when(temperature > 37, "on").when(temperature < 30, "off")
    return states.state_changes(readings(spark, data_dir).drop("arrival_time"), sets, "off")


COOLING_SWITCH_CHANGES_SQL = VALID_READINGS_SQL + """
, switched AS (
  SELECT *, CASE WHEN temperature > 37 THEN 'on' ELSE 'off' END AS state FROM valid
  WHERE temperature > 37 OR temperature < 30)
SELECT seq, id, "timestamp", temperature, state FROM switched
QUALIFY state <> coalesce(lag(state) OVER (PARTITION BY id ORDER BY seq), 'off')
"""


def longest_rise_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's longest run of rising readings."""
    return rolling.longest_rises(readings(spark, data_dir))


LONGEST_RISE_PER_SENSOR_SQL = VALID_READINGS_SQL + """
, marked AS (
  SELECT *, CASE WHEN temperature > lag(temperature) OVER (PARTITION BY id ORDER BY seq) THEN 0 ELSE 1 END AS start FROM valid),
numbered AS (SELECT *, sum(start) OVER (PARTITION BY id ORDER BY seq) AS run FROM marked),
runs AS (
  SELECT id, count(*) AS n_readings, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_min(temperature, seq) AS first_temperature, arg_max(temperature, seq) AS last_temperature
  FROM numbered GROUP BY id, run)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY id ORDER BY n_readings DESC, first_seq) = 1
"""


def window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than 10 degrees from the median of their sensor's ten-minute window."""
    return windows.far_from_median(readings(spark, data_dir), 10.0, 600)


WINDOW_OUTLIERS_SQL = VALID_READINGS_SQL + """
, framed AS (SELECT *, "timestamp" - (("timestamp" % 600) + 600) % 600 AS window_start FROM valid),
medians AS (SELECT id, window_start, median(temperature) AS median_temperature FROM framed GROUP BY ALL)
SELECT seq, id, window_start, temperature, median_temperature
FROM framed JOIN medians USING (id, window_start) WHERE abs(temperature - median_temperature) > 10
"""


# Streaming jobs over the readings have their results stated here as well.
SILENT_SENSOR_ALERT_SQL = VALID_READINGS_SQL + """
, clocked AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark FROM valid),
moments AS (SELECT DISTINCT id, "timestamp" AS t FROM clocked WHERE watermark IS NULL OR "timestamp" > watermark),
spaced AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS next FROM moments)
SELECT id, t AS last_timestamp, (t + 10) * 1000 AS fire_ms FROM spaced
WHERE (next IS NULL OR next > t + 10) AND t + 10 <= (SELECT max("timestamp") - 3 FROM valid)
"""

SENSORS_BY_COUNT_SQL = VALID_READINGS_SQL + """
SELECT cnt, count(*) AS n_sensors FROM (SELECT count(*) AS cnt FROM valid GROUP BY id) GROUP BY cnt
"""


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sensor's jump and rising alerts, joined into incidents while they come within 10 minutes of each other."""
    return alerts.incidents(labelled_alert_feed(spark, data_dir), 600)


def labelled_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write jump and rising alerts into one feed, each with its label, and read the feed back."""
    rows = readings(spark, data_dir)
    hot = find_hot_keys(rows, ["id"], "seq")
    jumps = alerts.jump_alert(rows, 10.0, keep=["arrival_time"], hot=hot)
    text = F.concat(F.lit("("), "id", F.lit(","), java_double_string(F.col("previous_temperature")),
                    F.lit(","), java_double_string(F.col("temperature")), F.lit(")"))
    jumps = jumps.select("id", F.unix_micros("arrival_time").alias("alert_micros"), text.alias("message"))
    rises = alerts.rising_alert(rows, 10, hot=hot).select("id", F.unix_micros("fired_at").alias("alert_micros"), "message")
    feed = routing.union_all([routing.labelled(jumps, "jump"), routing.labelled(rises, "rising")])

    path = run_dir(spark, "labelled_alert_feed")
    spark.dataSource.register(RecordLinesDataSource)
    feed.write.format("record_lines").mode("append").save(path)
    written = spark.read.schema("label string, id string, alert_micros long, message string").json(path)
    return written.select("label", "id", F.timestamp_micros("alert_micros").alias("alert_time"), "message")
