"""Every job that has a SQL statement of its result agrees with it on the small tables."""

import pytest

from keyflow.plans import landing, readings, sinks, text
from tests.compare import diff, duckdb_over

JOBS = [
    (readings.temperature_jump_alert, readings.TEMPERATURE_JUMP_ALERT_SQL),
    (readings.processing_time_timer, readings.PROCESSING_TIME_TIMER_SQL),
    (readings.event_time_timer, readings.EVENT_TIME_TIMER_SQL),
    (readings.low_temp_side_output, readings.LOW_TEMP_SIDE_OUTPUT_SQL),
    (readings.rolling_sum, readings.ROLLING_SUM_SQL),
    (readings.rolling_max, readings.ROLLING_MAX_SQL),
    (readings.keyed_running_count, readings.KEYED_RUNNING_COUNT_SQL),
    (readings.keyed_history, readings.KEYED_HISTORY_SQL),
    (readings.keyed_map_latest, readings.KEYED_MAP_LATEST_SQL),
    (readings.keyed_reducing_state, readings.KEYED_REDUCING_STATE_SQL),
    (readings.stream_running_count, readings.STREAM_RUNNING_COUNT_SQL),
    (readings.high_low_split_connect, readings.HIGH_LOW_SPLIT_CONNECT_SQL),
    (readings.rich_map_projection, readings.RICH_MAP_PROJECTION_SQL),
    (readings.dedupe_redeliveries, readings.DEDUPE_REDELIVERIES_SQL),
    (readings.partition_by_key, readings.PARTITION_BY_KEY_SQL),
    (readings.count_window_avg, readings.COUNT_WINDOW_AVG_SQL),
    (readings.tumbling_window_count, readings.TUMBLING_WINDOW_COUNT_SQL),
    (readings.event_time_window_max, readings.EVENT_TIME_WINDOW_MAX_SQL),
    (readings.ascending_watermark_window_max, readings.ASCENDING_WATERMARK_WINDOW_MAX_SQL),
    (readings.late_row_classes, readings.LATE_ROW_CLASSES_SQL),
    (readings.allowed_lateness_sum, readings.ALLOWED_LATENESS_SUM_SQL),
    (readings.late_side_output, readings.LATE_SIDE_OUTPUT_SQL),
    (readings.table_select_where, readings.TABLE_SELECT_WHERE_SQL),
    (readings.table_select_where_expression, readings.TABLE_SELECT_WHERE_SQL),
    (readings.csv_table_count_avg, readings.CSV_TABLE_COUNT_AVG_SQL),
    (readings.csv_table_count_avg_expression, readings.CSV_TABLE_COUNT_AVG_SQL),
    (readings.group_count_avg, readings.GROUP_COUNT_AVG_SQL),
    (readings.retract_changelog, readings.RETRACT_CHANGELOG_SQL),
    (readings.upsert_changelog, readings.UPSERT_CHANGELOG_SQL),
    (readings.latest_reading_per_sensor, readings.LATEST_READING_PER_SENSOR_SQL),
    (readings.sensor_id_lengths, readings.SENSOR_ID_LENGTHS_SQL),
    (readings.sensor_bursts, readings.SENSOR_BURSTS_SQL),
    (readings.board_drift, readings.BOARD_DRIFT_SQL),
    (readings.out_of_order_profile, readings.OUT_OF_ORDER_PROFILE_SQL),
    (readings.cooling_switch_changes, readings.COOLING_SWITCH_CHANGES_SQL),
    (readings.longest_rise_per_sensor, readings.LONGEST_RISE_PER_SENSOR_SQL),
    (readings.window_outliers, readings.WINDOW_OUTLIERS_SQL),
    (landing.readings_against_topic, landing.READINGS_AGAINST_TOPIC_SQL),
    (landing.reading_history, landing.READING_HISTORY_SQL),
    (landing.landed_file_audit, landing.LANDED_FILE_AUDIT_SQL),
    (landing.compacted_topic_table, landing.COMPACTED_TOPIC_TABLE_SQL),
    (landing.kafka_relay_count_avg, landing.KAFKA_RELAY_COUNT_AVG_SQL),
    (landing.ingest_reading_lines, landing.INGEST_READING_LINES_SQL),
    (landing.quarantined_lines, landing.QUARANTINED_LINES_SQL),
    (landing.file_rolling_max, landing.FILE_ROLLING_MAX_SQL),
    (landing.file_rolling_reduce, landing.FILE_ROLLING_REDUCE_SQL),
    (landing.ingest_topic_messages, landing.INGEST_TOPIC_MESSAGES_SQL),
    (landing.kafka_csv_table_relay, landing.KAFKA_CSV_TABLE_RELAY_SQL),
    (landing.readings_to_kafka_text, landing.READINGS_TO_KAFKA_TEXT_SQL),
    (landing.union_sources, landing.UNION_SOURCES_SQL),
    (text.line_tokens, text.LINE_TOKENS_SQL),
    (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    (text.stream_word_count, text.STREAM_WORD_COUNT_SQL),
    (text.line_lengths, text.LINE_LENGTHS_SQL),
    (text.exact_line_filter, text.EXACT_LINE_FILTER_SQL),
    (sinks.readings_text_files, sinks.READINGS_TEXT_FILES_SQL),
    (sinks.csv_export, sinks.CSV_EXPORT_SQL),
    (sinks.latest_temp_hash, sinks.LATEST_TEMP_HASH_SQL),
    (sinks.index_documents, sinks.INDEX_DOCUMENTS_SQL),
    (sinks.index_count_upsert, sinks.INDEX_COUNT_UPSERT_SQL),
    (sinks.jdbc_temp_upsert, sinks.JDBC_TEMP_UPSERT_SQL),
    (sinks.jdbc_count_table, sinks.JDBC_COUNT_TABLE_SQL),
    (sinks.board_history, sinks.BOARD_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, job, sql):
    data_dir = f"{data_root}/sf0.001"
    con = duckdb_over(data_dir)
    assert diff(job(spark, data_dir), con, sql) is None


# Tables with nulls, NaN, redelivered copies and repeated keys, when present.
ODD_JOBS = [(j, s) for j, s in JOBS if j is not readings.keyed_history]


@pytest.mark.parametrize("job,sql", ODD_JOBS, ids=[j.__name__ for j, _ in ODD_JOBS])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    import os

    data_dir = f"{data_root}/odd"
    if not os.path.isdir(data_dir):
        pytest.skip("no odd tables next to the scale folders")
    con = duckdb_over(data_dir)
    assert diff(job(spark, data_dir), con, sql) is None
