"""Catalogue of the ready-made jobs by name, for the command line."""

from __future__ import annotations

from sluice.plans import (
    delivery, joins, kafka, lateness, layout, levels, running, timers, transforms, windows, wordcount)

_MODULES = [lateness, running, wordcount, windows, transforms, layout, joins, timers, kafka,
            delivery, levels]

# Public job functions taking (spark, tables_dir) in the plan modules.
JOB_NAMES = [
    "lateness_audit", "window_counts_monotonic", "window_reduce_event_time",
    "window_process_report", "late_readings", "late_rate_by_sensor", "event_time_progress",
    "disorder_by_feed", "sensor_window_counts", "sensor_window_counts_lateness",
    "sensor_window_too_late", "sensor_window_counts_periodic", "keyed_process_context",
    "running_sum_vc", "running_max_vc", "running_max_by_vc", "running_reduce_readings",
    "window_count_sums", "window_count_sliding_sums", "window_global_fire",
    "tokenize_lines", "word_count_batch", "word_count_running",
    "window_sliding_counts", "window_all_counts", "window_session_counts",
    "session_windows_event_time", "processing_window_reduce", "processing_window_aggregate",
    "map_sensor_id", "filter_sensor_id", "flat_map_readings", "key_by_sensor",
    "render_readings_text", "sensor_side_outputs", "union_number_streams",
    "connect_number_streams", "even_odd_split", "map_with_lifecycle", "partition_by_number",
    "layout_shuffle", "layout_rebalance", "layout_compact", "layout_replicate",
    "window_join_markers", "interval_join_markers", "interval_join_late_rows",
    "interval_join_late_readings", "interval_join_late_markers",
    "keyed_event_timers", "sensor_silence_alerts", "idle_feed_spans", "idle_feed_window_counts",
    "kafka_ingest_lines", "kafka_window_counts", "kafka_ingest_readings",
    "kafka_quarantined_records", "kafka_archive_hourly", "kafka_export_lines",
    "kafka_export_keyed", "ingest_sensor_lines", "quarantined_sensor_lines",
    "hourly_reading_files", "jdbc_export_readings", "current_sensor_levels",
    "level_jump_alerts", "highest_levels_by_window", "readings_with_last_marker",
    "window_count_corrections", "sensor_alarms", "volume_batches", "time_weighted_levels",
    "readings_with_marker_activity", "unanswered_readings", "window_reading_samples",
    "past_hour_peaks", "readings_by_sensor_and_time", "most_frequent_words",
    "daily_sensor_report", "deduplicated_readings",
]


def job(name: str):
    """The job function called ``name``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in JOB_NAMES:
            return fn
    raise KeyError(f"no job named {name!r}; choose one of: {', '.join(sorted(JOB_NAMES))}")
