"""Stream jobs: copy-slice state, copy throughput per minute and batch outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardshift.operators import runlog
from shardshift.sources.files import COPY_PROGRESS_SCHEMA, PHASE_LOG_SCHEMA
from shardshift.streaming.keyed_sink import KeyedSink, file_stream, run_to_end


def slice_state_sink(root: str) -> KeyedSink:
    return KeyedSink(root, "sample_id", "run_id", lambda df: runlog.slice_state(df, deduped=True), COPY_PROGRESS_SCHEMA)


def throughput_sink(root: str) -> KeyedSink:
    return KeyedSink(root, "sample_id", "run_id", lambda df: runlog.throughput_windows(df, deduped=True), COPY_PROGRESS_SCHEMA)


def batch_monitor_sink(root: str) -> KeyedSink:
    return KeyedSink(root, "log_id", "batch_id", lambda df: runlog.batch_monitor(df, deduped=True), PHASE_LOG_SCHEMA)


def follow(spark: SparkSession, source_path: str, sink: KeyedSink, max_files: int | None = None) -> DataFrame:
    """Process everything available at ``source_path`` into ``sink`` and return its result table."""
    run_to_end(file_stream(spark, source_path, sink.schema, max_files), sink)
    return sink.result(spark)
