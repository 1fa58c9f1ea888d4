"""Stream jobs over the copy-progress samples and the phase log.

Each job reads its table as a file stream with a declared schema, keeps its
state under a fresh folder below ``spark.checkpoint.dir`` and returns the
result table once all available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardshift.session import new_folder
from shardshift.sources.files import table_path
from shardshift.streaming import monitors


def stream_copy_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every copy slice, maintained from the progress stream."""
    sink = monitors.slice_state_sink(new_folder(spark, "copy-progress"))
    return monitors.follow(spark, table_path(data_dir, "copy_progress"), sink)


def copy_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuples copied per table and minute, maintained from the progress stream."""
    sink = monitors.throughput_sink(new_folder(spark, "copy-throughput"))
    return monitors.follow(spark, table_path(data_dir, "copy_progress"), sink)


def stream_batch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and latest outcome per batch, maintained from the phase-log stream."""
    sink = monitors.batch_monitor_sink(new_folder(spark, "batch-monitor"))
    return monitors.follow(spark, table_path(data_dir, "phase_log"), sink)
