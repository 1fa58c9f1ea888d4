"""Jobs over migration run logs and copy progress samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.operators import runlog
from shardshift.operators.transfer import COPY_THRESHOLD, copy_method_col
from shardshift.sources.files import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed time of every phase of every table in every run."""
    return runlog.phase_durations(_t(spark, data_dir, "phase_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per migration run."""
    return runlog.run_summary(_t(spark, data_dir, "phase_log"))


def inflight_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables left half migrated by each batch's latest run."""
    return runlog.inflight_tables(_t(spark, data_dir, "phase_log"))


def host_copy_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most slices that copied on each database node at the same time."""
    return runlog.host_copy_peaks(_t(spark, data_dir, "copy_progress"))


def copy_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the slices' final counters add up to the rows each finished copy reported?"""
    return runlog.copy_completeness(_t(spark, data_dir, "copy_progress"), _t(spark, data_dir, "phase_log"))


def copy_rate_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, final count and average rate of every copy slice."""
    return runlog.copy_rate_by_slice(_t(spark, data_dir, "copy_progress"))


def copy_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted copy time of every table, from a per-method linear fit of past copy runs.

    The model (``seconds = intercept + sec_per_row * rows``) is fitted on the
    finished copy phases of the run log; each table's size is its catalog row
    estimate.  A table that was never analysed has no prediction.
    """
    model = runlog.fit_copy_model(_t(spark, data_dir, "phase_log"))
    rels = _t(spark, data_dir, "relations").filter(F.col("kind").isin("table", "partition"))
    rows = F.greatest(F.coalesce(F.col("row_estimate"), F.lit(0)), F.lit(0)).cast("long")
    planned = rels.select("rel_id", "db_name", "schema_name", "rel_name", rows.alias("rows_estimate"),
                          F.coalesce(F.col("row_estimate") >= 0, F.lit(False)).alias("analysed"))
    planned = planned.withColumn("method", copy_method_col(F.col("rows_estimate"), COPY_THRESHOLD))
    out = planned.join(model, "method", "left")
    predicted = F.when(~F.col("analysed"), F.lit(None)).when(F.col("method") == "skip", F.lit(0.0)).otherwise(
        F.greatest(F.col("intercept_sec") + F.col("sec_per_row") * F.col("rows_estimate"), F.lit(0.0)))
    return out.select("rel_id", "db_name", "schema_name", "rel_name", "rows_estimate", "method",
                      F.coalesce("runs", F.lit(0)).cast("long").alias("training_runs"),
                      "intercept_sec", "sec_per_row", predicted.cast("double").alias("predicted_sec"))
