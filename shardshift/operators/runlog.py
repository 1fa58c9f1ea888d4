"""Migration run logs and copy progress: phases, runs, in-flight tables, copy rates.

Events delivered twice share their id and are identical, so ``dropDuplicates``
on the id is exact.  Per-slice sample sequences use a window partitioned by
the slice; a slice's samples are one copy worker's progress, bounded by its
run time, not by table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardshift.functions.ranking import running_sums

SLICE = ["run_id", "rel_id", "slice"]


def events(phase_log: DataFrame) -> DataFrame:
    return phase_log.dropDuplicates(["log_id"])


def samples(copy_progress: DataFrame) -> DataFrame:
    return copy_progress.dropDuplicates(["sample_id"])


def seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)


def phase_durations(phase_log: DataFrame) -> DataFrame:
    ev = events(phase_log).filter(F.col("rel_id").isNotNull())
    end_rank = F.when(F.col("status") == "failed", 0).otherwise(1)
    ends = F.when(F.col("status").isin("ok", "failed"), F.struct(F.col("logged_at"), end_rank.alias("r"), F.col("status")))
    per = ev.groupBy("run_id", "rel_id", "phase").agg(
        F.min(F.when(F.col("status") == "started", F.col("logged_at"))).alias("started_at"),
        F.min(ends).alias("_end"))
    return per.select("run_id", "rel_id", "phase", "started_at", F.col("_end.logged_at").alias("ended_at"),
                      F.col("_end.status").alias("status"),
                      (F.unix_micros(F.col("_end.logged_at")) - F.unix_micros("started_at")).alias("elapsed_us"))


def outcome_col() -> Column:
    return (F.when(F.col("_failed"), F.lit("failed")).when(F.col("_views_ok"), F.lit("ok"))
            .otherwise(F.lit("incomplete")))


def run_summary(phase_log: DataFrame) -> DataFrame:
    ev = events(phase_log)
    per = ev.groupBy("run_id").agg(
        F.max("batch_id").alias("batch_id"),
        F.count_distinct("rel_id").cast("long").alias("tables"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"),
        F.bool_or(F.col("status") == "failed").alias("_failed"),
        F.bool_or((F.col("phase") == "views") & (F.col("status") == "ok")).alias("_views_ok"),
        F.bool_or(F.col("phase") == "rollback").alias("rolled_back"))
    return per.select("run_id", "batch_id", "tables", "events", "first_at", "last_at",
                      outcome_col().alias("outcome"), "rolled_back")


def latest_runs(ev: DataFrame) -> DataFrame:
    """(batch_id, run_id): each batch's run with the greatest event time, ties to the greater id."""
    return ev.groupBy("batch_id").agg(F.max(F.struct("logged_at", "run_id")).alias("_m")) \
        .select("batch_id", F.col("_m.run_id").alias("run_id"))


def inflight_tables(phase_log: DataFrame) -> DataFrame:
    ev = events(phase_log)
    latest = latest_runs(ev)
    run_ev = ev.join(latest, ["batch_id", "run_id"], "left_semi")
    rolled = run_ev.filter(F.col("phase") == "rollback").select("batch_id", "run_id").distinct()
    kept = run_ev.join(rolled, ["batch_id", "run_id"], "left_anti").filter(F.col("rel_id").isNotNull())
    per = kept.groupBy("batch_id", "rel_id", "run_id").agg(
        F.bool_or((F.col("phase") == "phase1") & (F.col("status") == "ok")).alias("_p1"),
        F.bool_or((F.col("phase") == "finalize") & (F.col("status") == "ok")).alias("_fin"),
        F.min(F.when(F.col("status") == "failed", F.col("phase"))).alias("failed_phase"))
    return per.filter(F.col("_p1") & ~F.col("_fin")).select("batch_id", "rel_id", "run_id", "failed_phase")


def last_sample_per_slice(copy_progress: DataFrame) -> DataFrame:
    """Per slice: first and last sample time, and the last sample's counters and host."""
    s = samples(copy_progress)
    return s.groupBy(*SLICE).agg(
        F.min("sampled_at").alias("first_at"),
        F.max(F.struct("sampled_at", "sample_id", "tuples_done", "bytes_done", "host")).alias("_last"),
        F.count(F.lit(1)).cast("long").alias("samples"))


def copy_rate_by_slice(copy_progress: DataFrame) -> DataFrame:
    per = last_sample_per_slice(copy_progress)
    secs = seconds_between(F.col("first_at"), F.col("_last.sampled_at"))
    return per.select(*SLICE, F.col("_last.host").alias("host"), "first_at",
                      F.col("_last.sampled_at").alias("last_at"), F.col("_last.tuples_done").alias("tuples"),
                      F.when(secs != 0, F.col("_last.tuples_done") / secs).cast("double").alias("rows_per_sec"))


def host_copy_peaks(copy_progress: DataFrame) -> DataFrame:
    """Per host: its slices, the most of them active at one instant, and the first such instant.

    A slice is active on a host from its first to its last sample there.  Each
    start counts 1 and each end -1; a host's changes add up to 0, so one running sum
    over all hosts in order gives the active slices of each.
    """
    spans = samples(copy_progress).groupBy("host", *SLICE).agg(F.min("sampled_at").alias("start"), F.max("sampled_at").alias("end"))
    # at one instant starts come before ends
    turns = F.array(F.struct(F.col("start").alias("at"), F.lit(0).alias("is_end"), F.lit(1).alias("change")),
                    F.struct(F.col("end").alias("at"), F.lit(1).alias("is_end"), F.lit(-1).alias("change")))
    changes = spans.select("host", *SLICE, F.inline(turns))
    active = running_sums(changes, ["host", "at", "is_end", *SLICE], "change", "before").filter("is_end = 0")
    peak = F.max(F.struct((F.col("before") + 1).alias("n"), (-F.unix_micros("at")).alias("sooner"), F.col("at")))
    return active.groupBy("host").agg(F.count(F.lit(1)).alias("slices"), peak.alias("peak")).select("host", "slices", F.col("peak.n").alias("peak"), F.col("peak.at").alias("peak_at"))


def copy_completeness(copy_progress: DataFrame, phase_log: DataFrame) -> DataFrame:
    ev = events(phase_log).filter((F.col("phase") == "copy") & (F.col("status") == "ok") & (F.col("method") == "copy"))
    expected = ev.groupBy("run_id", "rel_id").agg(F.max("rows").alias("expected_rows"))
    per_slice = last_sample_per_slice(copy_progress).select(*SLICE, F.col("_last.tuples_done").alias("t"))
    per_table = per_slice.groupBy("run_id", "rel_id").agg(
        F.count(F.lit(1)).cast("int").alias("slices"), F.sum("t").alias("copied_rows"),
        F.max("t").alias("max_slice_rows"), F.min("t").alias("min_slice_rows"))
    out = expected.join(per_table, ["run_id", "rel_id"], "left")
    copied = F.coalesce("copied_rows", F.lit(0)).cast("long")
    return out.select("run_id", "rel_id", F.col("expected_rows").cast("long"),
                      F.coalesce("slices", F.lit(0)).cast("int").alias("slices"), copied.alias("copied_rows"),
                      F.col("max_slice_rows").cast("long"), F.col("min_slice_rows").cast("long"),
                      (copied == F.col("expected_rows")).alias("complete"))


def sample_deltas(copy_progress: DataFrame, deduped: bool = False) -> DataFrame:
    """Each sample with ``delta``: tuples since the slice's previous sample, restarts counted fresh."""
    s = copy_progress if deduped else samples(copy_progress)
    w = Window.partitionBy(*SLICE).orderBy("sampled_at", "sample_id")
    prev = F.lag("tuples_done").over(w)
    delta = F.when(prev.isNull() | (F.col("tuples_done") < prev), F.col("tuples_done")) \
        .otherwise(F.col("tuples_done") - prev)
    restart = (prev.isNotNull() & (F.col("tuples_done") < prev)).cast("int")
    return s.withColumn("delta", delta).withColumn("restart", restart)


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 60_000_000) * 60_000_000)


def throughput_windows(copy_progress: DataFrame, deduped: bool = False) -> DataFrame:
    d = sample_deltas(copy_progress, deduped)
    return d.groupBy("run_id", "rel_id", minute_start(F.col("sampled_at")).alias("window_start")).agg(
        F.sum("delta").cast("long").alias("tuples"), F.count(F.lit(1)).cast("long").alias("samples"))


def slice_state(copy_progress: DataFrame, deduped: bool = False) -> DataFrame:
    """Latest state of every copy slice, with sample and restart counts."""
    d = sample_deltas(copy_progress, deduped)
    per = d.groupBy(*SLICE).agg(
        F.max(F.struct("sampled_at", "sample_id", "tuples_done", "bytes_done", "host")).alias("_last"),
        F.count(F.lit(1)).cast("long").alias("samples"), F.sum("restart").cast("long").alias("restarts"))
    return per.select(*SLICE, F.col("_last.host").alias("host"), F.col("_last.sampled_at").alias("last_sampled_at"),
                      F.col("_last.tuples_done").alias("tuples_done"), F.col("_last.bytes_done").alias("bytes_done"),
                      "samples", "restarts")


def batch_monitor(phase_log: DataFrame, deduped: bool = False) -> DataFrame:
    """Per batch: runs, the latest run and its outcome, and the latest event time."""
    ev = phase_log if deduped else events(phase_log)
    runs = ev.groupBy("batch_id", "run_id").agg(
        F.max("logged_at").alias("_at"),
        F.bool_or(F.col("status") == "failed").alias("_failed"),
        F.bool_or((F.col("phase") == "views") & (F.col("status") == "ok")).alias("_views_ok"))
    runs = runs.withColumn("_outcome", outcome_col())
    per = runs.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.max(F.struct("_at", "run_id", "_outcome")).alias("_m"),
        F.max("_at").alias("last_at"))
    return per.select("batch_id", "runs", F.col("_m.run_id").alias("last_run_id"),
                      F.col("_m._outcome").alias("last_outcome"), "last_at")


def copy_runs(phase_log: DataFrame) -> DataFrame:
    """Finished copy phases: rows, method and elapsed seconds per (run, table)."""
    durations = phase_durations(phase_log).filter((F.col("phase") == "copy") & (F.col("status") == "ok"))
    ok = events(phase_log).filter((F.col("phase") == "copy") & (F.col("status") == "ok"))
    sizes = ok.groupBy("run_id", "rel_id").agg(F.max("rows").alias("rows"), F.max("method").alias("method"))
    out = durations.join(sizes, ["run_id", "rel_id"])
    return out.select("run_id", "rel_id", "rows", "method", (F.col("elapsed_us") / 1e6).alias("seconds")) \
        .filter(F.col("seconds").isNotNull() & (F.col("seconds") >= 0) & F.col("rows").isNotNull())


def fit_copy_model(phase_log: DataFrame) -> DataFrame:
    """Least-squares ``seconds = intercept + slope * rows`` per copy method, from sufficient statistics."""
    runs = copy_runs(phase_log)
    x = F.col("rows").cast("double")
    y = F.col("seconds")
    stats = runs.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    model = stats.withColumn("slope", slope)
    model = model.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    return model.select("method", F.col("n").cast("long").alias("runs"),
                        F.col("intercept").alias("intercept_sec"), F.col("slope").alias("sec_per_row"))
