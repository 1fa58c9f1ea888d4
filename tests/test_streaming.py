"""Stream jobs: a restart from the checkpoint gives the result of one uninterrupted run."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from shardshift.operators import runlog
from shardshift.sources.files import COPY_PROGRESS_SCHEMA, PHASE_LOG_SCHEMA
from shardshift.streaming import monitors
from tests.oracle import norm


def _samples(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = []
    sid = 0
    for sl in range(2):
        done = 0
        for i in range(12):
            sid += 1
            done = 0 if i == 6 else done + 100  # the slice restarts at its seventh sample
            rows.append((sid, "r1", 5, sl, f"h{sl}", t0 + dt.timedelta(seconds=13 * i + sl), done, done * 10))
    late = rows[3]
    rows.append(late)  # delivered twice
    rows.append((999, "r1", 5, 0, "h0", t0 + dt.timedelta(seconds=20), 150, 1500))  # arrives late
    return spark.createDataFrame(rows, COPY_PROGRESS_SCHEMA)


def test_restart_equals_uninterrupted_run(spark):
    data = _samples(spark)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = [data.filter(f"sample_id % 3 = {i}") for i in range(3)]
    for i, c in enumerate(chunks[:2]):
        c.coalesce(1).write.mode("overwrite").parquet(f"{src}/part{i}")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = monitors.slice_state_sink(f"{root}/state")
    windows = monitors.throughput_sink(f"{root}/windows")
    monitors.follow(spark, f"{src}/*", state, max_files=1)
    monitors.follow(spark, f"{src}/*", windows, max_files=1)
    chunks[2].coalesce(1).write.mode("overwrite").parquet(f"{src}/part2")
    got_state = monitors.follow(spark, f"{src}/*", state, max_files=1)
    got_windows = monitors.follow(spark, f"{src}/*", windows, max_files=1)
    again = monitors.follow(spark, f"{src}/*", state, max_files=1)
    want_state = runlog.slice_state(data)
    want_windows = runlog.throughput_windows(data)

    def rows(df, cols):
        return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())

    cols = want_state.columns
    assert rows(got_state, cols) == rows(want_state, cols) == rows(again, cols)
    assert rows(got_windows, want_windows.columns) == rows(want_windows, want_windows.columns)
    # slice 0 restarts at its seventh sample and once more where the late sample lands
    assert {r["slice"]: r["restarts"] for r in got_state.collect()} == {0: 2, 1: 1}


def _events(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(100 * run + i, f"r{run}", run // 2, 5, phase, status, t0 + dt.timedelta(hours=run, minutes=i), None, None, None)
            for run in range(6) for i, (phase, status) in enumerate([("phase1", "started"), ("phase1", "ok"), ("views", "failed" if run == 3 else "ok")])]
    return spark.createDataFrame(rows + rows[4:6], PHASE_LOG_SCHEMA)


def test_stopped_batch_monitor_goes_on_and_leaves_finished_batches_alone(spark):
    data = _events(spark)
    src, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    data.filter("batch_id < 2").coalesce(1).write.parquet(f"{src}/part0")
    sink = monitors.batch_monitor_sink(root)
    compute, sink.compute = sink.compute, lambda df: 1 / 0
    with pytest.raises(Exception):  # stops after the events are stored, before the result is written
        monitors.follow(spark, f"{src}/*", sink)
    sink.compute = compute
    first = monitors.follow(spark, f"{src}/*", sink)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, runlog.batch_monitor(data.filter("batch_id < 2")).collect()))
    written = {p: p.stat().st_mtime_ns for p in Path(root).glob("result/*/*.parquet")}

    data.filter("batch_id = 2").coalesce(1).write.parquet(f"{src}/part1")
    found = monitors.follow(spark, f"{src}/*", sink)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, runlog.batch_monitor(data).collect()))
    now = {p: p.stat().st_mtime_ns for p in Path(root).glob("result/*/*.parquet")}
    assert written and written.items() <= now.items() and len(now) > len(written)
