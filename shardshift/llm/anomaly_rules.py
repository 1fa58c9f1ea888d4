"""Quality rules: reject documents whose rule statistics an isolation forest finds anomalous.

A tree of the forest splits all good documents at random values of random
statistics.  Documents unlike them end in an empty place after few splits, so a
short mean path marks an anomaly.  How short is too short is read off all
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.llm.frames import map_arrow, stored, text_bytes
from shardshift.llm.statistics import COUNTS, RATES, text_statistics

#: What the forest looks at: rates that prose keeps within narrow bounds in any language.
RULES = [RATES.index(r) for r in ("word_length", "symbol_rate", "dup_line_rate", "repeat_rate", "top_word_rate")]

#: Anomalies are told apart in so many steps, which bounds how many there are to choose a threshold from.
STEPS = 100_000

STATISTICS = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", rates array<double>"


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``COUNTS`` and ``rates`` of every whole text of ``docs (doc_id, text)``, in one pass over it."""

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        found = [text_statistics(t) for t in text_bytes(batch)]
        return {"doc_id": batch.column("doc_id"), "rates": [r for _, r in found],
                **{name: [c[i] for c, _ in found] for i, name in enumerate(COUNTS)}}

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), step, STATISTICS)


def mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over ``n`` points isolates one of them."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), (n == 2) * 1.0)


@dataclass
class IsolationForest:
    """Full binary trees as arrays: ``feature`` and ``threshold`` of shape (trees, inner nodes), ``path`` of shape (trees, leaves).

    Node ``i`` has the children ``2i + 1`` and ``2i + 2``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path: np.ndarray
    usual: float = 1.0

    @classmethod
    def grow(cls, low: np.ndarray, high: np.ndarray, trees: int = 200, depth: int = 8, seed: int = 5) -> IsolationForest:
        """Trees whose splits are drawn at random between ``low`` and ``high``, the least and greatest value of each statistic."""
        rng = np.random.default_rng(seed)
        inner = 2 ** depth - 1
        forest = cls(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
        for tree in range(trees):
            boxes = [(low, high)]
            for node in range(inner):
                low_here, high_here = boxes[node]
                below, above = high_here.copy(), low_here.copy()
                usable = np.flatnonzero(high_here > low_here)
                if len(usable):
                    f = rng.choice(usable)
                    at = rng.uniform(low_here[f], high_here[f])
                    forest.feature[tree, node], forest.threshold[tree, node] = f, at
                    below[f] = above[f] = at
                boxes += [(low_here, below), (above, high_here)]
        return forest

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that each row ends in."""
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold in zip(self.feature, self.threshold):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            yield node - inner

    def count(self, rows: np.ndarray) -> np.ndarray:
        """How many of ``rows`` end in each leaf of each tree."""
        return np.stack([np.bincount(leaf, minlength=self.path.shape[1]) for leaf in self.leaves(rows)])

    def settle(self, held: np.ndarray) -> None:
        """Set the path lengths by the rows that each leaf ``held``: a path ends where at most one row is left."""
        depth = self.path.shape[1].bit_length() - 1
        self.path = depth + mean_path(held)
        for level in reversed(range(depth)):
            within = held.reshape(len(held), 2 ** level, -1).sum(axis=2).repeat(2 ** (depth - level), axis=1)
            self.path[within < 2] = level
        self.usual = float(max(mean_path(held[0].sum()), 1e-9))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1 in steps of ``1 / STEPS``: ``2 ** -(mean path / usual path)``."""
        total = sum((path[leaf] for path, leaf in zip(self.path, self.leaves(rows))), np.zeros(len(rows)))
        return np.round(2.0 ** -(total / len(self.path) / self.usual) * STEPS) / STEPS


def calibrated_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, max_lost: float) -> float:
    """The anomaly above which documents are rejected.

    ``good`` and ``bad`` count the labelled rows of each of the distinct ``scores``.
    Of all thresholds that reject at most ``max_lost`` of the good
    rows, the one whose share of rejected bad rows exceeds the share of rejected
    good rows most; halfway to the next score, so that rows like the ones seen
    fall on their side.  Without bad rows nothing is rejected.
    """
    if not good.sum() or not bad.sum():
        return 1.0
    order = np.argsort(-scores)
    s, bad_share, good_share = scores[order], np.cumsum(bad[order]) / bad.sum(), np.cumsum(good[order]) / good.sum()
    gain = np.where(good_share <= max_lost, bad_share - good_share, -1.0)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return 1.0
    return float((s[best] + s[best + 1]) / 2) if best + 1 < len(s) else float(s[best]) - 1e-9


def quality_marks(labels: DataFrame) -> DataFrame:
    """``doc_id, quality`` of every labelled document, once."""
    return labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))


def labelled_sample(rows: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of the rows that have a quality label, those with the least hash of their id."""
    return rows.join(quality_marks(labels), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def rule_rows(batch: pa.RecordBatch) -> np.ndarray:
    """What the forest looks at, a row a document.

    All lie between 0 and 1 (words a character stand for the length of words), so
    that no single document stretches the range that splits are drawn from.
    """
    rows = batch.column("rates").flatten().to_numpy().reshape(len(batch), len(RATES))[:, RULES]
    rows[:, 0] = 1 / np.maximum(rows[:, 0], 1)
    return rows


def fitted_forest(good: DataFrame, labelled: DataFrame) -> IsolationForest | None:
    """A forest over the range of all ``labelled`` rows that holds every one of the ``good`` rows; none without those.

    Each task counts its rows by leaf; only the sums, as many as the forest has leaves, come together.
    """

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = rule_rows(batch)
                yield pa.record_batch({"place": pa.array(range(len(RULES)), pa.int64()), "low": rows.min(axis=0), "high": rows.max(axis=0)})

    ends = labelled.select("rates").mapInArrow(bounds, "place long, low double, high double").groupBy("place").agg(F.min("low"), F.max("high"))
    box = np.array(sorted(map(tuple, ends.collect()))).reshape(-1, 3)
    if not len(box):
        return None
    forest = IsolationForest.grow(box[:, 1], box[:, 2])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(forest.path.size, np.int64)
        for batch in batches:
            held += forest.count(rule_rows(batch)).ravel()
        places = np.flatnonzero(held)
        yield pa.record_batch({"place": places, "rows": held[places]})

    held = np.zeros(forest.path.size, np.int64)
    for place, rows in good.select("rates").mapInArrow(count, "place long, rows long").groupBy("place").agg(F.sum("rows")).collect():
        held[place] = rows
    if not held.any():
        return None
    forest.settle(held.reshape(forest.path.shape))
    return forest


def anomaly_verdicts(docs: DataFrame, labels: DataFrame, max_lost: float = 0.005, min_words: int = 10,
                     max_repeat_percent: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``COUNTS``, ``base_failed``, ``kept``, ``anomaly``.

    ``base_failed`` marks texts under ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of their words in repeated runs.  Others are
    kept unless their anomaly is above the calibrated threshold.  The forest is
    fitted and calibrated on all labelled documents that pass the base rules
    (``labels: doc_id, quality`` 0 or 1); without labels of both kinds only the
    base rules reject.  NULL and empty texts have zeros and fail the base rules.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    found = document_statistics(docs).join(quality_marks(labels), "doc_id", "left").withColumn("base_failed", failed)
    found = stored(found, "statistics")
    labelled = found.filter("not base_failed and quality is not null")
    forest = fitted_forest(labelled.filter("quality = 1"), labelled)

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        anomaly = forest.score(rule_rows(batch)) if forest else np.zeros(len(batch))
        return {"anomaly": anomaly, **{name: batch.column(name) for name in ("doc_id", *COUNTS, "base_failed", "quality")}}

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality int, anomaly double"
    scored = stored(map_arrow(found.withColumn("quality", F.col("quality").cast("int")), step, schema), "anomalies")
    good = F.col("quality") == 1
    tally = scored.filter("not base_failed and quality is not null").groupBy("anomaly").agg(F.count_if(good), F.count_if(~good))
    threshold = calibrated_threshold(*np.array(tally.collect(), float).reshape(-1, 3).T, max_lost)  # at most a row a step
    return scored.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("anomaly") <= threshold)).alias("kept"), "anomaly")
