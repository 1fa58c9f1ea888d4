"""Quality classifier: gradient-boosted trees on histograms of document statistics.

Statistics are cut into at most 64 bins once; a split is then found by adding
up gradients per bin.  The trees end as flat arrays, so scoring moves all rows
of a batch down one level at a time instead of walking node objects.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.llm.anomaly_rules import document_statistics, labelled_sample
from shardshift.llm.frames import map_arrow, stored
from shardshift.llm.statistics import RATES


@dataclass
class BoostedTrees:
    """Full binary trees of one depth as arrays of shape (trees, inner nodes) and (trees, leaves)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, label: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
            bins: int = 64, min_weight: float = 2.0, ridge: float = 1.0) -> BoostedTrees:
        n, width = rows.shape
        edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
        # a row lies in bin b of a statistic if b edges are below its value; the last bin has no edge above
        binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
        cell = binned + np.arange(width) * bins
        splits = np.full((width, bins), np.inf)
        for f, e in enumerate(edges):
            splits[f, :len(e)] = e
        share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        model = cls(float(np.log(share / (1 - share))), np.zeros((trees, 2 ** depth - 1), np.int64),
                    np.full((trees, 2 ** depth - 1), np.inf), np.zeros((trees, 2 ** depth)))
        score = np.full(n, model.base)
        for tree in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, weight = label - p, p * (1 - p)
            node = np.zeros(n, np.int64)
            for level in range(depth):
                nodes = 2 ** level
                at = (node[:, None] * width * bins + cell).ravel()
                g, h = (np.bincount(at, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2) for v in (slope, weight))
                g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
                gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge)
                gain[(h < min_weight) | (h_all - h < min_weight) | np.isinf(splits)] = 0
                best = gain.reshape(nodes, -1).argmax(axis=1)
                useful = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
                f, b = np.where(useful, best // bins, 0), np.where(useful, best % bins, bins - 1)
                inner = slice(nodes - 1, 2 * nodes - 1)
                model.feature[tree, inner], model.threshold[tree, inner] = f, splits[f, b]
                node = 2 * node + (binned[np.arange(n), f[node]] > b[node])
            g, h = (np.bincount(node, v, 2 ** depth) for v in (slope, weight))
            model.leaf[tree] = rate * g / (h + ridge)
            score += model.leaf[tree][node]
        return model

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: str = "true", max_fit_rows: int = 20_000) -> DataFrame:
    """``doc_id, score, predicted`` for every document; ``score`` is the probability of quality label 1.

    The trees learn from at most ``max_fit_rows`` labelled documents
    (``labels: doc_id, quality``) whose ``doc_id`` meets the SQL condition
    ``learn_from``; only statistics of the text enter a score.  Empty and NULL
    texts have statistics of zero and are scored like any other.  With no
    labelled row every score is 0.5.
    """
    found = stored(document_statistics(docs).select("doc_id", "rates"), "statistics")
    fit = labelled_sample(found, labels.filter(learn_from), max_fit_rows).select("rates", "quality").toPandas()
    rates = np.array(fit["rates"].tolist()).reshape(len(fit), len(RATES))
    model = BoostedTrees.fit(rates, fit["quality"].to_numpy(float)) if len(fit) else None

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        rows = batch.column("rates").flatten().to_numpy().reshape(len(batch), len(RATES))
        score = model.predict(rows) if model else np.full(len(batch), 0.5)
        return {"doc_id": batch.column("doc_id"), "score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return map_arrow(found, step, "doc_id long, score double, predicted int")
