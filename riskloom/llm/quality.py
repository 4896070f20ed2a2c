"""Text quality by gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and kept as flat arrays, so
a batch of documents walks all trees with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import text_bytes

BINS = 64
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\n\r\v\f", b"\n",
           b".,;:", b"!?", b"#$%&*+=@^_~", b"|/\\<>[]{}()", b"'\"-`"]


def statistics(text: bytes) -> list[float]:
    """Length, shares of character classes, and repetition of words and lines; all 0 for an empty text."""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    size, words = max(1, len(text)), text.split()
    lines = [line for line in text.split(b"\n") if line]
    n, m = max(1, len(words)), max(1, len(lines))
    return [float(np.log1p(len(text))), *(counts[list(c)].sum() / size for c in CLASSES), counts[128:].sum() / size,
            len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / m,
            float(np.log1p(len(text) / m)), float(np.log1p(len(words)))]


@dataclass
class Trees:
    """Complete binary trees as arrays: row ``t`` holds the inner nodes or leaves of tree ``t``, level by level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        depth = int(np.log2(self.leaf.shape[1]))
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - (len(leaf) - 1)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
         least_weight: float = 2.0, penalty: float = 1.0) -> Trees:
    """Fit boosted trees with logistic loss; splits are sought on histograms of at most ``BINS`` quantile bins."""
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0) if n else np.zeros((BINS - 1, width))
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    share = (labels.sum() + 1) / (n + 2)
    model = Trees(np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf),
                  np.zeros((trees, 2**depth)), float(np.log(share / (1 - share))))
    total = np.full(n, model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)  # place inside the level
        for level in range(depth):
            nodes = 2**level
            at = (node[:, None] * width + np.arange(width)) * BINS + binned
            sums = [np.bincount(at.ravel(), np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                    for x in (slope, bend)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            useful = gain[np.arange(nodes), feature, cut] > 1e-9
            model.feature[t, nodes - 1:2 * nodes - 1] = feature
            model.threshold[t, nodes - 1:2 * nodes - 1] = np.where(useful, edges[cut, feature], np.inf)
            node = 2 * node + (rows[np.arange(n), feature[node]] > model.threshold[t, nodes - 1 + node])
        g, h = (np.bincount(node, x, 2**depth) for x in (slope, bend))
        model.leaf[t] = rate * g / (h + penalty)
        total += model.leaf[t][node]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Learn ``quality`` (1 good, 0 bad) from labelled documents.

    At most ``max_rows`` labelled rows, chosen by the hash of their id, are
    used; rows without a label are skipped. Without any labelled row, every
    text scores one half.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", text_bytes()).join(F.broadcast(chosen), "doc_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            rows = [statistics(t.as_py()) for t in given["text"]]
            yield pa.RecordBatch.from_arrays([given["doc_id"], given["_label"].cast(pa.int32()), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["doc_id", "label", "row"])

    found = sorted(texts.mapInArrow(measured, "doc_id long, label int, row array<double>").collect())
    rows = np.array([r.row for r in found]).reshape(len(found), -1) if found else np.zeros((0, len(statistics(b""))))
    return grow(rows, np.array([r.label for r in found], dtype=np.float64))


def score_quality(docs: DataFrame, model: Trees, threshold: float = 0.7, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on) to the columns ``keep`` of every row of ``docs``.

    Without ``keep`` only ``doc_id`` stays. Columns named ``score`` or
    ``predicted`` are replaced. The whole text is measured; null counts as
    empty and gets a score too.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array([statistics(bytes(t)) for t in texts])))

    return (docs.withColumn("score", score(text_bytes())).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
            .select(*(c for c in keep or ["doc_id"] if c not in ("score", "predicted")), "score", "predicted"))
