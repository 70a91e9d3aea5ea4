"""Text quality by gradient-boosted trees over document statistics.

Training sorts each statistic into a few bins and grows every tree from histograms of gradients per
bin. The trees are stored as flat arrays of equal shape, so a batch of texts walks down all trees at
once, one NumPy step a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import distinct, word_hashes
from tarmac.llm.storage import schema_with, small

SAMPLE = 20_000  # labelled texts learnt from
TREES, DEPTH, BINS = 80, 4, 32
RATE, SMOOTHING, LEAST = 0.15, 1.0, 10.0  # step size, L2 penalty of a leaf, rows in a leaf
ACCEPT = 0.3

# Groups of bytes whose shares of a text are statistics.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n",
          b".,;:?'\"-()", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~"]
MEMBERS = np.array([[byte in group for group in GROUPS] for byte in range(256)], dtype=float)


def statistics(text: bytes | None) -> np.ndarray:
    """Numbers that describe a whole text; all 0 for an empty one."""
    text = text or b""
    words = word_hashes(text)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ MEMBERS / max(len(text), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return np.concatenate([shares, [
        np.log1p(len(words)), len(text) / max(len(words), 1),
        len(distinct(words)) / np.sqrt(max(len(words), 1)),
        np.count_nonzero(words[1:] == words[:-1]) / max(len(words), 1),
        len(set(lines)) / max(len(lines), 1),
        shares[0] / max(shares[0] + shares[1], 1e-9)]])


@dataclass
class Trees:
    """``feature``, ``limit`` (trees x inner nodes) and ``leaf`` (trees x leaves); node i has the
    children 2 i + 1 and, for values above the limit, 2 i + 2."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        tree = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(rows), len(self.feature)), dtype=np.int64)
        for _ in range(DEPTH):
            above = rows[np.arange(len(rows))[:, None], self.feature[tree, node]] > self.limit[tree, node]
            node = 2 * node + 1 + above
        leaves = self.leaf[tree, node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-(self.start + leaves.sum(axis=1))))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for labels 0 and 1. Without rows, every score is 0.5."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(float(np.log(rate / (1 - rate))), np.zeros((TREES, inner), dtype=np.int64),
                  np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)))
    if not 0 < labels.sum() < len(labels):
        return model
    count = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(count)]
    bins = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(count)], axis=1)
    margin = np.full(len(rows), model.start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * count + np.arange(count)) * BINS + bins
            below = [np.bincount(cell.ravel(), np.repeat(v, count), width * count * BINS)
                     .reshape(width, count, BINS).cumsum(axis=2) for v in (gradient, weight, np.ones(len(rows)))]
            total = [b[:, :, -1:] for b in below]
            gain = sum(g ** 2 / (w + SMOOTHING) for g, w in (below[:2], [t - b for t, b in zip(total, below)][:2]))
            gain = np.where((below[2] >= LEAST) & (total[2] - below[2] >= LEAST), gain, -1).reshape(width, -1)
            best = gain.argmax(axis=1)
            for i in range(width):
                feature, cut = divmod(int(best[i]), BINS)
                if gain[i, best[i]] > 0 and cut < len(edges[feature]):
                    model.feature[tree, first + i] = feature
                    model.limit[tree, first + i] = edges[feature][cut]
            above = rows[np.arange(len(rows)), model.feature[tree, node]] > model.limit[tree, node]
            node = 2 * node + 1 + above
        node -= inner
        model.leaf[tree] = RATE * np.bincount(node, gradient, leaves) / (
            np.bincount(node, weight, leaves) + SMOOTHING)
        margin += model.leaf[tree, node]
    return model


def _describe(batches):
    for batch in small(batches):
        rows = [statistics(t).tolist() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                         ["label", "numbers"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Learn ``quality`` (0 or 1) of ``labels`` from the texts of ``docs`` with the same doc_id.

    At most ``sample`` labelled documents are used, chosen by a hash of their ids. Null ids and
    qualities teach nothing.
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(sample))
    # At most ``sample`` rows of two numbers.
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(_describe, "label int, numbers array<double>").toPandas())
    rows = rows.sort_values("label", kind="stable")
    numbers = np.array(rows["numbers"].tolist(), dtype=float).reshape(len(rows), len(GROUPS) + 6)
    order = np.lexsort([*numbers.T, rows["label"]])  # the same model, however the rows arrive
    return fit(numbers[order], rows["label"].to_numpy(dtype=float)[order])


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``docs`` with the column ``quality_score``, new or replaced: 0 to 1, higher for better text.

    Whole texts are scored; null and empty ones by the statistics of an empty text.
    """
    docs = docs.drop("quality_score")
    at = len(docs.columns)

    def run(batches):
        for batch in small(batches):
            texts = batch.column(at).to_pylist()
            rows = np.array([statistics(t) for t in texts]).reshape(len(texts), -1)
            scores = model.score(rows) if texts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(scores)],
                                             [*batch.schema.names[:at], "quality_score"])

    return docs.withColumn("text for scoring", F.col("text").cast("binary")).mapInArrow(
        run, schema_with(docs, "quality_score double"))
