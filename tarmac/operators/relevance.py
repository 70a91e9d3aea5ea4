"""How much features tell about the arrival delay, alone and in pairs, as mutual information in bits.

Information between a value v and a delay band d needs three sums only: of n log n over the counts of each
(v, d), of each v and of each d. So rows are counted once, and no counts are joined back to each other.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAND = 15  # minutes of delay in a band
EXACT = 50  # up to this mean count, chance is summed over the counts' distribution


def _n_log_n(n: Column | str) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return n * F.log2(n.cast("double"))


def chance_sum(size: int, bands: np.ndarray, rows: int) -> float:
    """The mean of Σ n log2 n over bands when ``size`` rows are dealt at random among bands of these sizes.

    The count n in a band follows a hypergeometric distribution. Where its mean is large, four terms of a
    series around the mean are as good as the exact sum.
    """
    bands = bands.astype(float)
    mean = size * bands / rows
    left = rows - size
    variance = mean * (1 - bands / rows) * left / max(1, rows - 1)
    many = mean > EXACT
    m, v = mean[many], variance[many]
    total = float((m * np.log(m) + v / (2 * m) - v * (1 - 2 * size / rows) / (6 * m ** 2) + v ** 2 / (4 * m ** 3)).sum())
    few = bands[~many]
    if len(few):
        counts = np.arange(int(min(size, few.max(), EXACT + 12 * EXACT ** 0.5 + 20)) + 1)
        # P(0), then each next count by the ratio of neighbours. Where low counts are impossible, start at 1 row left.
        start = np.maximum(0, few - left)
        log_first = np.array([lgamma(b + 1) - lgamma(s + 1) - lgamma(b - s + 1)
                              + lgamma(rows - b + 1) - lgamma(size - s + 1) - lgamma(rows - b - size + s + 1)
                              for b, s in zip(few, start)]) - (lgamma(rows + 1) - lgamma(size + 1) - lgamma(left + 1))
        n = start[:, None] + counts
        ratio = np.maximum(0, (size - n) * (few[:, None] - n)) / ((n + 1) * (rows - size - few[:, None] + n + 1))
        chance = np.exp(log_first)[:, None] * np.cumprod(np.column_stack([np.ones(len(few)), ratio[:, :-1]]), axis=1)
        total += float((chance * n * np.log(np.maximum(1, n))).sum())
    return total / np.log(2)


def feature_relevance(rows: DataFrame, features: list[str], delay: str = "ArrDelay") -> DataFrame:
    """Mutual information of each feature and each pair of features with the delay band.

    Returns ``feature_a``, ``feature_b`` (the same one for a feature alone), ``value_pairs``, ``information``
    in bits and ``chance``: the mean information if the bands were dealt to the rows at random, which many
    rare values reach without telling anything. Nulls count as a value of their own. No rows give no rows.
    """
    found = rows.select(F.floor(F.col(delay) / BAND).alias("band"), *(F.col(c).cast("string").alias(c) for c in features))
    pairs = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("value_a"),
                      F.col(b).alias("value_b")) for a, b in combinations_with_replacement(features, 2)]
    names, values = ["feature_a", "feature_b"], ["value_a", "value_b"]
    by_value = (found.select("band", F.inline(F.array(pairs))).groupBy(*names, *values, "band")
                .agg(F.count("*").alias("n")).groupBy(*names, *values)
                .agg(F.sum("n").alias("n"), F.sum(_n_log_n("n")).alias("together")))
    sizes = (by_value.groupBy(*names, "n").agg(F.count("*").alias("values"), F.sum("together").alias("together"))
             .persist())
    try:
        bands = np.array([r["n"] for r in found.groupBy("band").agg(F.count("*").alias("n")).collect()], dtype=np.int64)
        total = int(bands.sum())

        def run(batches):
            for batch in batches:
                each = [chance_sum(n, bands, total) for n in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(each, pa.float64())], ["n", "dealt"])

        dealt = sizes.select("n").distinct().mapInArrow(run, "n long, dealt double")
        of_bands = float((bands * np.log2(bands)).sum())
        alone = F.sum(F.col("values") * _n_log_n("n")) + of_bands

        def information(together: Column) -> Column:
            return F.greatest(F.lit(0.0), F.log2(F.lit(float(max(1, total)))) + (together - alone) / max(1, total))

        result = sizes.join(dealt, "n").groupBy(names).agg(
            F.sum("values").alias("value_pairs"), F.round(information(F.sum("together")), 9).alias("information"),
            information(F.sum(F.col("values") * F.col("dealt"))).alias("chance"))
        return rows.sparkSession.createDataFrame(result.collect(), result.schema)
    finally:
        sizes.unpersist()
