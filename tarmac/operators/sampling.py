"""Sampling and seeded train / compare / test splits.

Every row gets one uniform draw, made from the seed, the row's values and, where rows are equal, their
number among the equal ones. So the same rows and seed give the same result however the input is stored
and partitioned, and equal rows still draw independently. Numbering equal rows takes one shuffle, in
which they are counted before they move.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_NAMES = ("train", "compare", "test")


DRAW = "__draw"
BLOCK = 100_000  # equal rows expanded at a time; larger groups are spread over tasks in blocks


def with_draw(df: DataFrame, seed: int) -> DataFrame:
    """``df`` with a uniform draw from [0, 1) per row in the column DRAW."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__rows"))
    few = counted.filter(F.col("__rows") <= BLOCK).withColumn("__first", F.lit(1).cast("long"))
    many = (counted.filter(F.col("__rows") > BLOCK)
            .withColumn("__first", F.explode(F.sequence(F.lit(1).cast("long"), "__rows", F.lit(BLOCK).cast("long"))))
            .repartition("__first", *df.columns))
    last = F.least(F.col("__rows"), F.col("__first") + BLOCK - 1)
    each = few.union(many).select(*df.columns, F.explode(F.sequence("__first", last)).alias("__row"))
    bits = F.pmod(F.xxhash64(F.lit(seed), "__row", *df.columns), F.lit(1 << 53))
    return each.select(*df.columns, (bits / F.lit(float(1 << 53))).alias(DRAW))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows drawn with replacement at rate ``fraction`` when 0 < fraction < 1, else all rows.

    Each row appears a Poisson number of times with mean ``fraction``: once for each value of the
    distribution function that its draw reaches.
    """
    if not 0 < fraction < 1:
        return df
    reached, chance, times = [], exp(-fraction), 0
    total = chance
    while total < 1 - 2 ** -53 and chance > 0:
        reached.append(total)
        times += 1
        chance *= fraction / times
        total += chance
    drawn = with_draw(df, seed).filter(F.col(DRAW) >= reached[0])
    copies = F.size(F.filter(F.array(*map(F.lit, reached)), lambda limit: limit <= F.col(DRAW)))
    return drawn.select(*df.columns, F.explode(F.array_repeat(F.lit(0), copies)).alias(DRAW)).drop(DRAW)


def _label_rows(df: DataFrame, seed: int, cuts: list[float], column: str, folds: int) -> DataFrame:
    labels = F
    for cut, name in zip(cuts, SPLIT_NAMES):
        labels = labels.when(F.col(DRAW) < cut, name)
    found = with_draw(df, seed).withColumn(column, labels.otherwise(SPLIT_NAMES[len(cuts)]))
    if folds:  # among training rows the draw is uniform below the first cut
        fold = F.least(F.floor(F.col(DRAW) / F.lit(cuts[0] / folds)), F.lit(folds - 1)).cast("int")
        found = found.withColumn("fold", F.when(F.col(column) == SPLIT_NAMES[0], fold))
    return found.drop(DRAW)


def split_three_way(df: DataFrame, seed: int, weights=(0.70, 0.15, 0.15),
                    column: str = "split", folds: int = 0) -> DataFrame:
    """Label each row 'train', 'compare' or 'test' in one draw with the given weights.

    With ``folds``, the column ``fold`` also deals the training rows into so many equal folds, from 0.
    """
    total = float(sum(weights))
    cuts = [sum(weights[:i + 1]) / total for i in range(len(weights) - 1)]
    return _label_rows(df, seed, cuts, column, folds)


def split_nested(df: DataFrame, seed: int = 132, first: float = 0.70,
                 column: str = "split", folds: int = 0) -> DataFrame:
    """Split first/rest into 'train' and the rest, then halve the rest into 'compare' and 'test'.

    Given that a row's draw u falls in the rest, u is uniform over [first, 1), so
    halving the rest at its midpoint is the second, independent fifty-fifty draw.
    ``folds`` is as in ``split_three_way``.
    """
    middle = first + (1.0 - first) / 2.0
    return _label_rows(df, seed, [first, middle], column, folds)
