"""Linear models from sums of feature products, so that any number of fits costs one scan.

A squared-error fit needs the rows only through the sums of all products of two features, or of a feature
and the label. These sums are taken once per part of the rows (a fold, a month, a split) and are tiny. Adding
or subtracting them adds or leaves out whole parts, and taking some of their lines is choosing features. So
cross-validation, tuning, walk-forward tests and comparisons of feature sets share the same scan.

The sums have one slot for every value of a category column. Encoding leaves out a column's last value, the
rarest of the rows fitted on, and with it all values unseen there: both are zeros in the column's block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.encoding import NUMERIC_INPUTS, category_index

LABEL = "ArrDelay"


@dataclass(frozen=True)
class Products:
    """Sums of products over some rows. Line 0 is the constant 1 and the last one the label."""

    slots: list[tuple[str, str | None]]  # (column, value), or (column, None) for a number
    sums: np.ndarray

    def __add__(self, other: Products) -> Products:
        return Products(self.slots, self.sums + other.sums)

    def __sub__(self, other: Products) -> Products:
        return Products(self.slots, self.sums - other.sums)

    @property
    def rows(self) -> int:
        return int(self.sums[0, 0])

    @property
    def label_deviation(self) -> float:
        """Squared deviations of the label from its mean; exactly 0 when all labels are equal."""
        return (self.rows * int(self.sums[-1, -1]) - int(self.sums[0, -1]) ** 2) / max(1, self.rows)

    def encoding(self, numeric: Sequence[str], blocks: Sequence[str]) -> list[int]:
        """The lines of the numbers, then of each block's values by frequency without the last one."""
        lines = [1 + self.slots.index((name, None)) for name in numeric]
        for block in blocks:
            values = [(-self.sums[i, i], value, i) for i, (column, value) in enumerate(self.slots, 1)
                      if column == block and value is not None and self.sums[i, i]]
            lines += [i for _, _, i in sorted(values)[:-1]]
        return lines


def feature_products(rows: DataFrame, part: str, numeric: Sequence[str], categories: Sequence[str],
                     label: str = LABEL) -> dict[str, Products]:
    """The Products of each value of ``part``, which must not be null.

    ``numeric`` and ``label`` hold whole numbers without nulls. The sums have as many lines as the category
    columns have values, so those should have hundreds, not many thousands.
    """
    values: dict[str, list[str]] = {c: [] for c in categories}
    for row in category_index(rows, list(categories)).orderBy("column", "value").collect():
        values[row["column"]].append(row["value"])
    slots = [*((n, None) for n in numeric), *((c, v) for c in categories for v in values[c])]
    width = len(slots) + 2

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            features = np.zeros((len(batch), width))
            features[:, 0] = 1
            for at, column in enumerate(batch.columns[2 : 2 + len(numeric)], 1):
                features[:, at] = column.to_numpy()
            features[:, -1] = batch.column(1).to_numpy()
            first = 1 + len(numeric)
            for name, column in zip(categories, batch.columns[2 + len(numeric) :]):
                found = pc.index_in(column, value_set=pa.array(values[name], pa.string()))
                has_value = np.flatnonzero(found.is_valid())
                features[has_value, first + found.drop_null().to_numpy()] = 1
                first += len(values[name])
            names = batch.column(0).dictionary_encode()
            for i, name in enumerate(names.dictionary.to_pylist()):
                chosen = features[names.indices.to_numpy() == i]
                sums[name] = sums.get(name, 0) + chosen.T @ chosen
        for name, total in sums.items():
            i, j = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(i)), pa.array(i, pa.int32()),
                                              pa.array(j, pa.int32()), pa.array(total[i, j])],
                                             ["part", "i", "j", "value"])

    found: dict[str, Products] = {}
    typed = rows.select(F.col(part).cast("string"), F.col(label).cast("double"),
                        *(F.col(c).cast("double") for c in numeric), *(F.col(c).cast("string") for c in categories))
    for row in (typed.mapInArrow(run, "part string, i int, j int, value double").groupBy("part", "i", "j")
                .agg(F.sum("value").alias("value")).collect()):
        if row["part"] not in found:
            found[row["part"]] = Products(slots, np.zeros((width, width)))
        found[row["part"]].sums[row["i"], row["j"]] = row["value"]
    return found


def total(parts: Sequence[Products]) -> Products:
    return reduce(Products.__add__, parts)


@dataclass(frozen=True)
class LinearModel:
    family: str
    reg_param: float
    max_iter: int
    l1_ratio: float
    intercept: float
    lines: list[int] = field(repr=False)
    terms: list[tuple[str, str | None]]
    coefficients: np.ndarray

    def named_coefficients(self) -> list[tuple[str, float]]:
        """('intercept', b), then each term as 'DepDelay' or 'Month=8'."""
        return [("intercept", self.intercept), *((c if v is None else f"{c}={v}", float(b))
                                                 for (c, v), b in zip(self.terms, self.coefficients))]

    def squared_error(self, rows: Products) -> float:
        weights = np.zeros(len(rows.sums))
        weights[0], weights[self.lines], weights[-1] = self.intercept, self.coefficients, -1
        return max(0.0, float(weights @ rows.sums @ weights))

    def metrics(self, rows: Products) -> dict:
        """n, RMSE and R² over the rows of ``rows``; R² is None when all labels are equal."""
        if not rows.rows:
            return {"n": 0, "rmse": None, "r2": None}
        error, spread = self.squared_error(rows), rows.label_deviation
        return {"n": rows.rows, "rmse": (error / rows.rows) ** 0.5, "r2": 1 - error / spread if spread else None}

    def prediction(self) -> Column:
        """The prediction as an expression over the feature columns."""
        found = F.lit(self.intercept)
        blocks: dict[str, list[Column]] = {}
        for (column, value), coefficient in zip(self.terms, self.coefficients.tolist()):
            if value is None:
                found += F.lit(coefficient) * F.col(column)
            else:
                blocks.setdefault(column, []).extend([F.lit(value), F.lit(coefficient)])
        for column, pairs in blocks.items():
            found += F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(column).cast("string")), F.lit(0.0))
        return found


def fit_linear(rows: Products, family: str, blocks: Sequence[str], reg_param: float = 0.001, max_iter: int = 100,
               l1_ratio: float = 0.8, numeric: Sequence[str] = NUMERIC_INPUTS) -> LinearModel:
    """Fit 'ridge', 'glm' (both with an L2 penalty only) or 'elastic_net' on the rows behind ``rows``.

    The objective is the one stated in ``tarmac.operators.models``. The first two are solved directly; the
    elastic net takes up to ``max_iter`` rounds of coordinate descent.
    """
    if not rows.rows:
        raise ValueError("a model needs at least one row to learn from")
    if family not in ("ridge", "glm", "elastic_net"):
        raise ValueError(f"unknown model family {family!r}; use ridge, glm or elastic_net")
    lines = rows.encoding(numeric, blocks)
    n, means = rows.rows, rows.sums[0, lines] / rows.rows
    label_mean, label_spread = rows.sums[0, -1] / n, (rows.label_deviation / n) ** 0.5
    spread = np.sqrt(np.maximum(0, np.diag(rows.sums)[lines] / n - means ** 2))
    coefficients = np.zeros(len(lines))
    used = np.flatnonzero(spread > 1e-12 * (1 + np.abs(means)))
    if label_spread and len(used):
        at, scale = np.array(lines)[used], spread[used]
        products = (rows.sums[np.ix_(at, at)] / n - np.outer(means[used], means[used])) / np.outer(scale, scale)
        with_label = (rows.sums[at, -1] / n - means[used] * label_mean) / scale
        l1 = l1_ratio if family == "elastic_net" else 0.0
        penalised = products + np.eye(len(at)) * reg_param * (1 - l1) / label_spread
        if l1:
            found = _descend(penalised, with_label, reg_param * l1, max_iter)
        else:
            found = np.linalg.lstsq(penalised, with_label, rcond=None)[0]
        coefficients[used] = found / scale
    return LinearModel(family, reg_param, max_iter, l1_ratio, float(label_mean - means @ coefficients), lines,
                       [rows.slots[i - 1] for i in lines], coefficients)


def _descend(products: np.ndarray, with_label: np.ndarray, l1: float, max_iter: int) -> np.ndarray:
    """Minimise w·P·w / 2 − w·q + l1 Σ|w| one coordinate at a time."""
    found = np.zeros(len(with_label))
    for _ in range(max_iter):
        before = found.copy()
        for j in range(len(found)):
            pull = with_label[j] - products[j] @ found + products[j, j] * found[j]
            found[j] = np.sign(pull) * max(abs(pull) - l1, 0) / products[j, j]
        if np.abs(found - before).max() <= 1e-9 * np.abs(found).max():
            break
    return found
