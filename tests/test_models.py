"""Encoders, linear fits, splits, sampling and model selection, checked against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T
from pyspark.sql import functions as F

from tarmac.operators import flights as FL
from tarmac.operators.encoding import (category_index, encode, fit_encoder, slot_terms)
from tarmac.operators.models import best_index, make_regressor, pick_winner
from tarmac.operators.bookings import pearson
from tarmac.operators.profiling import regression_metrics
from tarmac.operators.sampling import sample_rows, split_nested, split_three_way
from tarmac.sources import tables


def test_index_order_and_dropped_last_value(spark):
    df = spark.createDataFrame([(v, 0, 0, 0) for v in ["2", "10", "1", "b", "b"]],
                               "UniqueCarrier string, DepDelay int, TaxiOut int, ArrDelay int")
    index = {r["value"]: r["index"] for r in category_index(df, ["UniqueCarrier"]).collect()}
    assert index == {"b": 0, "1": 1, "10": 2, "2": 3}
    encoder = fit_encoder(df, ["UniqueCarrier"])
    assert [t for t, _ in slot_terms(encoder)] == ["DepDelay", "TaxiOut", "UniqueCarrier=b",
                                                   "UniqueCarrier=1", "UniqueCarrier=10"]
    rows = {r["UniqueCarrier"]: r["features"] for r in
            encoder.transform(df).select("UniqueCarrier", F.col("features")).collect()}
    assert list(rows["2"].toArray()) == [0.0, 0.0, 0.0, 0.0, 0.0]
    assert list(rows["10"].toArray()) == [0.0, 0.0, 0.0, 0.0, 1.0]


def test_one_valued_column_adds_no_slot(spark):
    df = spark.createDataFrame([("A", "x", 1, 2, 3), ("B", "x", 4, 5, 6)],
                               "UniqueCarrier string, Month string, DepDelay int, TaxiOut int, "
                               "ArrDelay int")
    encoder = fit_encoder(df, ["Month", "UniqueCarrier"])
    assert [t for t, _ in slot_terms(encoder)] == ["DepDelay", "TaxiOut", "UniqueCarrier=A"]
    assert [len(r["features"]) for r in encode(df, encoder).collect()] == [3, 3]


VECTOR_SCHEMA = T.StructType([T.StructField("features", VectorUDT()),
                              T.StructField("label", T.DoubleType())])


def _synthetic(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(10, 5, n), rng.normal(0, 2, n), rng.integers(0, 2, n)])
    y = 2.0 * x[:, 0] - 1.5 * x[:, 1] + 3.0 * x[:, 2] + rng.normal(0, 1, n) - 7
    df = spark.createDataFrame([(Vectors.dense(r.tolist()), float(v)) for r, v in zip(x, y)],
                               VECTOR_SCHEMA)
    return df, x, y


def _ridge_closed_form(x, y, lam):
    xc, yc = x - x.mean(0), y - y.mean()
    sx, sy = x.std(0), y.std()
    n = len(y)
    beta = np.linalg.solve(xc.T @ xc / n + (lam / sy) * np.diag(sx ** 2), xc.T @ yc / n)
    return beta, y.mean() - x.mean(0) @ beta


def _elastic_net_descent(x, y, lam, alpha, sweeps=20000):
    """Coordinate descent on the standardised problem; a slow, direct minimiser."""
    xc, yc = x - x.mean(0), y - y.mean()
    sx, sy = x.std(0), y.std()
    z = xc / sx
    n, p = z.shape
    w = np.zeros(p)
    for _ in range(sweeps):
        previous = w.copy()
        for j in range(p):
            r = yc - z @ w + z[:, j] * w[j]
            rho = z[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0) / (1 + lam * (1 - alpha) / sy)
        if np.max(np.abs(w - previous)) < 1e-14:
            break
    beta = w / sx
    return beta, y.mean() - x.mean(0) @ beta


@pytest.mark.parametrize("family", ["ridge", "glm"])
def test_l2_fits_match_closed_form(spark, family):
    df, x, y = _synthetic(spark)
    for lam in [0.001, 0.1, 1.0]:
        model = make_regressor(family, reg_param=lam).fit(df)
        beta, b = _ridge_closed_form(x, y, lam)
        np.testing.assert_allclose(model.coefficients.toArray(), beta, rtol=1e-6, atol=1e-8)
        assert model.intercept == pytest.approx(b, rel=1e-6, abs=1e-8)


def test_elastic_net_matches_descent(spark):
    df, x, y = _synthetic(spark)
    for lam in [0.001, 0.5]:
        model = make_regressor("elastic_net", reg_param=lam, l1_ratio=0.8, max_iter=1000,
                               tol=1e-12).fit(df)
        beta, b = _elastic_net_descent(x, y, lam, 0.8)
        np.testing.assert_allclose(model.coefficients.toArray(), beta, rtol=1e-4, atol=1e-6)
        assert model.intercept == pytest.approx(b, rel=1e-4, abs=1e-6)


def test_constant_label_gives_zero_coefficients(spark):
    df = spark.createDataFrame([(Vectors.dense([float(i), 1.0]), 5.0) for i in range(10)],
                               VECTOR_SCHEMA)
    model = make_regressor("ridge").fit(df)
    assert list(model.coefficients.toArray()) == [0.0, 0.0] and model.intercept == 5.0


def test_tie_rules():
    tied = {"elastic_net": {"rmse": 1.0, "r2": 0.5}, "glm": {"rmse": 1.0, "r2": 0.5}}
    assert pick_winner(tied, "rmse", "elastic_net") == "elastic_net"
    noisy = {"ridge": {"rmse": 1.0, "r2": 0.5 + 1e-13}, "glm": {"rmse": 1.0, "r2": 0.5}}
    assert pick_winner(noisy, "r2", "glm", 9) == "glm"
    assert pick_winner({"ridge": {"r2": 0.6}, "glm": {"r2": 0.5}}, "r2", "glm", 9) == "ridge"
    assert best_index([3.0, 1.0, 1.0], larger_is_better=False) == 1
    assert best_index([0.2, 0.9, 0.9], larger_is_better=True) == 1


@pytest.fixture(scope="module")
def odd_features(spark, data_dir):
    return FL.flight_features_lenient(
        FL.clean_flights_lenient(tables.flights(spark, str(data_dir / "odd")))).persist()


@pytest.mark.parametrize("splitter", [lambda df: split_nested(df, 132),
                                      lambda df: split_three_way(df, 7)])
def test_splits_are_complete_and_near_target(odd_features, splitter):
    labelled = splitter(odd_features)
    n = odd_features.count()
    assert n >= 10000
    shares = {r["split"]: r["count"] / n for r in labelled.groupBy("split").count().collect()}
    assert set(shares) == {"train", "compare", "test"}
    assert sum(shares.values()) == pytest.approx(1.0)
    for name, target in [("train", 0.70), ("compare", 0.15), ("test", 0.15)]:
        assert abs(shares[name] - target) <= 0.01
    again = splitter(odd_features)
    key = [F.col(c) for c in odd_features.columns] + [F.col("split")]
    first = labelled.groupBy(*key).count().collect()
    second = again.groupBy(*key).count().collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_sample_with_replacement(odd_features):
    n = odd_features.count()
    assert sample_rows(odd_features, 1.0, 1).count() == n
    assert sample_rows(odd_features, 0.0, 1).count() == n
    half = sample_rows(odd_features, 0.5, 11)
    assert abs(half.count() - 0.5 * n) <= 0.03 * 0.5 * n
    assert half.subtract(odd_features).count() == 0
    assert sorted(map(tuple, half.collect())) == sorted(
        map(tuple, sample_rows(odd_features, 0.5, 11).collect()))


def test_index_table_equals_model_labels(odd_features):
    from pyspark.ml.feature import StringIndexer

    columns = ["Month", "DayOfWeek", "UniqueCarrier", "dep_part", "arr_part", "distance_band",
               "origin_class"]
    table = category_index(odd_features, columns).collect()
    indexer = StringIndexer(inputCols=columns, outputCols=[c + "_i" for c in columns],
                            stringOrderType="frequencyDesc").fit(odd_features)
    for column, labels in zip(columns, indexer.labelsArray):
        ours = sorted((r["index"], r["value"]) for r in table if r["column"] == column)
        assert [v for _, v in ours] == list(labels)


def test_draws_do_not_depend_on_partitions(odd_features):
    def rows(df):
        return sorted(map(str, df.collect()))

    spread = odd_features.repartition(7)
    assert rows(split_nested(odd_features, 132)) == rows(split_nested(spread, 132))
    assert rows(sample_rows(odd_features, 0.3, 5)) == rows(sample_rows(spread, 0.3, 5))


def test_equal_rows_draw_independently(spark):
    same = spark.range(20_000).selectExpr("1 AS x")
    shares = {r["split"]: r["count"] / 20_000 for r in split_nested(same, 1).groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.70) < 0.01 and abs(shares["test"] - 0.15) < 0.01
    assert abs(sample_rows(same, 0.5, 1).count() / 10_000 - 1) < 0.03


def test_constant_columns_have_no_correlation_or_r2(spark):
    same = spark.range(500).repartition(7).selectExpr("0.1 AS label", "id + 0.5 AS prediction")
    assert regression_metrics(same).first()["r2"] is None
    assert same.agg(pearson("label", "prediction")).first()[0] is None
