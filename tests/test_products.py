"""Models from feature products against fits on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.encoding import BLOCK_ORDER, encode, fit_encoder
from tarmac.operators.models import GRID, cross_validate, fit_on_encoded, regressor_of, tune_family
from tarmac.operators.products import feature_products, fit_linear, total
from tarmac.plans import model_queries as M
from tarmac.plans.delay_job import split_products, split_rows

BLOCKS = BLOCK_ORDER["lenient"]
SCHEMA = "part string, DepDelay int, TaxiOut int, UniqueCarrier string, ArrDelay int"


@pytest.fixture(scope="module")
def split(spark, data_dir):
    return split_rows(M._features(spark, str(data_dir / "odd"), "lenient"), "lenient", 1).persist()


@pytest.fixture(scope="module")
def products(split):
    return split_products(split)


@pytest.mark.parametrize("family", ["ridge", "glm", "elastic_net"])
@pytest.mark.parametrize("reg_param", [0.001, 0.1])
def test_fits_equal_those_on_rows(split, products, family, reg_param):
    train = split.filter("split = 'train'").withColumn("label", F.col("ArrDelay").cast("double"))
    encoder = fit_encoder(train, BLOCKS)
    direct = regressor_of(fit_on_encoded(encoder.transform(train), encoder, family, reg_param=reg_param,
                                         max_iter=1000, tol=1e-12))
    model = fit_linear(products.train, family, BLOCKS, reg_param, max_iter=1000)
    np.testing.assert_allclose(model.coefficients, direct.coefficients.toArray(), rtol=1e-4, atol=1e-5)
    assert model.intercept == pytest.approx(direct.intercept, rel=1e-4)


def test_metrics_and_predictions_agree(split, products):
    model = fit_linear(products.train, "ridge", BLOCKS)
    rows = split.filter("split = 'test'").select("ArrDelay", model.prediction().alias("p")).toPandas()
    error = rows["ArrDelay"] - rows["p"]
    got = model.metrics(products.test)
    assert got["n"] == len(rows)
    assert got["rmse"] == pytest.approx((error ** 2).mean() ** 0.5)
    assert got["r2"] == pytest.approx(1 - (error ** 2).sum() / ((rows["ArrDelay"] - rows["ArrDelay"].mean()) ** 2).sum())


def test_last_and_unseen_values_are_zeros(spark):
    rows = [("fit", 1, 1, "A", 3), ("fit", 2, 5, "A", 5), ("fit", 4, 2, "B", 9), ("new", 1, 1, "Z", 0),
            ("new", 1, 1, None, 0)]
    parts = feature_products(spark.createDataFrame(rows, SCHEMA), "part", ["DepDelay", "TaxiOut"], ["UniqueCarrier"])
    model = fit_linear(parts["fit"], "ridge", ["UniqueCarrier"])
    assert [name for name, _ in model.named_coefficients()] == ["intercept", "DepDelay", "TaxiOut", "UniqueCarrier=A"]
    expected = model.intercept + model.coefficients[:2].sum()
    got = spark.createDataFrame(rows[2:], SCHEMA).select(model.prediction()).collect()
    assert got[1][0] == got[2][0] == pytest.approx(expected)
    assert model.metrics(parts["new"]) == {"n": 2, "rmse": pytest.approx(abs(expected)), "r2": None}


def test_constant_labels_and_no_rows(spark):
    rows = [("a", i, 1, "A", 5) for i in range(4)]
    parts = feature_products(spark.createDataFrame(rows, SCHEMA), "part", ["DepDelay", "TaxiOut"], ["UniqueCarrier"])
    model = fit_linear(parts["a"], "glm", ["UniqueCarrier"])
    assert model.intercept == 5 and not model.coefficients.any()
    with pytest.raises(ValueError, match="at least one row"):
        fit_linear(parts["a"] - parts["a"], "glm", [])


def test_cross_validation_equals_fits_on_each_fold(split, products):
    rows = cross_validate(products.folds, "glm", BLOCKS)
    assert len(rows) == len(GRID) and sum(r[-1] for r in rows) == 1
    assert {r[3] for r in rows} == {split.filter("split = 'train'").count()}
    scores = []
    for fold in range(5):
        fitting = split.filter((F.col("fold") != fold)).withColumn("label", F.col("ArrDelay").cast("double"))
        known = {c: [r[0] for r in fitting.select(c).distinct().collect()] for c in BLOCKS}
        encoder = fit_encoder(fitting, BLOCKS)
        model = fit_on_encoded(encoder.transform(fitting), encoder, "glm", reg_param=0.1)
        held_out = split.filter(F.col("fold") == fold)
        for column, values in known.items():  # a value unseen in fitting counts as the last one
            last = encoder.stages[0].labelsArray[encoder.stages[0].getInputCols().index(column)][-1]
            held_out = held_out.withColumn(column, F.when(F.col(column).isin(values), F.col(column)).otherwise(last))
        found = model.transform(held_out).select("ArrDelay", "prediction").toPandas()
        scores.append(((found["ArrDelay"] - found["prediction"]) ** 2).mean() ** 0.5)
    at = GRID.index((25, 0.1))
    assert rows[at][4] == pytest.approx(np.mean(scores), rel=1e-6)
    assert rows[at][5] == pytest.approx(np.std(scores, ddof=1), rel=1e-4)


def test_reports_of_both_families(spark, split, products, data_dir):
    found = {}
    for r in M.tuned_model_reports(spark, str(data_dir / "odd")).collect():
        found.setdefault(r["family"], {})[r["item"]] = r["value"]
    terms = [{i for i in items if i.startswith("coef:")} for items in found.values()]
    assert set(found) == {"elastic_net", "glm"} and terms[0] == terms[1]
    train = split.filter("split = 'train'")
    width = len(encode(train, fit_encoder(train, BLOCKS)).first()["features"])
    assert len(terms[0]) == width
    glm = found["glm"]
    assert glm["rmse"] ** 2 == pytest.approx(glm["mse"])
    assert glm["residual_deviance"] == pytest.approx(glm["mse"] * train.count())
    model = tune_family(products.folds, "glm", BLOCKS, "rmse").model
    errors = train.select(F.avg(F.abs(F.col("ArrDelay") - model.prediction()))).first()[0]
    assert glm["mae"] == pytest.approx(errors) and "elastic_net_param" not in glm
    assert total(products.folds).rows == train.count()
