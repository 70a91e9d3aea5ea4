"""The model queries over real tables: laws of tuning, selection and holdout, and exact fits."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.plans import model_queries as M
from tests.flight_rows import flight, flights_df


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_slot_map_matches_vectors_and_ridge_matches_numpy(spark, odd):
    slots = M.feature_slot_map(spark, odd).orderBy("slot").collect()
    encoded = M.encode_flight_features(spark, odd).toPandas()
    x = np.array(encoded["features"].tolist())
    y = encoded["label"].to_numpy(dtype=float)
    assert x.shape[1] == len(slots)
    assert [s["term"] for s in slots[:2]] == ["DepDelay", "TaxiOut"]
    lam = 0.001
    xc, yc = x - x.mean(0), y - y.mean()
    sx, sy = x.std(0), y.std()
    keep = sx > 0
    beta = np.zeros(x.shape[1])
    a = xc[:, keep].T @ xc[:, keep] / len(y) + (lam / sy) * np.diag(sx[keep] ** 2)
    beta[keep] = np.linalg.solve(a, xc[:, keep].T @ yc / len(y))
    got = {r["term"]: r["coefficient"] for r in M.fit_ridge_delay(spark, odd).collect()}
    np.testing.assert_allclose([got[s["term"]] for s in slots], beta, rtol=1e-4, atol=1e-6)
    assert got["intercept"] == pytest.approx(y.mean() - x.mean(0) @ beta, rel=1e-4, abs=1e-6)
    glm = {r["term"]: r["coefficient"] for r in M.fit_gaussian_glm_delay(spark, odd).collect()}
    assert glm == pytest.approx(got, rel=1e-6, abs=1e-9)


def test_report_matches_fit(spark, odd):
    fit = {r["term"]: r["coefficient"] for r in M.fit_elastic_net_delay(spark, odd).collect()}
    report = {r["item"]: r["value"] for r in M.linear_model_report(spark, odd).collect()}
    for term, value in fit.items():
        key = "intercept" if term == "intercept" else f"coef:{term}"
        assert report[key] == pytest.approx(value, rel=1e-4, abs=1e-6)
    assert report["reg_param"] == 0.001 and report["elastic_net_param"] == 0.8
    assert report["rmse"] == pytest.approx(report["mse"] ** 0.5)


@pytest.mark.parametrize("profile", ["lenient", "strict"])
def test_tuning_selection_and_holdout_laws(spark, odd, profile):
    grid = M.tuning_grid_scores(spark, odd, profile).collect()
    assert len(grid) == 12
    families = {r["family"] for r in grid}
    assert families == ({"elastic_net", "glm"} if profile == "lenient" else {"ridge", "glm"})
    for family in families:
        rows = [r for r in grid if r["family"] == family]
        assert sum(r["chosen"] for r in rows) == 1
        if family in ("ridge", "glm"):
            by_reg = {}
            for r in rows:
                by_reg.setdefault(r["reg_param"], set()).add(r["score"])
            assert all(len(s) == 1 for s in by_reg.values())
    chosen = [r for r in grid if r["chosen"]]
    for c in chosen:
        others = [r["score"] for r in grid if r["family"] == c["family"]]
        assert c["metric"] == ("r2" if c["family"] == "ridge" else "rmse")
        assert c["score"] == (max(others) if c["metric"] == "r2" else min(others))
    selected = M.select_best_model(spark, odd, profile).collect()
    assert sum(r["winner"] for r in selected) == 1
    assert all(r["rmse"] >= 0 and r["r2"] <= 1 for r in selected)
    holdout = M.holdout_report(spark, odd, profile).first()
    features = M._features(spark, odd, profile).count()
    assert holdout["profile"] == profile and holdout["rmse"] >= 0 and holdout["r2"] <= 1
    assert abs(holdout["test_rows"] / features - 0.15) <= 0.01


def test_encoded_vectors_follow_index_table(spark, odd):
    from tarmac.operators.encoding import BLOCK_ORDER

    features = M._features(spark, odd, "lenient").toPandas()
    index = {}
    for r in M.index_flight_categories(spark, odd).collect():
        index.setdefault(r["column"], {})[r["value"]] = r["index"]
    blocks = [c for c in BLOCK_ORDER["lenient"] if len(index[c]) > 1]
    width = 2 + sum(len(index[c]) - 1 for c in blocks)
    expected = []
    for _, row in features.iterrows():
        vector = [float(row["DepDelay"]), float(row["TaxiOut"])] + [0.0] * (width - 2)
        offset = 2
        for c in blocks:
            i = index[c][str(row[c])]
            if i < len(index[c]) - 1:
                vector[offset + i] = 1.0
            offset += len(index[c]) - 1
        expected.append((int(row["ArrDelay"]), tuple(vector)))
    got = [(r["label"], tuple(r["features"])) for r in M.encode_flight_features(spark, odd).collect()]
    assert sorted(got) == sorted(expected)


def test_saved_scorer_predicts_linear_combination(spark, odd):
    from pyspark.ml.functions import vector_to_array

    from tarmac.operators import flights as FL
    from tarmac.plans.saved_model import load_scorer, train_and_save
    from tarmac.session import fresh_dir
    from tarmac.sources import tables

    raw = tables.flights(spark, odd)
    path = train_and_save(FL.clean_flights_lenient(raw), fresh_dir(spark, "scorer_test"))
    scorer = load_scorer(spark, path)
    regressor = scorer.model.stages[-1]
    beta = np.array(regressor.coefficients.toArray())
    features = M._features(spark, odd, "lenient")
    rows = (scorer.model.transform(features)
            .select(vector_to_array("features").alias("x"), "prediction").collect())
    x = np.array([r["x"] for r in rows])
    np.testing.assert_allclose([r["prediction"] for r in rows], regressor.intercept + x @ beta,
                               rtol=1e-9, atol=1e-9)
    scored = M.score_flights_with_saved_model(spark, odd)
    assert scored.count() == features.count()


@pytest.mark.parametrize("query", ["fit_elastic_net_delay", "fit_gaussian_glm_delay", "fit_ridge_delay",
                                   "glm_model_report", "linear_model_report"])
def test_fits_hold_no_vectors(spark, tmp_path, monkeypatch, query):
    rows = [flight(DepDelay=str(i % 5), TaxiOut=str(i % 3), ArrDelay=str(i % 7)) for i in range(20)]
    flights_df(spark, rows).write.parquet(str(tmp_path / "flights.parquet"))
    held, fit = [], M.fit_on_encoded

    def watched(encoded, *args, **params):
        held.append(encoded.storageLevel.useMemory)
        return fit(encoded, *args, **params)

    monkeypatch.setattr(M, "fit_on_encoded", watched)
    getattr(M, query)(spark, str(tmp_path)).collect()
    assert held == [False]
