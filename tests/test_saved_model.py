"""Saving, reloading and scoring with the delay scorer, including unseen values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import flights as FL
from tarmac.plans import saved_model
from tarmac.plans.saved_model import load_scorer, score_flights, train_and_save
from tests.flight_rows import flight, flights_df


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    rows = []
    for i in range(60):
        rows.append(flight(Origin=["AAA", "BBB", "CCC"][i % 3], UniqueCarrier=["QX", "ZZ"][i % 2],
                           DepDelay=str(i % 17), TaxiOut=str(5 + i % 7),
                           ArrDelay=str(i % 17 + 5 + i % 7 - 15 + i % 3),
                           CRSDepTime=str(100 * (i % 24)), Distance=str(200 + 37 * i)))
    raw = flights_df(spark, rows)
    path = str(tmp_path_factory.mktemp("scorer") / "model")
    train_and_save(FL.clean_flights_lenient(raw), path, thresholds=(10, 20, 30))
    return raw, load_scorer(spark, path)


def test_reloaded_model_scores_every_clean_row(trained):
    raw, scorer = trained
    scored = score_flights(raw, scorer)
    assert scored.predictions.count() == FL.clean_flights_lenient(raw).count()
    assert "prediction" in scored.predictions.columns
    assert scored.skipped.first()[0] == 0


def test_unseen_values(spark, trained):
    _, scorer = trained
    # made-up rows: one origin and one carrier absent from training
    new = flights_df(spark, [flight(Origin="NEW"), flight(UniqueCarrier="NEW"), flight(Origin="AAA")])
    with pytest.raises(Exception, match="not seen in training"):
        score_flights(new.limit(1), scorer).predictions.collect()
    skipped = score_flights(new, scorer, on_unseen="skip")
    assert skipped.predictions.count() == 1
    assert skipped.skipped.first()[0] == 2
    assert skipped.predictions.filter(F.col("prediction").isNull()).count() == 0


def test_training_holds_no_vectors(spark, tmp_path, monkeypatch):
    held, fit = [], saved_model.fit_on_encoded

    def watched(encoded, *args, **params):
        held.append(encoded.storageLevel.useMemory)
        return fit(encoded, *args, **params)

    monkeypatch.setattr(saved_model, "fit_on_encoded", watched)
    rows = [flight(DepDelay=str(i % 5), TaxiOut=str(i % 3), ArrDelay=str(i % 7)) for i in range(20)]
    train_and_save(FL.clean_flights_lenient(flights_df(spark, rows)), str(tmp_path / "model"))
    assert held == [False]
