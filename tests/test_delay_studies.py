"""Tree models, walk-forward tests, added features, buckets and relevance, by their laws and by brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tarmac.operators.aircraft import PERIOD, delay_by_aircraft_type, with_previous_delay
from tarmac.operators.occupancy import nightly_occupancy, pickup_curve
from tarmac.operators.quantile_buckets import learn_edges
from tarmac.operators.relevance import chance_sum, feature_relevance
from tarmac.operators.trees import tree_errors
from tarmac.plans import delay_studies as D
from tarmac.plans import model_queries as M

FEATURES = ("Month string, DayOfWeek string, UniqueCarrier string, DepDelay int, TaxiOut int, ArrDelay int, "
            "dep_part int, arr_part int, distance_band int, origin_class int")


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_trees_split_by_category_and_score_unseen_values(spark):
    delay = {"A": 30, "B": -10, "C": 30, "D": -10}  # no order of the values explains these
    row = lambda carrier, value: ("1", "1", carrier, 0, 0, value, 0, 0, 0, 0)
    train = spark.createDataFrame([row(c, d) for c, d in delay.items() for _ in range(50)], FEATURES)
    test = spark.createDataFrame([row(c, d) for c, d in delay.items()] + [row("unseen", 10)], FEATURES)
    found = {family: (n, rmse) for family, n, rmse, _ in tree_errors(train, test)}
    assert found["decision_tree"][0] == found["random_forest"][0] == 5
    assert found["decision_tree"][1] <= 20 / 5 ** 0.5 + 1e-9  # all error comes from the unseen value


def test_tree_models_use_the_rows_of_the_holdout_report(spark, odd):
    rows = D.tree_delay_models(spark, odd, trees=3).collect()
    assert {r["family"] for r in rows} == {"decision_tree", "random_forest"}
    assert {r["test_rows"] for r in rows} == {M.holdout_report(spark, odd).first()["test_rows"]}
    assert all(0 < r["r2"] <= 1 for r in rows)


def test_walk_forward_learns_from_all_earlier_months(spark, odd):
    rows = D.walk_forward_delay_error(spark, odd).orderBy("month").collect()
    assert rows[0]["month"] >= dt.date(2007, 1, 1)
    for before, row in zip(rows, rows[1:]):
        assert row["train_rows"] == before["train_rows"] + before["test_rows"]
    assert all(r["r2"] <= 1 and r["rmse"] > 0 for r in rows)


def test_feature_sets_share_their_test_rows(spark, odd):
    rows = {r["feature_set"]: r for r in D.delay_feature_gain(spark, odd).collect()}
    assert set(rows) == {"base", "previous_flight", "aircraft_type", "both"}
    assert len({r["test_rows"] for r in rows.values()}) == 1 and rows["base"]["rmse_gain"] == 0
    for row in rows.values():
        assert row["rmse_gain"] == pytest.approx(rows["base"]["rmse"] - row["rmse"])


def test_previous_delay_equals_a_plain_loop(spark):
    rng = random.Random(2)
    rows = [("2007", "1", str(rng.randint(1, 31)), rng.randint(0, 3) * 100, rng.choice(["N1", "N2", "0", "NA", None]),
             rng.randint(-9, 9)) for _ in range(200)] + [("2007", "2", "30", 5, "N1", 5), ("NA", "2", "3", 5, "N1", 5)]
    table = spark.createDataFrame(rows, "Year string, Month string, DayofMonth string, CRSDepTime int, TailNum string, "
                                        "ArrDelay int")
    expected = []
    for year, month, day, at, tail, delay in rows:
        real = month == "1"
        earlier = [(int(r[2]), r[3], r[5]) for r in rows if r[4] == tail and r[1] == "1" and (int(r[2]), r[3]) < (int(day), at)]
        known = real and tail in ("N1", "N2") and earlier
        expected.append((int(day), at, str(tail), delay, *((max(earlier)[2], int(day) - max(earlier)[0]) if known
                                                          else (None, None))))
    got = [(int(r["DayofMonth"]), r["CRSDepTime"], str(r["TailNum"]), r["ArrDelay"], r["prev_arr_delay"],
            r["days_between"]) for r in with_previous_delay(table).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_previous_flight_may_be_periods_ago(spark):
    """Also beside undated and repeated flights, and those without a delay, whatever their times."""
    day = lambda n: (dt.date(2006, 12, 1) + dt.timedelta(n)).timetuple()[:3]
    rows = [(*map(str, day(n)), at, "N1", delay) for n, at, delay in [
        (0, 900, 5), (0, 900, 7), (0, 900, 7), (0, 800, 9), (100, 600, 1), (400, -5, None), (401, 600, 2)]]
    period = (dt.date(2007, 3, 11) - dt.date(1970, 1, 1)).days << 32 >> PERIOD  # as a time, of a flight without a date
    rows += [("2007", "2", "30", period, "N1", 50), (*map(str, day(100)), 700, "0", 60), (*map(str, day(101)), 700, "0", 61)]
    flights = spark.createDataFrame(rows, "Year string, Month string, DayofMonth string, CRSDepTime int, TailNum string, "
                                          "ArrDelay int")
    found = with_previous_delay(flights).select("ArrDelay", "prev_arr_delay", "days_between").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (9, None, None), (5, 9, 0), (7, 9, 0), (7, 9, 0), (1, 7, 100), (None, 1, 300), (2, None, 1), (50, None, None),
        (60, None, None), (61, None, None)], key=str)


def rows_shuffled(found):
    """How many rows the exchanges behind ``found`` write when it runs."""
    found.collect()
    waiting, written = [found._jdf.queryExecution().executedPlan()], 0
    while waiting:
        plan = waiting.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            waiting.append(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            waiting.append(plan.plan())
        elif plan.nodeName() == "Exchange":
            written += plan.metrics().apply("shuffleRecordsWritten").value()
        waiting += [plan.children().apply(i) for i in range(plan.children().size())]
    return written


def test_flights_are_moved_once_for_the_previous_delay(spark):
    flights = spark.range(4000).selectExpr(
        "'2007' AS Year", "string(1 + id % 4) AS Month", "string(1 + id % 28) AS DayofMonth", "int(id) AS CRSDepTime",
        "concat('N', id % 3) AS TailNum", "int(id % 50) AS ArrDelay")  # no two at the same time
    assert 4000 <= rows_shuffled(with_previous_delay(flights)) < 6000


def test_aircraft_columns_come_with_the_previous_delay(spark):
    rows = [("2007", "3", 0, "N1", 7), ("2007", "4", 0, "N1", 8), ("NA", "4", 0, "N1", 9), ("2007", "3", 0, "0", 1),
            ("2007", "4", 0, "0", 2), ("2007", "4", 0, "N2", 3), ("2007", "4", 0, None, 4)]
    flights = spark.createDataFrame(rows, "Year string, DayofMonth string, CRSDepTime int, TailNum string, ArrDelay int"
                                    ).selectExpr("*", "'1' AS Month")
    types = spark.createDataFrame([("N1", "jet"), ("0", "none"), ("N3", "kite")], "TailNum string, kind string")
    found = with_previous_delay(flights, types)
    assert {r["ArrDelay"]: (r["kind"], r["prev_arr_delay"]) for r in found.collect()} == {
        7: ("jet", None), 8: ("jet", 7), 9: ("jet", None), 1: ("none", None), 2: ("none", None), 3: (None, None),
        4: (None, None)}


def test_flights_are_joined_once_to_all_about_their_aircraft(spark, odd, monkeypatch):
    found, split = [], D.split_nested
    monkeypatch.setattr(D, "split_nested", lambda rows: found.append(rows) or split(rows))
    D.delay_feature_gain(spark, odd)
    plan, joins = found[0]._jdf.queryExecution().optimizedPlan(), 0
    while plan.children().nonEmpty():  # down to the flights, which stand first in each join
        joins += plan.nodeName() == "Join"
        plan = plan.children().apply(0)
    assert joins == 2  # the other one is with the classes of the origins


def test_aircraft_types_by_latest_record(spark):
    day = dt.date(2008, 1, 1)
    records = [(1, "N1", day, "old"), (3, "N1", day, "new"), (2, "N1", day, "older"), (9, "N1", day, None),
               (4, "N2", day, None), (5, "n3", day, "case")]
    flights = [("N1", 10), ("N1", 20), ("N2", 1), ("N3", 2), (None, 3)]
    got = delay_by_aircraft_type(spark.createDataFrame(flights, "TailNum string, ArrDelay int"), spark.createDataFrame(
        records, "record_id long, tail_num string, recorded_on date, aircraft_type string"))
    assert set(map(tuple, got.collect())) == {("new", 2, 15.0), (None, 3, 2.0)}


STAYS = ("hotel string, Year int, Month string, Day int, is_canceled int, guests int, nights int, lead_time int, "
         "status_date string")


def test_occupancy_sums_to_all_nights(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), 2016, rng.choice(["February", "march", " May"]), rng.randint(1, 30), rng.randint(0, 1),
             rng.randint(1, 4), rng.randint(1, 40), 0, None) for _ in range(200)]
    used = [r for r in rows if not r[4] and r[2] != " May" and (r[2] == "march" or r[3] < 30)]
    got = nightly_occupancy(spark.createDataFrame(rows, STAYS)).collect()
    assert len({(r["hotel"], r["date"]) for r in got}) == len(got) and all(r["stays"] > 0 for r in got)
    for hotel in "ab":
        assert sum(r["stays"] for r in got if r["hotel"] == hotel) == sum(r[6] for r in used if r[0] == hotel)
        assert sum(r["guests"] for r in got if r["hotel"] == hotel) == sum(r[5] * r[6] for r in used if r[0] == hotel)


def test_pickup_curve_of_late_and_undated_cancellations(spark):
    booking = lambda cancelled, lead, status: ("a", 2016, "March", 10, cancelled, 2, 1, lead, status)
    rows = [booking(0, 30, "2016-03-11"), booking(1, 20, "29/02/2016"), booking(1, 5, "2016-01-01"),
            booking(1, 5, "2016-02-30"), booking(1, 0, "2016-03-12")]
    got = pickup_curve(spark.createDataFrame(rows, STAYS)).orderBy("days_before", ascending=False).collect()
    assert [tuple(r)[2:] for r in got] == [(30, 1, 0, 1, 2), (20, 1, 0, 2, 4), (10, 0, 1, 1, 2), (5, 1, 1, 1, 2),
                                           (0, 1, 0, 2, 4), (-2, 0, 1, 1, 2)]


@pytest.mark.parametrize("values, parts, edges", [
    ([1, 2, 3, 4], 4, [2, 3]), ([5] * 9, 3, []), ([1, 1, 1, 1, 2, 9], 3, []), ([9, 1, 2, 1, 2, 9], 3, [2]), ([1, 2, None], 1, []),
    ([3, 1, 2, 2, 2, 2, 2, 8], 4, [2])])
def test_edges_of_repeated_and_constant_values(spark, values, parts, edges):
    table = spark.createDataFrame([(v,) for v in values], "x int")
    assert [r["edges"] for r in learn_edges(table, {"x": parts}).collect()] == [edges]


def test_relevance_of_equal_and_independent_columns(spark):
    rows = [(15 * (i % 4) + 7, str(i % 4), str(i // 4 % 5), None) for i in range(2000)]
    got = {(r["feature_a"], r["feature_b"]): r for r in feature_relevance(spark.createDataFrame(
        rows, "ArrDelay int, same string, other string, none string"), ["same", "other", "none"]).collect()}
    assert len(got) == 6 and got["same", "same"]["information"] == pytest.approx(2)
    assert got["other", "other"]["information"] == pytest.approx(0, abs=1e-9)
    assert got["same", "other"]["information"] == pytest.approx(2) and got["same", "other"]["value_pairs"] == 20
    assert got["none", "none"]["chance"] == pytest.approx(0, abs=1e-9)
    assert feature_relevance(spark.createDataFrame([], "ArrDelay int, x string"), ["x"]).count() == 0


@pytest.mark.parametrize("size", [1, 7, 300, 950])
def test_chance_equals_the_mean_over_random_deals(size):
    bands = np.array([600, 300, 80, 19, 1])
    rng = np.random.default_rng(1)
    counts = rng.multivariate_hypergeometric(bands, size, 40_000)
    sums = (counts * np.log2(np.maximum(1, counts))).sum(axis=1)
    assert chance_sum(size, bands, 1000) == pytest.approx(sums.mean(), abs=5 * sums.std() / 200 + 1e-6)
