"""Physical plans: no Python UDFs, size-checked broadcasts, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from tarmac.operators import sampling
from tarmac.plans import delay_job, queries
from tests.flight_rows import flight, flights_df

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "clean_bookings", "hotel_demand_heatmap", "demand_heatmap_all_slices", "booking_category_levels",
    "clean_flights_lenient", "clean_flights_strict", "flight_features_lenient",
    "flight_column_profile", "arrival_delay_by_category", "baseline_delay_metrics"])
def test_no_python_in_plans(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, str(data_dir / "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_origin_classes_are_broadcast(spark, data_dir):
    plan = _plan(queries.flight_features_lenient(spark, str(data_dir / "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("profile", ["lenient", "strict"])
def test_whole_delay_job_shuffles_the_rows_to_be_split_once(spark, monkeypatch, profile):
    plans = []

    def keep_plan(split, *_, **__):
        assert split.count() == len(split.collect()) == 60
        plans.append(_plan(split).split("== Initial Plan ==")[0])

    monkeypatch.setattr(sampling, "BLOCK", 2)  # so that some groups of equal rows are large and some are not
    monkeypatch.setattr(delay_job, "run_delay_job", keep_plan)
    rows = [flight(ArrDelay=str(i)) for i in range(10) for _ in range(1 if i % 2 else 11)]
    delay_job.delay_model_job(flights_df(spark, rows), profile, seed=1)
    assert plans[0].count("partial_count") == 1 and "ReusedExchange" in plans[0]


def test_booking_filters_reach_the_scan(spark, data_dir, capsys):
    df = queries.hotel_demand_heatmap(spark, str(data_dir / "sf0.01"))
    capsys.readouterr()
    df.explain("formatted")
    formatted = capsys.readouterr().out
    pushed = formatted.split("PushedFilters:")[1].split("\n")[0]
    assert "In(distribution_channel" in pushed and "EqualTo(arrival_date_year,2016)" in pushed
    read_schema = formatted.split("ReadSchema:")[1].split("\n")[0]
    assert "country" not in read_schema and "adr" not in read_schema
