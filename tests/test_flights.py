"""Flight cleaning under both profiles, audits and the laws tying them together."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import flights as FL
from tarmac.operators.joins import join_dimension
from tarmac.sources import tables
from tests.flight_rows import flight, flights_df

# (changes to the valid row, kept by lenient, kept by strict)
CASES = [
    ({}, True, True),
    ({"Cancelled": "1"}, False, False),
    ({"Cancelled": "NA"}, False, False),
    ({"Cancelled": None}, False, False),
    ({"Cancelled": "false"}, True, False),
    ({"Cancelled": "00"}, False, True),
    ({"Cancelled": "0.0"}, False, True),
    ({"ArrDelay": "NA"}, False, False),
    ({"ArrDelay": None}, False, False),
    ({"ArrDelay": "3000000000"}, False, False),
    ({"DepDelay": "12.7"}, True, False),
    ({"DepDelay": " 12 "}, True, False),
    ({"Month": "NA"}, True, False),
    ({"Origin": None}, False, True),
    ({"UniqueCarrier": None}, False, True),
    ({"CRSDepTime": "-1"}, True, False),
    ({"CRSDepTime": "2400"}, True, False),
    ({"Distance": "-1"}, True, False),
    ({"TaxiOut": "NA"}, False, False),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    return flights_df(spark, [flight(**changes) for changes, _, _ in CASES])


def test_lenient_and_strict_keep_rules(cases_df):
    judged = cases_df.select((FL.lenient_outcome() == "kept").alias("l"),
                             (FL.strict_outcome() == "kept").alias("s")).collect()
    for (changes, lenient, strict), row in zip(CASES, judged):
        assert (row["l"], row["s"]) == (lenient, strict), changes


def test_clean_counts_match_outcomes(cases_df):
    assert FL.clean_flights_lenient(cases_df).count() == sum(c[1] for c in CASES)
    assert FL.clean_flights_strict(cases_df).count() == sum(c[2] for c in CASES)


def test_lenient_values(spark):
    df = flights_df(spark, [flight(DepDelay="12.7", Month="NA")])
    row = FL.clean_flights_lenient(df).first()
    assert row["DepDelay"] == 12 and row["Month"] == "NA"


def test_missing_column_is_named(spark):
    df = flights_df(spark, [flight()]).drop("TaxiOut")
    with pytest.raises(ValueError, match="TaxiOut"):
        FL.clean_flights_lenient(df)


def test_quarantine_reasons(spark):
    df = flights_df(spark, [flight(Cancelled="1"), flight(Distance="NA", ArrDelay="NA"),
                            flight()])
    rows = {(r["reason"], r["first_null"]) for r in FL.quarantine_flights(df).collect()}
    assert rows == {("cancelled", None), ("incomplete", "Distance")}


def test_laws_on_odd_rows(spark, data_dir):
    raw = tables.flights(spark, str(data_dir / "odd"))
    total = raw.count()
    clean = FL.clean_flights_lenient(raw).count()
    strict = FL.clean_flights_strict(raw).count()
    assert FL.quarantine_flights(raw).count() + clean == total
    reasons = {(r["profile"], r["outcome"]): r["rows"] for r in FL.reject_reasons(raw).collect()}
    assert sum(v for (p, _), v in reasons.items() if p == "lenient") == total
    assert sum(v for (p, _), v in reasons.items() if p == "strict") == total
    assert reasons[("lenient", "kept")] == clean and reasons[("strict", "kept")] == strict
    pairs = {(r[0], r[1]): r[2] for r in FL.profile_agreement(raw).collect()}
    assert sum(pairs.values()) == total
    assert sum(v for (kl, _), v in pairs.items() if kl) == clean


def test_origin_join_matches_window_count(spark, data_dir):
    clean = FL.clean_flights_lenient(tables.flights(spark, str(data_dir / "odd")))
    joined = FL.attach_origin_class(clean, FL.origin_size_classes(clean, (10, 100, 1000)))
    expected = (clean.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("Origin")))
                .select(F.when(F.col("n") < 10, 0).when(F.col("n") < 100, 1)
                        .when(F.col("n") < 1000, 2).otherwise(3).alias("c")))
    got = joined.groupBy("origin_class").count().collect()
    want = expected.groupBy("c").count().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_dimension_join_by_size(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, v string")
    dim = spark.createDataFrame([(1, 10), (2, 20)], "k int, w int")
    small = join_dimension(facts, dim, "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")
    try:
        large = join_dimension(facts, dim, "k")
        assert "SortMergeJoin" in large._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, large.collect())) == [(1, "a", 10), (2, "b", 20), (2, "c", 20)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_clean_and_quarantined_rows_are_all_rows(spark):
    # Made-up flags and numbers with tabs and line ends around them.
    df = flights_df(spark, [flight(Cancelled="0\t"), flight(Cancelled="\n false"), flight(Cancelled="1\n"),
                            flight(ArrDelay="12\n"), flight(ArrDelay="x")])
    assert FL.clean_flights_lenient(df).count() == 3
    assert FL.quarantine_flights(df).count() == 2
    assert FL.clean_flights_strict(df.filter("ArrDelay = '12\n'")).count() == 0


def test_cleaning_steps(spark):
    df = flights_df(spark, [flight(Cancelled=" False "), flight(Cancelled="yes"),
                            flight(Cancelled="0.0"), flight(ArrDelay="NA")])
    cast = FL.cast_flight_columns(df)
    assert [r["Cancelled"] for r in cast.collect()] == [False, True, None, False]
    assert FL.drop_cancelled(cast).count() == 2
    assert "Cancelled" not in FL.drop_cancelled(cast).columns
    assert FL.drop_incomplete(FL.drop_cancelled(cast)).count() == 1
    assert FL.drop_cancelled_numeric(df).count() == 2


def test_delay_quantiles_within_rank_error(spark, data_dir):
    from tarmac.operators.profiling import delay_quantiles

    clean = FL.clean_flights_lenient(tables.flights(spark, str(data_dir / "odd")))
    by_carrier = {}
    for carrier, delay in clean.select("UniqueCarrier", "ArrDelay").collect():
        by_carrier.setdefault(carrier, []).append(delay)
    for r in delay_quantiles(clean).collect():
        values = sorted(by_carrier[r["UniqueCarrier"]])
        n = len(values)
        assert r["flights"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i for i, v in enumerate(values, start=1) if v == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
