"""Edge cases of the number, bucket and calendar rules."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.functions import (calendar_date, day_part, day_part_strict, decimal_double,
                              distance_band, distance_band_strict, is_false_text, lenient_int,
                              month_number, month_number_any_case, origin_size_class,
                              origin_size_class_strict, plain_int, plain_long)


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


# The texts below are made up for the tests, many of them deliberately malformed.


def test_lenient_int(spark):
    values = ["12.7", " 12 ", "-3.9", "+7", "007", "NA", ".5", "1e3", "3000000000", None, "12.",
              "1.2.3", "\t5\t", ""]
    assert _apply(spark, values, lenient_int) == [12, 12, -3, 7, 7, None, None, None, None, None,
                                                 None, None, 5, None]


def test_plain_int_and_long(spark):
    values = ["12", " 12", "12.0", "+5", "-0", "3000000000", "NA", None]
    assert _apply(spark, values, plain_int) == [12, None, None, 5, 0, None, None, None]
    assert _apply(spark, values, plain_long) == [12, None, None, 5, 0, 3000000000, None, None]


def test_false_texts(spark):
    values = ["0", " FALSE ", "f", "No", "n", "00", "0.0", "NA", None, "1", "true"]
    assert _apply(spark, values, is_false_text) == [True, True, True, True, True, False, False,
                                                   False, False, False, False]


def test_decimal_double(spark):
    values = ["40.5", " 41.25", "-3", "1e2", "40,5", "NA", "NaN", "Infinity", "", None]
    assert _apply(spark, values, decimal_double) == [40.5, 41.25, -3.0, 100.0, None, None, None,
                                                    None, None, None]


TIMES = [0, 599, 600, 1199, 1200, 1599, 1600, 1799, 1800, -1, 2400, None]


def test_day_parts(spark):
    assert _apply(spark, TIMES, day_part, "int") == [0, 0, 1, 1, 2, 2, 2, 2, 3, 0, 3, None]
    assert _apply(spark, TIMES, day_part_strict, "int") == [0, 0, 0, 0, 0, 0, 2, 2, 3, None,
                                                           None, None]


def test_distance_bands(spark):
    miles = [-1, 499, 500, 1499, 1500, None]
    assert _apply(spark, miles, distance_band, "int") == [0, 0, 1, 1, 2, None]
    assert _apply(spark, miles, distance_band_strict, "int") == [None, 0, 1, 1, 2, None]


def test_origin_size_classes(spark):
    counts = [24999, 25000, 49999, 50000, 150000, 150001]
    assert _apply(spark, counts, origin_size_class, "long") == [0, 1, 1, 2, 3, 3]
    assert _apply(spark, counts, origin_size_class_strict, "long") == [3, 2, 2, 1, 1, 0]


def test_month_numbers(spark):
    names = ["August", "august", " August", "Sept", None]
    assert _apply(spark, names, month_number) == [8, None, None, None, None]
    assert _apply(spark, names, month_number_any_case) == [8, 8, None, None, None]


@pytest.mark.parametrize("y,m,d,expected", [
    (2016, 2, 29, datetime.date(2016, 2, 29)), (2015, 2, 29, None), (2015, 2, 30, None),
    (2016, 4, 31, None), (2016, 4, 0, None), (2016, None, 1, None)])
def test_calendar_date(spark, y, m, d, expected):
    df = spark.createDataFrame([(y, m, d)], "y int, m int, d int")
    assert df.select(calendar_date("y", "m", "d")).first()[0] == expected
