"""Flight record cleaning and feature derivation, under two profiles.

``lenient`` converts numbers forgivingly, reads the cancelled flag as a boolean and
keeps every integer in some bucket. ``strict`` accepts only plain integer text,
compares the cancelled flag with the integer 0, rejects out-of-range clock times and
distances, and numbers origin size classes from the largest down. Every rule is a
Column expression, so cleaning is one scan inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.buckets import (DEFAULT_ORIGIN_THRESHOLDS, day_part, day_part_strict,
                                      distance_band, distance_band_strict, origin_size_class,
                                      origin_size_class_strict)
from tarmac.functions.numbers import is_false_text, lenient_int, plain_int
from tarmac.operators.joins import join_dimension
from tarmac.sources.tables import (FLIGHT_COLUMNS, MODEL_COLUMNS, REQUIRED_FLIGHT_COLUMNS,
                                   UNUSABLE_FLIGHT_COLUMNS)

# Model columns converted to integers by the lenient profile.
LENIENT_INT_COLUMNS = ["CRSDepTime", "CRSArrTime", "Distance", "DepDelay", "TaxiOut", "ArrDelay"]
# Fields that must be plain integer text under the strict profile.
STRICT_INT_COLUMNS = ["Month", "DayOfWeek", "CRSDepTime", "CRSArrTime", "DepDelay", "Distance",
                      "TaxiOut", "ArrDelay"]

LENIENT_FEATURE_COLUMNS = ["Month", "DayOfWeek", "UniqueCarrier", "DepDelay", "TaxiOut",
                           "ArrDelay", "dep_part", "arr_part", "distance_band", "origin_class"]
STRICT_FEATURE_COLUMNS = ["Month", "DayOfWeek", "dep_part", "arr_part", "UniqueCarrier",
                          "DepDelay", "distance_band", "TaxiOut", "ArrDelay", "origin_class"]


def require_columns(df: DataFrame, columns: list[str] = REQUIRED_FLIGHT_COLUMNS) -> DataFrame:
    """Fail, naming them, when columns the cleaning needs are absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"flight data lacks required columns: {', '.join(missing)}")
    return df


def drop_unusable_columns(raw: DataFrame) -> DataFrame:
    """Drop the 18 columns unknown at take-off, irrelevant or redundant; absent ones are ignored."""
    return raw.drop(*[c for c in UNUSABLE_FLIGHT_COLUMNS if c in raw.columns])


# ---------------------------------------------------------------- lenient profile

def lenient_values() -> dict[str, Column]:
    """The ten model columns as the lenient profile reads them."""
    out = {c: F.col(c) for c in MODEL_COLUMNS}
    out.update({c: lenient_int(c) for c in LENIENT_INT_COLUMNS})
    return out


def lenient_not_cancelled() -> Column:
    return is_false_text("Cancelled")


def lenient_outcome() -> Column:
    """'cancelled', 'incomplete' or 'kept' for a raw row under the lenient profile."""
    any_null = reduce(lambda a, b: a | b, [v.isNull() for v in lenient_values().values()])
    return (F.when(~lenient_not_cancelled(), "cancelled").when(any_null, "incomplete")
            .otherwise("kept"))


def first_null_column() -> Column:
    """Name of the first model column that is null after lenient conversion."""
    return F.coalesce(*[F.when(v.isNull(), F.lit(c)) for c, v in lenient_values().items()])


def cast_flight_columns(df: DataFrame) -> DataFrame:
    """Times, distance, delays and taxi-out to integers (lenient rule), Cancelled to boolean.

    Text that does not convert becomes null; Month and DayOfWeek stay text.
    """
    converted = {c: lenient_int(c) for c in LENIENT_INT_COLUMNS}
    converted["Cancelled"] = F.when(lenient_not_cancelled(), False).when(
        F.trim("Cancelled").try_cast("boolean"), True)
    return df.withColumns(converted)


def drop_cancelled(df: DataFrame) -> DataFrame:
    """Keep rows whose boolean cancelled flag is false, then drop the flag; null drops."""
    return df.filter(~F.col("Cancelled")).drop("Cancelled")


def drop_cancelled_numeric(df: DataFrame) -> DataFrame:
    """Keep rows whose raw cancelled text reads as the integer 0 (strict profile)."""
    return df.filter(strict_not_cancelled())


def drop_incomplete(df: DataFrame, columns: list[str] = MODEL_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of the model columns; the text 'NA' is not null."""
    return df.dropna(how="any", subset=columns)


def clean_flights_lenient(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Ten model columns, numbers converted forgivingly, cancelled and incomplete rows dropped.

    Month, DayOfWeek, UniqueCarrier and Origin stay text ('NA' is an ordinary value).
    Repeated rows stay repeated. The raw columns in ``also`` are kept as given and never drop a row.
    """
    raw = require_columns(raw, [*REQUIRED_FLIGHT_COLUMNS, *also])
    cast = cast_flight_columns(raw.select(*REQUIRED_FLIGHT_COLUMNS, *also))
    return drop_incomplete(drop_cancelled(cast).select(*MODEL_COLUMNS, *also))


def quarantine_flights(raw: DataFrame) -> DataFrame:
    """Raw rows that lenient cleaning rejects, unchanged, with reason and first_null."""
    raw = require_columns(raw)
    judged = raw.withColumn("reason", lenient_outcome())
    rejected = judged.filter(F.col("reason") != "kept")
    first_null = F.when(F.col("reason") == "incomplete", first_null_column())
    return rejected.select(*FLIGHT_COLUMNS, "reason", first_null.alias("first_null"))


# ----------------------------------------------------------------- strict profile

def strict_values() -> dict[str, Column]:
    return {c: plain_int(c) for c in STRICT_INT_COLUMNS}


def strict_not_cancelled() -> Column:
    return F.coalesce(lenient_int("Cancelled") == 0, F.lit(False))


def strict_well_formed() -> Column:
    """All numeric fields plain integers; clock times in [0, 2400); distance not negative.

    Written as plain null and range tests, each naming a parsed value once, so the
    filter stays cheap when Spark inlines it below the projection.
    """
    v = strict_values()
    checks = [x.isNotNull() for x in v.values()]
    checks += [v["CRSDepTime"].between(0, 2399), v["CRSArrTime"].between(0, 2399),
               v["Distance"] >= 0]
    return reduce(lambda a, b: a & b, checks)


def strict_outcome() -> Column:
    """'cancelled', 'malformed' or 'kept' for a raw row under the strict profile."""
    return (F.when(~strict_not_cancelled(), "cancelled").when(~strict_well_formed(), "malformed")
            .otherwise("kept"))


def clean_flights_strict(raw: DataFrame) -> DataFrame:
    """Typed records with day-part and distance-band codes; any row that does not parse drops.

    Carrier and origin pass unchanged, null included; Month and DayOfWeek are not
    range-checked.
    """
    raw = require_columns(raw)
    v = strict_values()
    kept = raw.filter(strict_not_cancelled() & strict_well_formed())
    return kept.select(
        v["Month"].alias("Month"), v["DayOfWeek"].alias("DayOfWeek"),
        day_part_strict(v["CRSDepTime"]).alias("dep_part"),
        day_part_strict(v["CRSArrTime"]).alias("arr_part"), "UniqueCarrier",
        v["DepDelay"].alias("DepDelay"), "Origin",
        distance_band_strict(v["Distance"]).alias("distance_band"),
        v["TaxiOut"].alias("TaxiOut"), v["ArrDelay"].alias("ArrDelay"))


# ------------------------------------------------------------ outcome summaries

def reject_reasons(raw: DataFrame) -> DataFrame:
    """Rows per (profile, outcome), both profiles from one scan."""
    raw = require_columns(raw)
    outcomes = raw.select(lenient_outcome().alias("lenient"), strict_outcome().alias("strict"))
    long = outcomes.unpivot([], ["lenient", "strict"], "profile", "outcome")
    return long.groupBy("profile", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def profile_agreement(raw: DataFrame) -> DataFrame:
    """Rows per (kept by lenient, kept by strict) pair."""
    raw = require_columns(raw)
    kept_lenient = lenient_outcome() == "kept"
    kept_strict = strict_outcome() == "kept"
    return (raw.groupBy(kept_lenient.alias("kept_lenient"), kept_strict.alias("kept_strict"))
            .agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------------- origin classes

def count_by_origin(clean: DataFrame) -> DataFrame:
    """Flights per origin text; rows with a null origin are not counted."""
    return (clean.filter(F.col("Origin").isNotNull()).groupBy("Origin")
            .agg(F.count(F.lit(1)).alias("flights")))


def origin_size_classes(clean: DataFrame,
                        thresholds: tuple[int, int, int] = DEFAULT_ORIGIN_THRESHOLDS) -> DataFrame:
    """Origins with their flight count and size class, smallest class 0."""
    return count_by_origin(clean).withColumn("size_class",
                                             origin_size_class("flights", thresholds))


def origin_size_classes_strict(clean_strict: DataFrame,
                               thresholds: tuple[int, int, int] = DEFAULT_ORIGIN_THRESHOLDS
                               ) -> DataFrame:
    """Origins with their flight count and reversed size class, largest class 0."""
    return count_by_origin(clean_strict).withColumn(
        "size_class", origin_size_class_strict("flights", thresholds))


def attach_origin_class(flights: DataFrame, classes: DataFrame) -> DataFrame:
    """Inner join of flights to their origin's size class; unmatched origins drop out."""
    lookup = classes.select("Origin", F.col("size_class").alias("origin_class"))
    return join_dimension(flights, lookup, "Origin", "inner")


def flight_features_lenient(clean: DataFrame,
                            thresholds: tuple[int, int, int] = DEFAULT_ORIGIN_THRESHOLDS,
                            classes: DataFrame | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Clean flights with day parts, distance band and origin size class.

    Origin classes are counted over the same clean rows unless ``classes`` is given.
    Raw times, distance and origin are not output, but for the columns in ``also``.
    """
    if classes is None:
        classes = origin_size_classes(clean, thresholds)
    bucketed = clean.withColumns({
        "dep_part": day_part("CRSDepTime"), "arr_part": day_part("CRSArrTime"),
        "distance_band": distance_band("Distance")})
    return attach_origin_class(bucketed, classes).select(*LENIENT_FEATURE_COLUMNS, *also)


def flight_features_strict(clean_strict: DataFrame,
                           thresholds: tuple[int, int, int] = DEFAULT_ORIGIN_THRESHOLDS
                           ) -> DataFrame:
    """Strict rows with a known origin class and a carrier, ready for encoding."""
    classes = origin_size_classes_strict(clean_strict, thresholds)
    with_class = attach_origin_class(clean_strict.filter(F.col("UniqueCarrier").isNotNull()),
                                     classes)
    return with_class.select(STRICT_FEATURE_COLUMNS)


# ----------------------------------------------------------------- audits

def bucket_mapping(raw: DataFrame) -> DataFrame:
    """Each distinct raw time and distance text with its lenient and strict bucket."""
    texts = raw.select(F.col("CRSDepTime").alias("dep_time"), F.col("CRSArrTime").alias("arr_time"),
                       F.col("Distance").alias("distance"))
    counts = (texts.unpivot([], ["dep_time", "arr_time", "distance"], "kind", "raw")
              .groupBy("kind", "raw").agg(F.count(F.lit(1)).alias("rows")))
    lenient_value = lenient_int("raw")
    strict_value = plain_int("raw")
    is_distance = F.col("kind") == "distance"
    lenient = F.when(is_distance, distance_band(lenient_value)).otherwise(day_part(lenient_value))
    strict = (F.when(is_distance, distance_band_strict(strict_value))
              .otherwise(day_part_strict(strict_value)))
    return counts.select("kind", "raw", lenient.alias("lenient"), strict.alias("strict"), "rows")


def arr_delay_missing_by_flags(raw: DataFrame) -> DataFrame:
    """Rows and unusable arrival delays per raw (Cancelled, Diverted) pair."""
    missing = lenient_int("ArrDelay").isNull().cast("long")
    return raw.groupBy("Cancelled", "Diverted").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.sum(missing).alias("arr_delay_missing"))
