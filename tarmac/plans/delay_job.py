"""The arrival-delay modelling job, end to end.

Raw flights are cleaned and featured under a profile, split into training,
comparison and test rows, two model families are tuned on the training rows, the
better family on the comparison rows is chosen, and its error on the test rows is
reported without refitting.

Profiles:

* ``lenient``: elastic net (mixing 0.8) and Gaussian GLM, tuned on RMSE; a 70/30
  split then the 30 halved (seed 132); lower comparison RMSE wins, a tie goes to
  the elastic net; optional sampling with replacement first.
* ``strict``: ridge and Gaussian GLM, tuned on R²; one 70/15/15 split; higher
  comparison R² (rounded to 9 decimals) wins, a tie goes to the GLM.

The labelled feature rows are persisted for two or three scans and released at the end; all
fits and scores come from their feature products (``tarmac.operators.products``), so only
these sums, model parameters and metrics reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import flights as FL
from tarmac.operators.encoding import BLOCK_ORDER, CATEGORY_COLUMNS, NUMERIC_INPUTS
from tarmac.operators.models import (GRID_SCHEMA, TunedFamily, cross_validate, grid_rows, pick_winner,
                                     training_report, tune_family)
from tarmac.operators.partitioning import held
from tarmac.operators.products import LABEL, Products, feature_products, total
from tarmac.operators.sampling import sample_rows, split_nested, split_three_way
from tarmac.session import fresh_dir
from tarmac.sources.sinks import write_table

LENIENT_SPLIT_SEED = 132
FOLDS = 5  # of the training rows; tuning validates on the last one, a fifth

log = logging.getLogger(__name__)

REPORT_SCHEMA = "family string, item string, value double"


@dataclass(frozen=True)
class Profile:
    name: str
    metrics: dict[str, str]  # the metric that each family is tuned on
    metric: str
    tie_to: str
    round_digits: int | None
    blocks: list[str]


PROFILES = {
    "lenient": Profile("lenient", {"elastic_net": "rmse", "glm": "rmse"}, "rmse", "elastic_net", None,
                       BLOCK_ORDER["lenient"]),
    "strict": Profile("strict", {"ridge": "r2", "glm": "rmse"}, "r2", "glm", 9, BLOCK_ORDER["strict"]),
}


def profile_of(name: str) -> Profile:
    if name not in PROFILES:
        raise ValueError(f"unknown profile {name!r}; use 'lenient' or 'strict'")
    return PROFILES[name]


def split_rows(features: DataFrame, profile: str, seed: int, folds: int = FOLDS) -> DataFrame:
    """Feature rows labelled 'train', 'compare' or 'test' in ``split``, training rows with a ``fold``."""
    if profile_of(profile).name == "lenient":
        return split_nested(features, LENIENT_SPLIT_SEED, folds=folds)
    return split_three_way(features, seed, folds=folds)


@dataclass
class SplitProducts:
    """The feature products of each training fold and of the comparison and test rows."""

    folds: list[Products]
    compare: Products
    test: Products

    @property
    def train(self) -> Products:
        return total(self.folds)


def split_products(split: DataFrame, folds: int = FOLDS) -> SplitProducts:
    """One scan over the rows of ``split_rows``."""
    part = F.coalesce(F.col("fold").cast("string"), F.col("split"))
    found = feature_products(split.withColumn("part", part), "part", NUMERIC_INPUTS, CATEGORY_COLUMNS)
    if not found:
        raise ValueError("there are no flights to learn from")
    some = next(iter(found.values()))
    parts = [found.get(name, some - some) for name in [*map(str, range(folds)), "compare", "test"]]
    return SplitProducts(parts[:folds], *parts[folds:])


@dataclass
class DelayJobResult:
    profile: str
    tuned: list[TunedFamily]
    comparison: dict[str, dict]
    winner: str
    holdout: dict
    reports: list[tuple[str, str, float]]

    def family(self, name: str) -> TunedFamily:
        return next(t for t in self.tuned if t.family == name)


def training_reports(split: DataFrame, tuned: list[TunedFamily], train: Products) -> list[tuple[str, str, float]]:
    """The (family, item, value) rows of each family's report over the training rows."""
    errors = [F.avg(F.abs(F.col(LABEL) - t.model.prediction())).alias(t.family) for t in tuned]
    found = split.filter("split = 'train'").agg(*errors).first()
    return [(t.family, *item) for t in tuned for item in training_report(t, train, found[t.family])]


def run_delay_job(split: DataFrame, profile: str, with_reports: bool = False) -> DelayJobResult:
    """Tune both families on 'train', choose on 'compare', evaluate the winner on 'test'."""
    with held(split) as split:
        p, products = profile_of(profile), split_products(split)
        tuned = [tune_family(products.folds, family, p.blocks, metric) for family, metric in p.metrics.items()]
        comparison = {t.family: t.model.metrics(products.compare) for t in tuned}
        winner = pick_winner(comparison, p.metric, p.tie_to, p.round_digits)
        holdout = next(t for t in tuned if t.family == winner).model.metrics(products.test)
        reports = training_reports(split, tuned, products.train) if with_reports else []
    log.info("comparison rows: %s; winner %s", comparison, winner)
    return DelayJobResult(p.name, tuned, comparison, winner, holdout, reports)


def report_table(spark, result: DelayJobResult) -> DataFrame:
    """Per family: coefficients, chosen settings and training error."""
    return spark.createDataFrame(result.reports, REPORT_SCHEMA)


def cross_validation_table(split: DataFrame, folds: int) -> DataFrame:
    """Every candidate of the lenient families judged on each fold of the training rows in turn."""
    with held(split) as rows:
        products, p = split_products(rows, folds), PROFILES["lenient"]
    rows = [row for family in p.metrics for row in cross_validate(products.folds, family, p.blocks)]
    return split.sparkSession.createDataFrame(
        rows, "family string, max_iter int, reg_param double, scored_rows long, mean_rmse double, "
              "sd_rmse double, chosen boolean")


def tuning_table(spark, result: DelayJobResult) -> DataFrame:
    """One row per family and candidate: metric, validation score and whether it was chosen."""
    return spark.createDataFrame(grid_rows(result.tuned), GRID_SCHEMA)


def selection_table(spark, result: DelayJobResult) -> DataFrame:
    """One row per family: chosen settings, comparison RMSE and R², and the winner flag."""
    rows = [(t.family, t.reg_param, t.max_iter, result.comparison[t.family]["rmse"],
             result.comparison[t.family]["r2"], t.family == result.winner) for t in result.tuned]
    return spark.createDataFrame(
        rows, "family string, reg_param double, max_iter int, rmse double, r2 double, "
              "winner boolean")


def holdout_table(spark, result: DelayJobResult) -> DataFrame:
    """The winner's test error: profile, winner, test_rows, rmse, r2."""
    h = result.holdout
    return spark.createDataFrame(
        [(result.profile, result.winner, h["n"], h["rmse"], h["r2"])],
        "profile string, winner string, test_rows long, rmse double, r2 double")


def job_table(spark, result: DelayJobResult) -> DataFrame:
    """The job's one-row answer: winner, its settings, test rows and test error."""
    w = result.family(result.winner)
    h = result.holdout
    return spark.createDataFrame(
        [(result.winner, w.reg_param, w.max_iter, h["n"], h["rmse"], h["r2"])],
        "winner string, reg_param double, max_iter int, test_rows long, rmse double, r2 double")


def delay_model_job(raw: DataFrame, profile: str, seed: int, fraction: float = 1.0) -> DelayJobResult:
    """The whole job from raw flight rows, with the training reports of both families.

    The cleaned rows are written as a table in the shared folder, so raw files (CSV parsing is the costliest
    step) are read once, for both the origin counts and the features. Rows held in memory would not do:
    Spark repeats the shuffle that numbers equal rows for the split when it starts from a cached table.
    """
    lenient = profile_of(profile).name == "lenient"
    clean = sample_rows(FL.clean_flights_lenient(raw), fraction, seed) if lenient else FL.clean_flights_strict(raw)
    clean = write_table(clean, fresh_dir(raw.sparkSession, "clean_flights"))
    features = FL.flight_features_lenient(clean) if lenient else FL.flight_features_strict(clean)
    return run_delay_job(split_rows(features, profile, seed), profile, with_reports=True)
