"""Named queries of the delay models: samples, splits, encodings, fits, reports, tuning.

Each takes a session and the folder of Parquet tables. Feature rows are persisted
while a model is fitted and released before the (small) result is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import flights as FL
from tarmac.operators.encoding import (BLOCK_ORDER, CATEGORY_COLUMNS, category_index, encode,
                                       fit_encoder, slot_terms, with_label)
from tarmac.operators.partitioning import spread_over_slots
from tarmac.operators.models import (coefficient_table, fit_on_encoded, glm_report,
                                     linear_report)
from tarmac.operators.sampling import sample_rows, split_nested, split_three_way
from tarmac.plans.delay_job import (LENIENT_SPLIT_SEED, cross_validation_table, holdout_table, report_table,
                                    run_delay_job, selection_table, split_rows, tuning_table)
from tarmac.plans.saved_model import load_scorer, score_flights, train_and_save
from tarmac.session import fresh_dir
from tarmac.sources import tables
from tarmac.sources.sinks import write_table

DEFAULT_SEED = 2027


def _features(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    raw = tables.flights(spark, folder)
    if profile == "lenient":
        return FL.flight_features_lenient(FL.clean_flights_lenient(raw))
    if profile == "strict":
        return FL.flight_features_strict(FL.clean_flights_strict(raw))
    raise ValueError(f"unknown profile {profile!r}; use 'lenient' or 'strict'")


def sample_flights(spark: SparkSession, folder: str, fraction: float = 0.1,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Clean lenient flights sampled with replacement at the given rate."""
    return sample_rows(FL.clean_flights_lenient(tables.flights(spark, folder)), fraction, seed)


def split_flights_nested(spark: SparkSession, folder: str,
                         seed: int = LENIENT_SPLIT_SEED) -> DataFrame:
    """Lenient feature rows labelled train / compare / test: 70/30, then the 30 halved."""
    return split_nested(_features(spark, folder, "lenient"), seed)


def split_flights_three_way(spark: SparkSession, folder: str,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Strict feature rows labelled train / compare / test with weights 70/15/15."""
    return split_three_way(_features(spark, folder, "strict"), seed)


def index_flight_categories(spark: SparkSession, folder: str,
                            profile: str = "lenient") -> DataFrame:
    """Frequency index of every categorical feature value, as the models encode it."""
    return category_index(_features(spark, folder, profile), CATEGORY_COLUMNS)


def _encoded(spark: SparkSession, folder: str, profile: str):
    features = spread_over_slots(_features(spark, folder, profile)).persist()
    encoder = fit_encoder(features, BLOCK_ORDER[profile])
    return features, encoder


def encode_flight_features(spark: SparkSession, folder: str,
                           profile: str = "lenient") -> DataFrame:
    """label and the numeric feature vector of every feature row of a profile."""
    features = _features(spark, folder, profile)
    return encode(features, fit_encoder(features, BLOCK_ORDER[profile]))


def feature_slot_map(spark: SparkSession, folder: str, profile: str = "lenient") -> DataFrame:
    """The term and source column of every slot of the encoded feature vector."""
    features = _features(spark, folder, profile)
    terms = slot_terms(fit_encoder(features, BLOCK_ORDER[profile]))
    return spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(terms)],
                                 "slot int, term string, column string")


def _fit(spark: SparkSession, folder: str, profile: str, family: str, report=None, **params):
    """Fit one family on the encoded rows of a profile; with ``report``, return its rows.

    Feature rows are persisted for the fit and released before returning; a report is
    collected first, since it reads the training rows. Their vectors, which are some twenty
    times larger, are made anew in each of the few scans.
    """
    features, encoder = _encoded(spark, folder, profile)
    try:
        encoded = encoder.transform(with_label(features)).select("label", "features")
        model = fit_on_encoded(encoded, encoder, family, **params)
        if report is None:
            return model
        return spark.createDataFrame(report(spark, model).collect(), "item string, value double")
    finally:
        features.unpersist()


def fit_ridge_delay(spark: SparkSession, folder: str, profile: str = "lenient",
                    reg_param: float = 0.001) -> DataFrame:
    """Ridge coefficients of arrival delay on the encoded features, one row per term."""
    return coefficient_table(spark, _fit(spark, folder, profile, "ridge", reg_param=reg_param))


def fit_elastic_net_delay(spark: SparkSession, folder: str, profile: str = "lenient",
                          reg_param: float = 0.001, l1_ratio: float = 0.8) -> DataFrame:
    """Elastic-net coefficients of arrival delay, solved to a tight tolerance."""
    model = _fit(spark, folder, profile, "elastic_net", reg_param=reg_param, l1_ratio=l1_ratio,
                 max_iter=1000, tol=1e-12)
    return coefficient_table(spark, model)


def fit_gaussian_glm_delay(spark: SparkSession, folder: str, profile: str = "lenient",
                           reg_param: float = 0.001) -> DataFrame:
    """Gaussian identity-link GLM coefficients of arrival delay with an L2 penalty."""
    return coefficient_table(spark, _fit(spark, folder, profile, "glm", reg_param=reg_param))


def linear_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net (λ 0.001, α 0.8, ≤ 100 iterations) on lenient rows: coefficients,
    settings and training error."""
    return _fit(spark, folder, "lenient", "elastic_net", report=linear_report, reg_param=0.001,
                l1_ratio=0.8, max_iter=100, tol=1e-12)


def glm_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian GLM (λ 0.001) on lenient rows: coefficients with standard errors, t and
    p values, dispersion, deviances, degrees of freedom and AIC."""
    return _fit(spark, folder, "lenient", "glm", report=glm_report, reg_param=0.001,
                max_iter=100)


def _job(spark: SparkSession, folder: str, profile: str, seed: int, with_reports: bool = False):
    return run_delay_job(split_rows(_features(spark, folder, profile), profile, seed), profile, with_reports)


def tuning_grid_scores(spark: SparkSession, folder: str, profile: str = "lenient",
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Validation score of every grid candidate of both families, the chosen one marked."""
    return tuning_table(spark, _job(spark, folder, profile, seed))


def tuning_grid_scores_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The same for the strict profile."""
    return tuning_grid_scores(spark, folder, "strict")


def select_best_model(spark: SparkSession, folder: str, profile: str = "lenient",
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Comparison-row error of both tuned families and the winner."""
    return selection_table(spark, _job(spark, folder, profile, seed))


def holdout_report(spark: SparkSession, folder: str, profile: str = "lenient",
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Test-row error of the winning family, without refitting."""
    return holdout_table(spark, _job(spark, folder, profile, seed))


def tuned_model_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients, chosen settings and training error of both tuned lenient families."""
    return report_table(spark, _job(spark, folder, "lenient", DEFAULT_SEED, with_reports=True))


def cross_validated_grid_scores(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Mean and spread of each candidate's error over the folds of the training rows."""
    return cross_validation_table(split_rows(_features(spark, folder, "lenient"), "lenient", DEFAULT_SEED, folds),
                                  folds)


def score_flights_with_saved_model(spark: SparkSession, folder: str,
                                   on_unseen: str = "error") -> DataFrame:
    """Train the elastic-net scorer on all lenient flights, save and reload it, score every
    clean flight, and write the predictions to a table."""
    raw = tables.flights(spark, folder)
    path = train_and_save(FL.clean_flights_lenient(raw), fresh_dir(spark, "delay_scorer"))
    scored = score_flights(raw, load_scorer(spark, path), on_unseen)
    return write_table(scored.predictions, fresh_dir(spark, "delay_predictions"))
