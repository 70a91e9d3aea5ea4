"""Train the lenient delay model once, save it, and score flight files with the saved copy.

A saved scorer is a folder with two parts: ``model`` (the MLlib pipeline: category
indexes, one-hot encoders, assembler and the elastic-net regressor) and
``origin_classes`` (a Parquet table of origin airport -> size class). Scoring
cleans and buckets raw flights exactly as training did, looks origin classes up in
the saved table, and applies the saved pipeline.

A category value or origin not seen in training fails the job by default; with
``on_unseen='skip'`` such rows are left out and counted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.buckets import DEFAULT_ORIGIN_THRESHOLDS, day_part, distance_band
from tarmac.operators import flights as FL
from tarmac.operators.encoding import BLOCK_ORDER, fit_encoder, with_label
from tarmac.operators.joins import join_dimension
from tarmac.operators.models import fit_on_encoded
from tarmac.operators.partitioning import spread_over_slots

MODEL_PART = "model"
CLASSES_PART = "origin_classes"


def train_and_save(clean: DataFrame, path: str, reg_param: float = 0.001, l1_ratio: float = 0.8,
                   thresholds=DEFAULT_ORIGIN_THRESHOLDS) -> str:
    """Fit the elastic-net scorer on clean lenient flights and save it under ``path``."""
    classes = FL.origin_size_classes(clean, thresholds).select("Origin", "size_class").persist()
    features = spread_over_slots(FL.flight_features_lenient(clean, classes=classes)).persist()
    try:
        encoder = fit_encoder(features, BLOCK_ORDER["lenient"])
        encoded = encoder.transform(with_label(features)).select("label", "features")
        model = fit_on_encoded(encoded, encoder, "elastic_net", reg_param=reg_param,
                               l1_ratio=l1_ratio, max_iter=1000, tol=1e-12)
        model.save(f"{path}/{MODEL_PART}")
        classes.write.mode("errorifexists").parquet(f"{path}/{CLASSES_PART}")
    finally:
        features.unpersist()
        classes.unpersist()
    return path


@dataclass
class SavedScorer:
    model: PipelineModel
    origin_classes: DataFrame

    @property
    def known_values(self) -> dict[str, list[str]]:
        indexer = next(s for s in self.model.stages if isinstance(s, StringIndexerModel))
        return dict(zip(indexer.getInputCols(), indexer.labelsArray))


def load_scorer(spark: SparkSession, path: str) -> SavedScorer:
    return SavedScorer(PipelineModel.load(f"{path}/{MODEL_PART}"),
                       spark.read.parquet(f"{path}/{CLASSES_PART}"))


def _unseen(scorer: SavedScorer) -> Column:
    checks = [F.col("origin_class").isNull()]
    for column, values in scorer.known_values.items():
        checks.append(~F.coalesce(F.col(column).cast("string").isin(values), F.lit(False)))
    return reduce(lambda a, b: a | b, checks)


@dataclass
class ScoredFlights:
    predictions: DataFrame
    skipped: DataFrame


def score_flights(raw: DataFrame, scorer: SavedScorer, on_unseen: str = "error") -> ScoredFlights:
    """Predict arrival delay for every clean flight with a saved scorer.

    ``predictions`` holds the feature columns and ``prediction``; ``skipped`` is a
    one-row count of rows left out for unseen values (always 0 with 'error').
    """
    if on_unseen not in ("error", "skip"):
        raise ValueError("on_unseen must be 'error' or 'skip'")
    clean = FL.clean_flights_lenient(raw)
    bucketed = clean.withColumns({"dep_part": day_part("CRSDepTime"),
                                  "arr_part": day_part("CRSArrTime"),
                                  "distance_band": distance_band("Distance")})
    lookup = scorer.origin_classes.select("Origin", F.col("size_class").alias("origin_class"))
    featured = join_dimension(bucketed, lookup, "Origin", "left")
    unseen = _unseen(scorer)
    if on_unseen == "skip":
        kept = featured.filter(~unseen)
        skipped = featured.filter(unseen).agg(F.count(F.lit(1)).alias("skipped_rows"))
    else:
        message = F.concat(F.lit("value not seen in training, origin "),
                           F.coalesce(F.col("Origin"), F.lit("null")))
        kept = featured.filter(F.when(unseen, F.raise_error(message)).isNull())
        skipped = kept.sparkSession.createDataFrame([(0,)], "skipped_rows long")
    scored = scorer.model.transform(kept.select(FL.LENIENT_FEATURE_COLUMNS))
    return ScoredFlights(scored.select(*FL.LENIENT_FEATURE_COLUMNS, "prediction"), skipped)
