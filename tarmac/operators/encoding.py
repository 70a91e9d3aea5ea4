"""Category indexes and the numeric feature vector the delay models train on.

The vector is DepDelay, TaxiOut, then one one-hot block per categorical column.
Values are numbered by descending frequency, ties by value text; a block of n
values has n - 1 slots (the last value is all zeros), and a one-valued column adds
no slot.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_INPUTS = ["DepDelay", "TaxiOut"]

# One-hot block order of each cleaning profile.
BLOCK_ORDER = {
    "lenient": ["distance_band", "dep_part", "origin_class", "arr_part", "Month", "DayOfWeek",
                "UniqueCarrier"],
    "strict": ["Month", "DayOfWeek", "UniqueCarrier", "dep_part", "arr_part", "distance_band",
               "origin_class"],
}
# Categorical columns in report order.
CATEGORY_COLUMNS = ["Month", "DayOfWeek", "UniqueCarrier", "dep_part", "arr_part",
                    "distance_band", "origin_class"]


def category_index(features: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per column and non-null value: its row count and its index (0 = most frequent).

    The values are aggregated first, so the window that numbers them runs over one
    row per distinct value.
    """
    wide = features.select([F.col(c).cast("string").alias(c) for c in columns])
    counts = (wide.unpivot([], columns, "column", "value").filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value"))
    return counts.select("column", "value", "rows",
                         (F.row_number().over(order) - 1).cast("int").alias("index"))


def _index_name(c: str) -> str:
    return f"{c}__index"


def _vector_name(c: str) -> str:
    return f"{c}__onehot"


def fit_encoder(features: DataFrame, blocks: list[str]) -> PipelineModel:
    """Fit the n - 1 slot encoding on ``features``, leaving out one-valued columns.

    One pass over the rows counts every column's values; the one-hot and assembly
    stages need no further pass.
    """
    indexer = StringIndexer(inputCols=blocks, outputCols=[_index_name(c) for c in blocks],
                            stringOrderType="frequencyDesc", handleInvalid="error").fit(features)
    varying = [c for c, labels in zip(blocks, indexer.labelsArray) if len(labels) > 1]
    indexed_schema = indexer.transform(features.limit(0))
    stages = [indexer]
    if varying:
        onehot = OneHotEncoder(inputCols=[_index_name(c) for c in varying],
                               outputCols=[_vector_name(c) for c in varying],
                               dropLast=True).fit(indexed_schema)
        stages.append(onehot)
    stages.append(VectorAssembler(inputCols=NUMERIC_INPUTS + [_vector_name(c) for c in varying],
                                  outputCol="features"))
    return PipelineModel(stages=stages)


def slot_terms(model: PipelineModel) -> list[tuple[str, str]]:
    """(term, column) of every vector slot of a fitted encoding, slot 0 first."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    onehot = next((s for s in model.stages if hasattr(s, "categorySizes")), None)
    sizes = {}
    if onehot is not None:
        sizes = {c[:-len("__index")]: n for c, n in zip(onehot.getInputCols(), onehot.categorySizes)}
    terms = []
    for name in assembler.getInputCols():
        if name in NUMERIC_INPUTS:
            terms.append((name, name))
            continue
        column = name[:-len("__onehot")]
        for value in labels[column][:sizes[column] - 1]:
            terms.append((f"{column}={value}", column))
    return terms


def with_label(features: DataFrame) -> DataFrame:
    """Add the regression label: arrival delay as a double."""
    return features.withColumn("label", F.col("ArrDelay").cast("double"))


def encode(features: DataFrame, model: PipelineModel) -> DataFrame:
    """label and features (as an array of doubles) of every feature row."""
    encoded = model.transform(features)
    return encoded.select(F.col("ArrDelay").cast("int").alias("label"),
                          vector_to_array("features").alias("features"))
