"""Tree models of arrival delay, to judge the linear ones against."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from tarmac.operators.encoding import CATEGORY_COLUMNS, NUMERIC_INPUTS, with_label
from tarmac.operators.profiling import regression_metrics

CANDIDATES = 128  # thresholds tried for a numeric feature


def tree_errors(train: DataFrame, test: DataFrame, trees: int = 20, depth: int = 5, seed: int = 2027
                ) -> list[tuple[str, int, float, float]]:
    """(family, test rows, RMSE, R²) of a regression tree and a random forest of ``trees``.

    Categories are split by value, not by an order of their numbers. Values unseen in ``train`` form a
    category of their own, so every row of ``test`` is scored. Both tables are read several times; persist them.
    """
    numbers = [f"{c}__index" for c in CATEGORY_COLUMNS]
    indexer = StringIndexer(inputCols=CATEGORY_COLUMNS, outputCols=numbers, handleInvalid="keep").fit(train)
    assembler = VectorAssembler(inputCols=NUMERIC_INPUTS + numbers, outputCol="features")
    bins = max([CANDIDATES, *(len(labels) + 1 for labels in indexer.labelsArray)])
    shared = {"maxDepth": depth, "maxBins": bins, "seed": seed}
    found = []
    for family, tree in [("decision_tree", DecisionTreeRegressor(**shared)),
                         ("random_forest", RandomForestRegressor(numTrees=trees, featureSubsetStrategy="onethird",
                                                                 **shared))]:
        model = Pipeline(stages=[indexer, assembler, tree]).fit(with_label(train))
        m = regression_metrics(model.transform(with_label(test))).first()
        found.append((family, m["n"], m["rmse"], m["r2"]))
    return found
