"""Linear models of arrival delay: fits, reports, tuning and model selection.

Single fits use MLlib, which solves each family's least-squares problem from the feature
Gram matrix in one scan. Tuning, cross-validation and selection fit many models, so they
take all of them from the feature products of each fold (``products.py``): one scan in all.

Objective (MLlib's, with standardisation): with n rows, σj the population deviation
of slot j and σy that of the label, minimise
(1/2n) Σ (y − b − x·β)² + λ (α Σ σj|βj| + ((1 − α)/(2σy)) Σ σj² βj²); ridge and the
Gaussian GLM use α = 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log, pi

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (GeneralizedLinearRegression, GeneralizedLinearRegressionModel,
                                   LinearRegression, LinearRegressionModel)
from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.encoding import slot_terms
from tarmac.operators.products import LinearModel, Products, fit_linear, total

FAMILIES = ("ridge", "elastic_net", "glm")
GRID_MAX_ITER = [25, 100]
GRID_REG_PARAM = [0.1, 0.01, 0.001]


def make_regressor(family: str, reg_param: float = 0.001, max_iter: int = 100,
                   l1_ratio: float = 0.8, tol: float = 1e-6):
    """An unfitted regressor of ArrDelay ('label') on 'features'."""
    if family == "ridge":
        return LinearRegression(regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter,
                                tol=tol, solver="normal", standardization=True)
    if family == "elastic_net":
        return LinearRegression(regParam=reg_param, elasticNetParam=l1_ratio, maxIter=max_iter,
                                tol=tol, solver="normal", standardization=True)
    if family == "glm":
        return GeneralizedLinearRegression(family="gaussian", link="identity",
                                           regParam=reg_param, maxIter=max_iter, tol=tol)
    raise ValueError(f"unknown model family {family!r}; use one of {FAMILIES}")


def regressor_of(model: PipelineModel):
    return model.stages[-1]


def coefficient_rows(model: PipelineModel) -> list[tuple[str, float]]:
    """('intercept', b) then (term, βj) for every slot of the encoded vector."""
    reg = regressor_of(model)
    terms = slot_terms(PipelineModel(stages=model.stages[:-1]))
    coefficients = reg.coefficients.toArray().tolist()
    return [("intercept", float(reg.intercept))] + [
        (term, float(c)) for (term, _), c in zip(terms, coefficients)]


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(model), "term string, coefficient double")


def fit_on_encoded(encoded: DataFrame, encoder: PipelineModel, family: str,
                   **params) -> PipelineModel:
    """Fit a regressor on rows already carrying 'label' and 'features'; keep the encoder."""
    reg = make_regressor(family, **params).fit(encoded)
    return PipelineModel(stages=list(encoder.stages) + [reg])


def linear_report(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Coefficients, settings and training error of a fitted linear-regression pipeline."""
    reg: LinearRegressionModel = regressor_of(model)
    summary = reg.summary
    rows = [("intercept" if t == "intercept" else f"coef:{t}", v)
            for t, v in coefficient_rows(model)]
    rows += [("reg_param", float(reg.getRegParam())), ("max_iter", float(reg.getMaxIter())),
             ("elastic_net_param", float(reg.getElasticNetParam())),
             ("rmse", float(summary.rootMeanSquaredError)),
             ("mse", float(summary.meanSquaredError)),
             ("mae", float(summary.meanAbsoluteError)), ("r2", float(summary.r2))]
    return spark.createDataFrame(rows, "item string, value double")


def glm_report(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Coefficients with standard errors, t and p values, and the fit statistics of a GLM.

    MLlib lists standard errors, t and p values with the intercept last.
    """
    reg: GeneralizedLinearRegressionModel = regressor_of(model)
    summary = reg.summary
    terms = coefficient_rows(model)
    ordered = terms[1:] + terms[:1]
    rows = []
    for (term, coef), se, t, p in zip(ordered, summary.coefficientStandardErrors,
                                      summary.tValues, summary.pValues):
        rows += [(f"coef:{term}", coef), (f"std_error:{term}", float(se)),
                 (f"t_value:{term}", float(t)), (f"p_value:{term}", float(p))]
    rows += [("dispersion", float(summary.dispersion)),
             ("null_deviance", float(summary.nullDeviance)),
             ("residual_deviance", float(summary.deviance)),
             ("residual_dof", float(summary.residualDegreeOfFreedom)),
             ("null_dof", float(summary.residualDegreeOfFreedomNull)),
             ("aic", float(summary.aic)), ("reg_param", float(reg.getRegParam())),
             ("max_iter", float(reg.getMaxIter()))]
    return spark.createDataFrame(rows, "item string, value double")


# ----------------------------------------------------------------- tuning

GRID = [(max_iter, reg_param) for max_iter in GRID_MAX_ITER for reg_param in GRID_REG_PARAM]


@dataclass
class TunedFamily:
    family: str
    metric: str
    scores: list[float]
    chosen: int
    model: LinearModel

    @property
    def max_iter(self) -> int:
        return GRID[self.chosen][0]

    @property
    def reg_param(self) -> float:
        return GRID[self.chosen][1]


def best_index(scores: list[float], larger_is_better: bool) -> int:
    """Position of the best score; ties go to the earlier candidate."""
    best = 0
    for i, s in enumerate(scores):
        if (s > scores[best]) if larger_is_better else (s < scores[best]):
            best = i
    return best


def grid_scores(fitting: Products, validation: Products, family: str, blocks: list[str], metric: str
                ) -> list[float]:
    """The score of each GRID candidate fitted on some rows and judged on others; NaN where it has none."""
    scores = [fit_linear(fitting, family, blocks, reg_param, max_iter).metrics(validation)[metric]
              for max_iter, reg_param in GRID]
    return [float("nan") if score is None else score for score in scores]


def tune_family(folds: list[Products], family: str, blocks: list[str], metric: str) -> TunedFamily:
    """Judge all candidates on the last fold, fitted on the others, then refit the best on all folds."""
    scores = grid_scores(total(folds[:-1]), folds[-1], family, blocks, metric)
    chosen = best_index(scores, larger_is_better=metric == "r2")
    max_iter, reg_param = GRID[chosen]
    return TunedFamily(family, metric, scores, chosen,
                       fit_linear(total(folds), family, blocks, reg_param, max_iter))


def grid_rows(tuned: list[TunedFamily]) -> list[tuple]:
    return [(t.family, max_iter, reg_param, t.metric, score, i == t.chosen)
            for t in tuned for i, ((max_iter, reg_param), score) in enumerate(zip(GRID, t.scores))]


GRID_SCHEMA = ("family string, max_iter int, reg_param double, metric string, score double, "
               "chosen boolean")


def cross_validate(folds: list[Products], family: str, blocks: list[str]) -> list[tuple]:
    """Per candidate: family, settings, rows scored, mean and deviation of its RMSE on each fold, and choice."""
    everything = total(folds)
    scores = np.array([grid_scores(everything - fold, fold, family, blocks, "rmse") for fold in folds])
    means = scores.mean(axis=0).tolist()
    chosen = best_index(means, larger_is_better=False)
    return [(family, max_iter, reg_param, everything.rows, means[i], float(scores[:, i].std(ddof=1)), i == chosen)
            for i, (max_iter, reg_param) in enumerate(GRID)]


def training_report(tuned: TunedFamily, train: Products, mean_absolute_error: float) -> list[tuple[str, float]]:
    """(item, value): coefficients, chosen settings and training error; for a GLM its fit statistics too."""
    model, n = tuned.model, train.rows
    error, spread = model.squared_error(train), train.label_deviation
    items = [(name if name == "intercept" else f"coef:{name}", b) for name, b in model.named_coefficients()]
    items += [("reg_param", tuned.reg_param), ("max_iter", float(tuned.max_iter)), ("rmse", (error / n) ** 0.5),
              ("mse", error / n), ("mae", mean_absolute_error), ("r2", 1 - error / spread if spread else None)]
    if tuned.family == "elastic_net":
        items.append(("elastic_net_param", model.l1_ratio))
    if tuned.family == "glm":
        slots = len(model.coefficients)
        items += [("residual_deviance", error), ("null_deviance", spread),
                  ("dispersion", error / (n - slots - 1) if n > slots + 1 else None),
                  ("aic", n * (log(2 * pi * error / n) + 1) + 2 * (slots + 2) if error else None)]
    return items


def pick_winner(results: dict[str, dict], metric: str, tie_to: str, digits: int | None = None
                ) -> str:
    """The family with the best comparison metric; an exact tie goes to ``tie_to``.

    ``rmse``: lower wins. ``r2``: higher wins, compared after rounding to ``digits``
    decimals when given, so floating-point noise between equal models cannot decide.
    """
    def value(family: str) -> float:
        v = results[family][metric]
        v = float("nan") if v is None else float(v)
        return round(v, digits) if digits is not None else v

    families = list(results)
    best = tie_to if tie_to in results else families[0]
    for f in families:
        if f == best:
            continue
        better = value(f) < value(best) if metric == "rmse" else value(f) > value(best)
        if better:
            best = f
    return best
