"""The global demand model: one MLlib forest (or linear model) over all series.

Features are day of year, day of week, month, the family index and the
number of promoted items.  Neither the store nor the moving average is a
feature, so every store gets the same forecast for a family and day; the
feature list is a parameter for callers who want otherwise.

MLlib trains the forest distributed: each iteration aggregates split
statistics per partition and only those statistics reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("day_of_year", "day_of_week", "month", "family_idx", "onpromotion")
LINEAR_FEATURES = ("day_of_year", "day_of_week", "month", "onpromotion", "family_vec")


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 20
    depth: int = 5
    bins: int = 40
    seed: int = 42
    features: Sequence[str] = FEATURES


def family_index(features: DataFrame, col: str = "family") -> DataFrame:
    """Families numbered by row count descending, ties by code-point order, from 0.

    This is the numbering MLlib's frequency-ordered string indexer assigns;
    unseen values and nulls take the next index (the number of families).
    The catalogue of families is small, so the final numbering runs on the
    aggregated rows.
    """
    counts = features.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col(col).asc())
    return counts.select(col, "rows", (F.row_number().over(w) - 1).cast("double").alias("family_idx"))


def _indexer(col: str = "family") -> StringIndexer:
    return StringIndexer(inputCol=col, outputCol="family_idx", handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings(),
               label: str = "sales") -> PipelineModel:
    """Fit indexer, assembler and forest on the training rows.

    ``maxBins`` is raised to cover every family (plus the unseen slot), since
    the family index is a categorical feature.
    """
    indexer_model = _indexer().fit(train)
    bins = max(settings.bins, len(indexer_model.labelsArray[0]) + 1)
    assembler = VectorAssembler(inputCols=list(settings.features), outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol=label,
                                   predictionCol="predicted_sales", numTrees=settings.trees,
                                   maxDepth=settings.depth, maxBins=bins, seed=settings.seed)
    return Pipeline(stages=[indexer_model, assembler, forest]).fit(train)


def fit_linear(train: DataFrame, label: str = "sales") -> PipelineModel:
    """Ordinary least squares of sales on the calendar numbers, promotions and
    one indicator per family (no regularisation).

    An intercept plus one indicator per family is collinear (the indicators
    sum to one), so the model is fitted with every family indicator and no
    separate intercept: the same column space, hence the same least-squares
    predictions, but a non-singular normal-equation system that the exact
    Cholesky solver accepts.  A family unseen in training is predicted at the
    average level: the mean of the family terms is added for it.
    """
    indexer = _indexer()
    encoder = OneHotEncoder(inputCols=["family_idx"], outputCols=["family_vec"], dropLast=True,
                            handleInvalid="error")
    assembler = VectorAssembler(inputCols=list(LINEAR_FEATURES), outputCol="features")
    ols = LinearRegression(featuresCol="features", labelCol=label, predictionCol="_fitted",
                           regParam=0.0, elasticNetParam=0.0, solver="normal",
                           standardization=False, fitIntercept=False)
    model = Pipeline(stages=[indexer, encoder, assembler, ols]).fit(train)
    families = len(model.stages[0].labelsArray[0])
    level = float(model.stages[-1].coefficients.toArray()[-families:].mean())
    centred = SQLTransformer(statement=f"SELECT *, _fitted + IF(family_idx = {families}, {level!r}D, 0D) AS predicted_sales "
                                       "FROM __THIS__")
    return PipelineModel([*model.stages, centred])


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score ``rows`` and keep ``keep`` plus ``predicted_sales``."""
    return model.transform(rows).select(*keep, "predicted_sales")
