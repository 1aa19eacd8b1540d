"""Linear, decision tree and gradient-boosted regressors.

Each fit function returns a ``PipelineModel`` that scores raw feature columns and can be saved. Without
training data the result is None, for which ``predict`` returns an empty DataFrame.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.models.cells import TrainingCells
from wattshed.models.moments import Moments
from wattshed.schema import SEED

MAX_DEPTH = 5
BOOSTING_ROUNDS = 20
BOOSTING_LEARNING_RATE = 0.1


def fit_linear(moments: Moments | None) -> PipelineModel | None:
    """Fit unregularised least squares with an intercept. The model is a single SQL expression."""
    if moments is None:
        return None
    statement = f"SELECT *, {moments.least_squares().sql()} AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def fit_gaussian(train: DataFrame, moments: Moments) -> PipelineModel:
    """Fit a Gaussian GLM, excluding constant and collinear features so it can be solved exactly."""
    features = moments.independent_features()
    if not features:
        return fit_linear(moments)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return Pipeline(
        stages=[assembler, GeneralizedLinearRegression(family="gaussian")]
    ).fit(train)


def fit_tree(
    cells: TrainingCells | None, max_depth: int = MAX_DEPTH
) -> PipelineModel | None:
    """Fit a single decision tree using variance reduction."""
    if cells is None:
        return None
    return cells.model(cells.grow(DecisionTreeRegressor(maxDepth=max_depth, seed=SEED)))


def fit_boosted(
    cells: TrainingCells | None, rounds: int = BOOSTING_ROUNDS
) -> PipelineModel | None:
    """Fit gradient-boosted trees with squared error loss."""
    if cells is None:
        return None
    return cells.model(
        cells.grow(
            GBTRegressor(
                maxIter=rounds,
                stepSize=BOOSTING_LEARNING_RATE,
                maxDepth=MAX_DEPTH,
                seed=SEED,
            )
        )
    )


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column to a batch or streaming DataFrame."""
    if model is None:
        return df.filter(F.lit(False)).withColumn(
            "prediction", F.lit(None).cast("double")
        )
    return model.transform(df).select(*df.columns, "prediction")
