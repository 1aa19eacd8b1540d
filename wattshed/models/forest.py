"""Random forest training, with a separate row-level bootstrap sample for each tree.

Two scans aggregate the samples for all trees into weighted cells, regardless of row count. Input rows are not cached.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession

from wattshed.models.cells import TrainingCells, aggregate_cells
from wattshed.models.regressors import MAX_DEPTH
from wattshed.runtime import run_concurrently, create_small_dataframe
from wattshed.schema import MODEL_FEATURES, SEED

_MAX_CONCURRENT_TREES = 8


class ForestShape(NamedTuple):
    """Random forest hyperparameters. Instances sort from simplest to most complex."""

    max_depth: int = MAX_DEPTH
    trees: int = 20


DEFAULT_FOREST_PARAMS = ForestShape()


def fit_forest(train_df: DataFrame) -> PipelineModel | None:
    """Fit a forest with the default hyperparameters, or return None if the input is empty."""
    return fit_forests(train_df, [DEFAULT_FOREST_PARAMS]).get(DEFAULT_FOREST_PARAMS)


def fit_forests(
    train_df: DataFrame, param_grid: Sequence[ForestShape]
) -> dict[ForestShape, PipelineModel]:
    """Fit a forest for each entry in ``param_grid``, or return an empty dict if the input is empty.

    A tree depends only on its index and depth, so forests of the same depth reuse the same fitted trees.
    """
    max_trees = max(params.trees for params in param_grid)
    cells = aggregate_cells(train_df, bootstraps=max_trees)
    if cells is None:
        return {}
    depths = {params.max_depth for params in param_grid}
    trees = {
        depth: grow_forest(cells, ForestShape(depth, max_trees)).stages[-1].trees
        for depth in depths
    }
    spark = train_df.sparkSession
    return {
        params: cells.model(
            _build_forest_model(spark, trees[params.max_depth][: params.trees])
        )
        for params in param_grid
    }


def grow_forest(
    cells: TrainingCells, shape: ForestShape = DEFAULT_FOREST_PARAMS
) -> PipelineModel:
    """Fit a forest from cells that hold one bootstrap sample per tree, without rescanning the training rows."""

    def fit_single_tree(index: int) -> DecisionTreeRegressionModel:
        # Unlike a plain decision tree, a single-tree forest samples a random third of the features at each split.
        estimator = RandomForestRegressor(
            numTrees=1, bootstrap=False, featureSubsetStrategy="onethird"
        )
        return cells.grow(
            estimator.setParams(maxDepth=shape.max_depth, seed=SEED + index),
            bootstrap=index,
        ).trees[0]

    spark = cells.cells.sparkSession
    trees = run_concurrently(
        spark,
        {index: partial(fit_single_tree, index) for index in range(shape.trees)},
        _MAX_CONCURRENT_TREES,
    )
    return cells.model(_build_forest_model(spark, list(trees.values())))


def feature_importances(spark: SparkSession, forest: PipelineModel | None) -> DataFrame:
    """Return each feature's share of variance reduction, averaged over the trees. All are 0 if no tree splits."""
    importances = (
        forest.stages[-1].featureImportances if forest else [0.0] * len(MODEL_FEATURES)
    )
    rows = (
        (name, index + 1, importances[index])
        for index, name in enumerate(MODEL_FEATURES)
    )
    return create_small_dataframe(
        spark, rows, "feature string, position int, importance double"
    )


def _build_forest_model(
    spark: SparkSession, trees: Sequence[DecisionTreeRegressionModel]
) -> RandomForestRegressionModel:
    """Combine trees into a standard forest model, which scores and saves much faster than individual trees.

    PySpark does not wrap this constructor, so it is called on the JVM.
    """
    regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = JavaWrapper._new_java_array(
        [tree._java_obj for tree in trees], regression.DecisionTreeRegressionModel
    )
    java_forest = regression.RandomForestRegressionModel(
        java_trees, trees[0].numFeatures
    )
    # The model averages predictions using the numTrees parameter, not its actual tree count.
    java_forest.set(java_forest.numTrees(), len(trees))
    return RandomForestRegressionModel(java_forest)
