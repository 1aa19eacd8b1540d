"""Pre-aggregation of training rows into weighted cells for tree models.

A tree only uses the bin that each feature falls in. Under squared loss, rows with the same combination of
bins (a cell) can be replaced by their count and mean label without changing any split or leaf. Building
the cell table takes two passes, and its size is bounded by the bins regardless of the row count. The
roughly one hundred boosting passes then scan the cells instead of the raw rows.
"""

import math
import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.hashing import bootstrap_weight
from wattshed.operators.statistics import limit_partitions
from wattshed.schema import MODEL_FEATURES
from wattshed.sources.scratch import materialize

NUM_BINS = 32
_BUCKETS_PER_LOG_UNIT = 4096

# Each level of each tree is a Spark job. Tasks with fewer cells than this take longer to start than to run.
_CELLS_PER_TASK = 60_000

# Seed increment for resampling a bootstrap, large enough to avoid colliding with another tree's seed.
_RESAMPLE_SEED_STEP = 2**20


@dataclass(frozen=True)
class TrainingCells:
    """The non-empty cells and the pipeline stages that map a row to its cell.

    Each cell has a row count (``weight``), a mean ``label`` and the ``squared_error`` around that mean.
    ``weight_<n>`` and ``label_<n>`` hold the weight and mean label for bootstrap sample ``n``.
    """

    cells: DataFrame
    binning: Transformer
    assembler: Transformer
    rows: int

    def unexplained_variance(self) -> float:
        """Return the within-cell variance. A model's row-level MSE is its cell-level MSE plus this value."""
        return self.cells.agg(F.sum("squared_error")).first()[0] / self.rows

    def grow(self, estimator: Estimator, bootstrap: int | None = None) -> Model:
        """Fit a tree estimator on the cells of the full training set or of one bootstrap sample."""
        weight, label = (
            name if bootstrap is None else f"{name}_{bootstrap}"
            for name in ("weight", "label")
        )
        # Bucketizer marks its output as categorical. Clear the metadata so that splits respect the bin order.
        assembled = self.assembler.transform(
            self.cells.filter(F.col(weight) > 0)
        ).withMetadata("features", {})
        # Leave headroom in maxBins so that the estimator tries every bin boundary and merges no bins.
        return estimator.setParams(
            weightCol=weight, labelCol=label, maxBins=2 * NUM_BINS
        ).fit(assembled)

    def model(self, fitted_model: Model) -> PipelineModel:
        """Wrap a model fitted on the cells in a pipeline that accepts raw features."""
        return PipelineModel([self.binning, self.assembler, fitted_model])


def aggregate_cells(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES, bootstraps: int = 0
) -> TrainingCells | None:
    """Bin each feature by quantile and aggregate the rows by cell. Return None if the input is empty.

    Empty bootstrap samples are resampled with a new seed.
    """
    train = limit_partitions(train)
    quantiles = _compute_quantiles(train, features)
    if not quantiles:
        return None
    bin_columns = [f"{name}_bin" for name in features]
    bucketizer = Bucketizer(
        splitsArray=[compute_bin_edges(cuts) for cuts in quantiles],
        inputCols=features,
        outputCols=bin_columns,
    )
    by_cell = bucketizer.transform(train).groupBy(*bin_columns)
    seeds = list(range(bootstraps))
    empty_samples = None
    while empty_samples != []:
        cells = by_cell.agg(
            F.count("*").alias("weight"),
            F.avg("label").alias("label"),
            (F.var_pop("label") * F.count("*")).alias("squared_error"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            *(
                column
                for index, seed in enumerate(seeds)
                for column in _bootstrap_aggregates(index, seed)
            ),
        )
        materialized = materialize(cells, "cells")
        total_exprs = (
            "count(*)",
            "sum(weight)",
            *(f"sum(weight_{index})" for index in range(bootstraps)),
        )
        num_cells, num_rows, *sample_sizes = materialized.selectExpr(
            *total_exprs
        ).first()
        empty_samples = [index for index, size in enumerate(sample_sizes) if not size]
        for index in empty_samples:
            seeds[index] += _RESAMPLE_SEED_STEP
    # Floating-point rounding breaks ties between splits of equal gain, so keep the summation order deterministic.
    num_tasks = math.ceil(num_cells / _CELLS_PER_TASK)
    clamped_labels = {
        f"label_{n}": F.expr(f"least(greatest(label_{n}, low), high)")
        for n in range(bootstraps)
    }
    sorted_cells = (
        materialized.repartition(num_tasks, *bin_columns)
        .sortWithinPartitions(*bin_columns)
        .withColumns(clamped_labels)
    )
    coalesced = materialize(sorted_cells, "cells").coalesce(num_tasks)
    return TrainingCells(
        coalesced,
        bucketizer,
        VectorAssembler(inputCols=bin_columns, outputCol="features"),
        num_rows,
    )


def _compute_quantiles(train: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Return each feature's quantiles within 0.03 percent relative error, or an empty list for empty input.

    Uses a histogram with fixed logarithmic buckets. Unlike a quantile sketch, it is independent of data layout.
    """
    value = F.col("value")
    exploded = F.posexplode(F.array(*(F.col(name).cast("double") for name in features)))
    values = train.select(exploded.alias("feature", "value"))
    buckets = values.groupBy(
        "feature", F.signum(value), F.ceil(F.log(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )
    feature_window = Window.partitionBy("feature")
    cumulative = F.sum("rows").over(feature_window.orderBy("top"))
    total = F.sum("rows").over(feature_window)
    end_bin, start_bin = (
        F.least(F.floor(n * NUM_BINS / total), F.lit(NUM_BINS - 1))
        for n in (cumulative, cumulative - F.col("rows"))
    )
    histogram = buckets.agg(
        F.count("*").alias("rows"), F.max(value).alias("top")
    ).withColumn("cuts", end_bin - start_bin)
    cut_points = sorted(
        histogram.filter("cuts > 0").select("feature", "top", "cuts").collect()
    )
    feature_ids = range(len(features)) if cut_points else ()
    return [
        [
            edge
            for feature_id, edge, cuts in cut_points
            if feature_id == i
            for _ in range(cuts)
        ]
        for i in feature_ids
    ]


def _bootstrap_aggregates(index: int, seed: int) -> tuple[Column, Column]:
    """Build the weight and mean label aggregates for one bootstrap sample.

    Row weights are computed inside the aggregates because Spark generates a separate method for each aggregate.
    In a projection, twenty of them would produce one method too large for the JVM to compile. Labels are rounded
    to single precision so that their double-precision sums are exact and independent of row order.
    """
    row_weight = bootstrap_weight("draw", seed)
    weight = F.sum(row_weight)
    label_sum = F.sum(row_weight * F.col("label").cast("float").cast("double"))
    return weight.alias(f"weight_{index}"), F.try_divide(label_sum, weight).alias(
        f"label_{index}"
    )


def compute_bin_edges(quantiles: Sequence[float]) -> list[float]:
    """Return bin edges with the quantiles as inclusive upper bounds. A repeated quantile value gets its own bin.

    No finite value falls in bin 0, since MLlib treats 0 as absent and only estimates its weight.
    """
    upper_edges = {math.nextafter(value, math.inf) for value in quantiles}
    # Bucketizer sorts -0.0 below 0.0, but both must fall in the same bin.
    lower_edges = {
        value or -0.0 for value, count in Counter(quantiles).items() if count > 1
    }
    return sorted(
        {-math.inf, -sys.float_info.max, *lower_edges, *upper_edges, math.inf}
    )
