"""Gradient-boosted trees using Spark ML's `GBTRegressor`."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions.draws import SEED
from resaleworks.learners.base import TrainingSets, repartition_examples
from resaleworks.operators.features import FittedPreprocessor
from resaleworks.runtime import CapacityLimiter, run_concurrently, materialize
from resaleworks.schemas import FEATURES

HISTOGRAM_BINS = 64
# Each tree level is a Spark job. Use at least `TARGET_PARTITIONS` partitions per training set,
# unless they would be so small that shuffling histograms dominates task time.
TARGET_PARTITIONS = 8
MIN_PARTITION_ROWS = 12_500
# Each level shuffles histograms all-to-all between tasks, so split a large set into only as many
# partitions as task memory requires.
MAX_PARTITION_ROWS = 400_000
# While fitting, Spark ML caches about 300 bytes per row and reads them at every level, from disk
# if they were evicted. Concurrent fits are therefore limited to this many rows per core.
CACHED_ROWS_PER_CORE = 1_400_000
# At every level, each task receives all trees since the last checkpoint and emits a histogram per
# node. From this depth on, that overhead rivals row processing, so use larger partitions and
# checkpoint more often to truncate the lineage.
DEEP_TREE_DEPTH = 6
DEEP_TREE_PARTITION_ROWS = 250_000
DEEP_TREE_CHECKPOINT_INTERVAL = 5

_CACHE_BUDGET = CapacityLimiter()


@dataclass(frozen=True)
class BoostedModel:
    """A Spark ML tree ensemble trained on `FittedPreprocessor.tree_input` features."""

    family: ClassVar[str] = "boosted"
    prep: FittedPreprocessor
    trees: GBTRegressionModel

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(with_feature_vector(rows, self.prep)).drop("vector")

    def save(self, spark: SparkSession, folder: str) -> dict:
        self.trees.save(f"{folder}/trees")
        return {}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, prep: FittedPreprocessor, saved: dict
    ) -> BoostedModel:
        return cls(prep, GBTRegressionModel.load(f"{folder}/trees"))


def prepare(
    training_sets: TrainingSets, least_task_rows: int = MIN_PARTITION_ROWS
) -> dict[tuple, DataFrame]:
    """Materialize each training set's feature vectors and log labels for reuse across fits."""

    def materialize_vectors(key: tuple) -> DataFrame:
        prep = training_sets.preprocessing[key]
        partition_rows = min(
            max(prep.rows // TARGET_PARTITIONS + 1, least_task_rows), MAX_PARTITION_ROWS
        )
        df = repartition_examples(
            with_feature_vector(training_sets.only(key), prep),
            prep.rows,
            partition_rows,
        )
        return materialize(df.select("vector", F.log1p("label").alias("label")))

    keys = list(training_sets.preprocessing)
    return dict(
        zip(
            keys,
            run_concurrently(
                training_sets.rows.sparkSession, materialize_vectors, keys
            ),
        )
    )


def fit(
    vectors_df: DataFrame,
    prep: FittedPreprocessor,
    rounds: int,
    learning_rate: float,
    depth: int,
    min_leaf_rows: int = 1,
    row_share: float = 1.0,
    feature_share: float = 1.0,
) -> BoostedModel:
    """Fit boosted trees with squared loss, sampling `feature_share` of the features per node."""
    estimator = GBTRegressor(
        featuresCol="vector",
        predictionCol="score",
        maxIter=rounds,
        # Spark fits each tree to twice the residual; halve the step to get the usual learning rate.
        stepSize=learning_rate / 2,
        maxDepth=depth,
        minInstancesPerNode=min_leaf_rows,
        subsamplingRate=row_share,
        featureSubsetStrategy="all" if feature_share == 1 else str(feature_share),
        maxBins=HISTOGRAM_BINS,
        seed=SEED,
    )
    if depth >= DEEP_TREE_DEPTH:
        vectors_df = _repartition_for_deep_trees(vectors_df, prep.rows)
        estimator.setCheckpointInterval(DEEP_TREE_CHECKPOINT_INTERVAL)
    num_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    with _CACHE_BUDGET.taking(prep.rows, num_cores * CACHED_ROWS_PER_CORE):
        return BoostedModel(prep, estimator.fit(vectors_df))


def with_feature_vector(rows: DataFrame, prep: FittedPreprocessor) -> DataFrame:
    """Add the `vector` feature column used by Spark ML tree models."""
    metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
    return rows.select(
        "*", array_to_vector(prep.tree_input()).alias("vector", metadata=metadata)
    )


def _repartition_for_deep_trees(vectors_df: DataFrame, row_count: int) -> DataFrame:
    if vectors_df.rdd.getNumPartitions() <= math.ceil(
        row_count / DEEP_TREE_PARTITION_ROWS
    ):
        return vectors_df
    # The vectors are materialized in a fixed order, so the generated ids are deterministic.
    indexed_df = vectors_df.withColumn("row_id", F.monotonically_increasing_id())
    return materialize(
        repartition_examples(indexed_df, row_count, DEEP_TREE_PARTITION_ROWS).drop(
            "row_id"
        )
    )
