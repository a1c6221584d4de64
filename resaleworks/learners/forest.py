"""Random forest regression with deep trees, built on Spark ML's `RandomForestRegressor`.

Spark ML collects a model on one machine, and a tree with single-row leaves has more nodes than
training rows. To bound memory, the forest is fitted in separately seeded groups of trees, each
saved to shared storage and then released. Every tree draws its own bootstrap sample from all rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import ClassVar

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions.draws import SEED
from resaleworks.learners import boosted
from resaleworks.learners.base import TrainingSets
from resaleworks.operators.features import FittedPreprocessor
from resaleworks.runtime import (
    CapacityLimiter,
    run_concurrently,
    materialize,
    new_scratch_path,
)

# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30
# Large enough to give every phone model its own bin.
HISTOGRAM_BINS = 40
MAX_CONCURRENT_GROUPS = 4
# A group is held entirely in memory and repeatedly sent to tasks during training, so its tree
# count is capped to keep the worst-case number of leaves within this limit.
MAX_LEAVES_PER_GROUP = 1_250_000
# Leaf limit for all groups being trained concurrently, across all forests.
MAX_CONCURRENT_LEAVES = 8 * MAX_LEAVES_PER_GROUP

_MEMORY_BUDGET = CapacityLimiter()


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest: paths to its saved tree groups, total tree count and label range."""

    family: ClassVar[str] = "forest"
    prep: FittedPreprocessor
    groups: Sequence[str]
    trees: int
    score_range: Sequence[float]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Score rows with one map pass per batch of tree groups, without a shuffle."""
        scored_df = boosted.with_feature_vector(rows, self.prep).withColumn(
            "score", F.lit(0.0)
        )
        for batch_index, paths in enumerate(
            batched(self.groups, MAX_CONCURRENT_GROUPS)
        ):
            scored_df = materialize(scored_df) if batch_index else scored_df
            for model in run_concurrently(
                rows.sparkSession, RandomForestRegressionModel.load, paths
            ):
                total = F.col("score") + F.col("group_mean") * (
                    model.getNumTrees / self.trees
                )
                scored_df = (
                    model.transform(scored_df)
                    .withColumn("score", total)
                    .drop("group_mean")
                )
        min_score, max_score = map(F.lit, self.score_range)
        return scored_df.withColumn(
            "score", F.least(F.greatest("score", min_score), max_score)
        ).drop("vector")

    def save(self, spark: SparkSession, folder: str) -> dict:
        def copy_group(index: int) -> None:
            RandomForestRegressionModel.load(self.groups[index]).save(
                f"{folder}/group-{index}"
            )

        for indices in batched(range(len(self.groups)), MAX_CONCURRENT_GROUPS):
            run_concurrently(spark, copy_group, indices)
        return {
            "groups": len(self.groups),
            "trees": self.trees,
            "score_range": self.score_range,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, prep: FittedPreprocessor, saved: dict
    ) -> ForestModel:
        group_paths = [f"{folder}/group-{index}" for index in range(saved["groups"])]
        return cls(prep, group_paths, saved["trees"], saved["score_range"])


def prepare(training_sets: TrainingSets) -> dict[tuple, DataFrame]:
    """Build the same feature vectors as for boosted trees, in as few partitions as memory allows.

    Every task sends a histogram for every node, regardless of how few of its rows reach that node.
    """
    return boosted.prepare(training_sets, least_task_rows=boosted.MAX_PARTITION_ROWS)


def fit(
    train_df: DataFrame,
    prep: FittedPreprocessor,
    trees: int,
    group_trees: int,
    depth: int | None = None,
    min_leaf_rows: int = 1,
    feature_share: float = 1.0,
) -> ForestModel:
    """Fit `trees` trees in groups of up to `group_trees`. `depth=None` uses `MAX_DEPTH`."""
    spark = train_df.sparkSession
    rng = random.Random(SEED)
    scratch_dir = new_scratch_path(spark, "forest")
    max_tree_leaves = min(
        math.ceil(prep.rows / min_leaf_rows), 2 ** (depth or MAX_DEPTH)
    )
    group_trees = min(group_trees, max(MAX_LEAVES_PER_GROUP // max_tree_leaves, 1))

    def fit_group(group_spec: tuple[int, int]) -> str:
        num_trees, seed = group_spec
        estimator = RandomForestRegressor(
            featuresCol="vector",
            predictionCol="group_mean",
            numTrees=num_trees,
            maxDepth=depth or MAX_DEPTH,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="all" if feature_share == 1 else str(feature_share),
            maxBins=HISTOGRAM_BINS,
            cacheNodeIds=True,
            seed=seed,
        )
        with _MEMORY_BUDGET.taking(num_trees * max_tree_leaves, MAX_CONCURRENT_LEAVES):
            estimator.fit(train_df).save(f"{scratch_dir}/{seed}")
        return f"{scratch_dir}/{seed}"

    group_specs = [
        (len(group), rng.getrandbits(62))
        for group in batched(range(trees), group_trees)
    ]
    group_paths = []
    for batch in batched(group_specs, MAX_CONCURRENT_GROUPS):
        group_paths += run_concurrently(spark, fit_group, batch)
    # Tighten the bounds by a few ULPs so rounding in the conversion to dollars stays in range.
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    margin = min(4 * math.ulp(max_label), (max_label - min_label) / 2)
    return ForestModel(
        prep, group_paths, trees, [min_label + margin, max_label - margin]
    )
