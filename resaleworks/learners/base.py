"""Training data containers and the model interface shared by all learners."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions.draws import SEED, random_key
from resaleworks.operators.features import FittedPreprocessor, fit_preprocessing


class Model(Protocol):
    """A fitted regressor together with its preprocessing."""

    family: ClassVar[str]
    prep: FittedPreprocessor

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add `score`, the predicted ln(1 + label), to rows that have the feature columns."""

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write large artifacts under `folder` and return the remaining state as a JSON object."""

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, prep: FittedPreprocessor, saved: dict
    ) -> Model:
        """Load a model written by `save`."""


@dataclass(frozen=True)
class TrainingSets:
    """Multiple training sets in one DataFrame, keyed by columns such as target and fold."""

    rows: DataFrame
    keys: Sequence[str]
    preprocessing: Mapping[tuple, FittedPreprocessor]

    @classmethod
    def of(
        cls, examples_df: DataFrame, keys: Sequence[str] = ("target",)
    ) -> TrainingSets:
        """Fit each set's preprocessor. `examples_df` is reused, so it should be cheap to scan."""
        return cls(examples_df, keys, fit_preprocessing(examples_df, keys))

    def only(self, key: tuple) -> DataFrame:
        """Return the rows of the training set identified by `key`."""
        return filter_by_values(self.rows, dict(zip(self.keys, key)))


def repartition_examples(
    df: DataFrame, row_count: int, partition_rows: int
) -> DataFrame:
    """Deterministically shuffle `row_count` examples into partitions of about `partition_rows`.

    The result is independent of input layout and cluster size, which keeps fits reproducible.
    """
    keyed_df = df.withColumn("place", random_key(SEED, "shard", "label", "row_id"))
    partitioned_df = keyed_df.repartition(
        math.ceil(row_count / partition_rows), "place"
    )
    return partitioned_df.sortWithinPartitions("place").drop("place")


def filter_by_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Return the rows that match every column-value pair in `values`."""
    for column, value in values.items():
        df = df.filter(F.col(column) == value)
    return df
