"""Labelled examples, the train/test split and cross-validation folds.

Splits and folds get exact sizes without ranking or shuffling rows: only the cut points are
computed, and each row is assigned by comparing its ID against them.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleworks.functions.draws import SEED, random_key
from resaleworks.functions.numbers import finite_or_null
from resaleworks.operators.quantiles import compute_cut_points
from resaleworks.runtime import nested_literal, unpivot_columns
from resaleworks.schemas import FEATURES, NUMERICS, TARGETS

TEST_SPLIT_DIVISOR = 5
NUM_FOLDS = 3


def nullify_non_finite_features(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in numeric features with null."""
    double_columns = [
        name for name, dtype in df.dtypes if name in NUMERICS and dtype == "double"
    ]
    return df.withColumns(
        {name: finite_or_null(F.col(name)) for name in double_columns}
    )


def cast_numerics_to_double(df: DataFrame) -> DataFrame:
    """Cast all numeric features to double."""
    return df.withColumns({name: F.col(name).cast("double") for name in NUMERICS})


def build_labelled_examples(sales: DataFrame) -> DataFrame:
    """Unpivot sales into one example (target, row_id, features, label) per valid target value."""
    renamed = nullify_non_finite_features(sales).withColumnsRenamed(
        {v: k for k, v in TARGETS.items()}
    )
    examples = unpivot_columns(
        renamed, ["row_id", *FEATURES], list(TARGETS), "target", "label"
    )
    return examples.filter("label >= 0 AND label < double('inf')")


def with_split(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `split`: 'test' for a random 20% of each target's rows (rounded up), otherwise 'train'."""
    sort_key = random_key(seed, "split", "target", "row_id")
    bucket = _bucket_index(
        examples,
        sort_key,
        {1 / TEST_SPLIT_DIVISOR: lambda size: F.ceil(size / TEST_SPLIT_DIVISOR)},
    )
    return examples.withColumn("split", F.when(bucket == 0, "test").otherwise("train"))


def with_folds(examples: DataFrame, seed: int | None = None) -> DataFrame:
    """Add `fold`: equal-sized folds per target, in row_id order or randomized if `seed` is given.

    Rows with the same row_id, such as a resampled row and its source, stay in the same fold.
    """

    def cumulative_fold_size(fold_count: int, size: Column) -> Column:
        return F.floor(size / NUM_FOLDS) * fold_count + F.least(
            size % NUM_FOLDS, F.lit(fold_count)
        )

    sort_key = (
        F.col("row_id")
        if seed is None
        else random_key(seed, "fold", "target", "row_id")
    )
    cut_specs = {
        n / NUM_FOLDS: partial(cumulative_fold_size, n) for n in range(1, NUM_FOLDS)
    }
    return examples.withColumn("fold", _bucket_index(examples, sort_key, cut_specs))


def outside_each_fold(examples: DataFrame) -> DataFrame:
    """Build each fold's training set by replicating every row for each `fold` except its own."""
    all_folds = nested_literal(list(range(NUM_FOLDS)), "array<int>")
    return examples.withColumn(
        "fold", F.explode(F.array_remove(all_folds, F.col("fold")))
    )


def _bucket_index(
    examples: DataFrame,
    sort_key: Column,
    cut_specs: Mapping[float, Callable[[Column], Column]],
) -> Column:
    """Return a row's bucket index: the number of its target's cut points below its `sort_key`."""
    cuts_by_target = dict(
        compute_cut_points(examples, ["target"], sort_key, cut_specs).collect()
    )
    cut_points = nested_literal(cuts_by_target, "map<string, array<bigint>>")[
        F.col("target")
    ]
    return sum(
        (sort_key > cut_points[index]).cast("int") for index in range(len(cut_specs))
    )
