"""Queries that split, rebalance and encode the modeling rows for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions.vectors import dense_vector
from resaleworks.operators import binning, features, splits
from resaleworks.operators.resampling import Resampler
from resaleworks.queries.inputs import load_examples, load_examples_for_reuse

# Fraction of a row's search radius within which approximate neighbour search probes other cells.
QUICK_SEARCH_THOROUGHNESS = 0.6


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each target's valid sales to an exact, deterministic 80/20 train/test split."""
    return splits.with_split(load_examples(spark, folder)).select(
        "target", "row_id", "split"
    )


def assign_cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each target's valid sales to three equal cross-validation folds in row_id order."""
    return splits.with_folds(load_examples(spark, folder)).select(
        "target", "row_id", "fold"
    )


def target_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales in five equal-width bins per target to show label skew."""
    return binning.histogram(load_examples(spark, folder))


def balance_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned merges of small bins and each bin's row count after oversampling."""
    return binning.BalancePlan.of(load_examples(spark, folder)).to_table(spark)


def oversample_random(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales plus exactly the planned number of duplicates from each minority bin."""
    return Resampler(load_examples(spark, folder)).duplicated()


def approx_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales plus approximately the planned number of duplicates, without a shuffle."""
    return Resampler(load_examples(spark, folder)).roughly_duplicated()


def oversample_jitter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales plus duplicates from minority bins with jittered numeric values."""
    return Resampler(load_examples(spark, folder)).jittered()


def oversample_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    """Add synthetic sales interpolated between minority-bin sales and their nearest neighbours."""
    return Resampler(load_examples_for_reuse(spark, folder)).interpolated()


def same_bin_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact five nearest neighbours of each minority-bin sale within its bin."""
    return Resampler(load_examples_for_reuse(spark, folder)).neighbours()


def approx_same_bin_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours, shuffling fewer rows than the exact search."""
    return Resampler(load_examples_for_reuse(spark, folder)).neighbours(
        QUICK_SEARCH_THOROUGHNESS
    )


def numeric_constants(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric feature's median, scaling statistics and jitter scale per target."""
    return features.compute_numeric_stats(load_examples(spark, folder)).drop("rows")


def approx_impute_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the imputation medians in a single pass."""
    return features.compute_approx_medians(load_examples(spark, folder))


def category_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each target's training categories and their positions in the feature vector."""
    return features.build_category_index(load_examples(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each valid sale as standardized numerics, one-hot categories and a log1p label."""
    examples_df = load_examples(spark, folder)
    keys = ["target"]
    encoded_df = features.encode_by_group(
        examples_df, keys, features.fit_preprocessing(examples_df, keys)
    )
    return encoded_df.select(
        "target",
        "row_id",
        dense_vector().alias("features"),
        F.log1p("label").alias("log_label"),
    )
