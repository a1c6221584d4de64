"""Feature preprocessing: fit parameters on training data and encode rows as model input."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resaleworks.functions.numbers import round_statistic
from resaleworks.functions.vectors import (
    ENCODER_SCHEMA,
    SCALING_FIELDS,
    impute_median_sql,
    sparse_vector,
)
from resaleworks.operators.quantiles import compute_exact_quantiles
from resaleworks.operators.splits import cast_numerics_to_double
from resaleworks.runtime import (
    collect_bounded,
    with_columns_evaluated_once,
    run_concurrently,
    nested_literal,
    unpivot_columns,
    lookup_literal,
)
from resaleworks.schemas import CATEGORICALS, NUMERICS

# Jitter noise scale, as a fraction of a column's standard deviation.
NOISE_FRACTION = 0.05
# A model stores one value per category. Cardinality too high for one machine indicates an ID
# column, so fitting fails with a clear error instead of running out of memory.
MAX_COLLECTED_ROWS = 5_000_000


@dataclass(frozen=True)
class FittedPreprocessor:
    """Preprocessing parameters fitted on one training set before model training.

    Numeric parameters are in NUMERICS order. `category_labels` holds the mean log label for each
    of the `categories`, and `mean_label` is the mean log label over all `rows`.
    """

    rows: int
    impute_median: Sequence[float]
    scale_mean: Sequence[float]
    scale_std: Sequence[float]
    categories: Mapping[str, Sequence[str]]
    category_labels: Mapping[str, Sequence[float]]
    mean_label: float

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(NUMERICS) + sum(map(len, self.categories.values()))

    def document(self) -> dict:
        """Return the fitted parameters in the serving document format."""
        return {
            "numeric": NUMERICS,
            "categorical": CATEGORICALS,
            "impute_median": self.impute_median,
            "scale_mean": self.scale_mean,
            "scale_std": self.scale_std,
            "categories": self.categories,
        }

    def encoder(self) -> dict:
        """Return the fitted parameters as a value matching ENCODER_SCHEMA."""
        positions = itertools.count(len(NUMERICS))
        return {
            **{field: getattr(self, field) for field in SCALING_FIELDS},
            **{
                name: dict(zip(self.categories[name], positions))
                for name in CATEGORICALS
            },
            "listed": list(range(len(NUMERICS))),
            "category_count": self.width - len(NUMERICS),
        }

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add `encoder` and the sparse `vector` to any DataFrame that has the feature columns."""
        return encode_by_group(rows, [], {(): self})

    def tree_input(self) -> Column:
        """Build a feature array of imputed numerics and target-encoded categoricals.

        Under squared loss, the optimal binary split of categories is a threshold on their mean
        label. Categories unseen in training fall back to the global mean.
        """
        numerics = [
            F.expr(impute_median_sql(name, f"{median!r}D"))
            for name, median in zip(NUMERICS, self.impute_median)
        ]

        def target_encode(name: str) -> Column:
            position = F.array_position(
                nested_literal(self.categories[name], "array<string>"), F.col(name)
            )
            means = nested_literal(
                [self.mean_label, *self.category_labels[name]], "array<double>"
            )
            return means[F.zeroifnull(position)]

        return F.array(*numerics, *map(target_encode, CATEGORICALS))


def compute_numeric_stats(
    examples_df: DataFrame, keys: Sequence[str] = ("target",)
) -> DataFrame:
    """Compute each numeric's exact median and post-imputation mean and stddev per training set.

    The imputed column's moments are derived from those of the non-null values, avoiding a pass.
    """
    stats_template = """
        count({0}) AS present, avg({0}) AS mean, var_pop({0}) AS variance,
        stddev_samp({0}) AS sample_deviation, min({0}) < max({0}) AS varies
    """
    medians = {f"{name}_median": (name, 0.5) for name in NUMERICS}
    aggregates = F.expr("count(*) AS rows"), _aggregate_numeric_features(stats_template)
    observed_stats_df = (
        compute_exact_quantiles(
            cast_numerics_to_double(examples_df), keys, medians, *aggregates
        )
        .selectExpr("*", "posexplode(per_numeric) AS (at, own)")
        .selectExpr(
            *keys, "rows", "own.*", f"array({', '.join(medians)})[at] AS median"
        )
    )
    stats_df = observed_stats_df.fillna(0.0).withColumn(
        "gap_share", F.expr("(rows - present) / rows")
    )
    return stats_df.selectExpr(
        *keys,
        "feature",
        "rows",
        "rows - present AS missing",
        "median AS impute_median",
        "if(varies, mean + gap_share * (median - mean), median) AS scale_mean",
        """if(varies, sqrt(present / rows * (variance + gap_share * pow(median - mean, 2))), 1)
           AS scale_std""",
        f"if(present > 1, {NOISE_FRACTION}D * sample_deviation, NULL) AS noise_scale",
    )


def compute_approx_medians(examples_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each numeric's median per target in one pass (relative rank error <= 1/accuracy)."""
    stats_template = (
        f"count({{0}}) AS n, percentile_approx({{0}}, 0.5, {accuracy}) AS approx_median"
    )
    stats_df = (
        cast_numerics_to_double(examples_df)
        .groupBy("target")
        .agg(_aggregate_numeric_features(stats_template))
    )
    return stats_df.select("target", F.inline("per_numeric"))


def build_category_index(examples_df: DataFrame) -> DataFrame:
    """Return each target's observed categories with their vector positions and row counts."""
    feature_order = F.array_position(
        nested_literal(CATEGORICALS, "array<string>"), F.col("feature")
    )
    position_window = Window.partitionBy("target").orderBy(feature_order, "category")
    position = F.row_number().over(position_window) + (len(NUMERICS) - 1)
    return _compute_category_stats(examples_df, ["target"]).select(
        "target", "feature", "category", position.alias("position"), "n"
    )


def fit_preprocessing(
    examples_df: DataFrame, keys: Sequence[str]
) -> dict[tuple, FittedPreprocessor]:
    """Fit a preprocessor per training set, grouped by `keys`, in shared passes over the data."""
    numeric_stats = defaultdict(dict)
    category_stats = defaultdict(list)
    numeric_rows, category_rows = run_concurrently(
        examples_df.sparkSession,
        lambda stats_df: collect_bounded(stats_df, MAX_COLLECTED_ROWS, "categories"),
        [
            compute_numeric_stats(examples_df, keys),
            _compute_category_stats(examples_df, keys),
        ],
    )
    for row in numeric_rows:
        numeric_stats[row[: len(keys)]][row.feature] = row
    for row in sorted(category_rows, key=lambda row: row.category):
        category_stats[row[: len(keys)], row.feature].append(row)

    def build_preprocessor(key: tuple) -> FittedPreprocessor:
        numerics = [numeric_stats[key][name] for name in NUMERICS]
        categories = {name: category_stats[key, name] for name in CATEGORICALS}
        label_sum = sum(row.n * row.mean_label for row in categories[CATEGORICALS[0]])
        return FittedPreprocessor(
            rows=numerics[0].rows,
            impute_median=[row.impute_median for row in numerics],
            scale_mean=[row.scale_mean for row in numerics],
            scale_std=[row.scale_std for row in numerics],
            categories={
                name: [row.category for row in categories[name]] for name in categories
            },
            category_labels={
                name: [round_statistic(row.mean_label) for row in categories[name]]
                for name in categories
            },
            mean_label=round_statistic(label_sum / numerics[0].rows),
        )

    return {key: build_preprocessor(key) for key in sorted(numeric_stats)}


def encode_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    preprocessors: Mapping[tuple, FittedPreprocessor],
) -> DataFrame:
    """Encode like `FittedPreprocessor.encode`, using the preprocessor for each row's group."""
    encoder = lookup_literal(
        {key: prep.encoder() for key, prep in preprocessors.items()},
        keys,
        ENCODER_SCHEMA,
    )
    return with_columns_evaluated_once(
        rows.withColumn("encoder", encoder), {"vector": sparse_vector()}
    )


def _aggregate_numeric_features(stats_template: str) -> Column:
    """Aggregate into an array with one struct per numeric; {0} in the SQL is the column name."""
    structs = ", ".join(
        f"struct('{name}' AS feature, {stats_template.format(name)})"
        for name in NUMERICS
    )
    return F.expr(f"array({structs}) AS per_numeric")


def _compute_category_stats(examples_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    log_label_df = examples_df.withColumn("log_label", F.log1p("label"))
    return (
        unpivot_columns(
            log_label_df, [*keys, "log_label"], CATEGORICALS, "feature", "category"
        )
        .filter("category IS NOT NULL")
        .groupBy(*keys, "feature", "category")
        .agg(F.count("*").alias("n"), F.avg("log_label").alias("mean_label"))
    )
