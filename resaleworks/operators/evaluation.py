"""Model evaluation: error metrics, rankings, prediction intervals and chart data.

Prediction rows contain `actual` and `predicted` in dollars. `by` lists the grouping columns that
identify a model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resaleworks.functions.numbers import (
    clip_at_zero,
    apply_log_offset,
    is_finite,
    log_residual,
)
from resaleworks.functions.titles import model_family
from resaleworks.operators.quantiles import compute_exact_quantiles
from resaleworks.operators.resampling import SAMPLINGS
from resaleworks.runtime import broadcast_if_small, nested_literal, materialize
from resaleworks.vocabulary import Vocabulary

RUN_KEY = ("run_id", "target")
CANDIDATE_KEY = (*RUN_KEY, "learner", "sampling")
# Residual quantiles that bound an 80% prediction interval.
INTERVAL_QUANTILES = {"p10": 0.1, "p90": 0.9}
# Errors that are equal when rounded to this many decimal places are treated as tied.
TIE_DECIMALS = 6


def select_valid_predictions(predictions_df: DataFrame, *columns: str) -> DataFrame:
    """Select the distinct logged predictions with finite values, with their key and `columns`."""
    is_valid = is_finite(F.col("actual")) & is_finite(F.col("predicted"))
    return (
        predictions_df.filter(is_valid)
        .select(*RUN_KEY, "sale_id", "actual", "predicted", *columns)
        .distinct()
    )


def compute_error_metrics(
    predictions_df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute n, RMSE, MAE and R squared (null for a constant label) in one aggregation."""
    mse_sql = "avg((predicted - actual) * (predicted - actual))"
    unexplained_ratio_sql = f"try_divide({mse_sql}, var_pop(actual))"
    return predictions_df.groupBy(*by).agg(
        *aggregates,
        F.expr("count(*) AS n"),
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.expr("avg(abs(predicted - actual)) AS mae"),
        F.expr(
            f"if(min(actual) < max(actual), 1 - {unexplained_ratio_sql}, NULL) AS r2"
        ),
    )


def compute_candidate_metrics(sweep_predictions_df: DataFrame) -> DataFrame:
    """Compute test metrics for each learner and sampling strategy in each logged run."""
    valid_df = select_valid_predictions(
        sweep_predictions_df, "learner", "sampling", "fit_no"
    )
    return compute_error_metrics(
        valid_df, CANDIDATE_KEY, F.min("fit_no").alias("fit_no")
    )


def rmse_by_sampling(
    candidates_df: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Pivot RMSE by sampling strategy into one row per learner, with its rank in `place`."""
    rmse_cols = {sampling: f"rmse_{sampling}" for sampling in SAMPLINGS}
    rank_window = Window.partitionBy(*by).orderBy(
        F.round("best_rmse", TIE_DECIMALS), "learner"
    )
    return (
        candidates_df.filter(F.col("sampling").isin(*SAMPLINGS))
        .groupBy(*by, "learner")
        .pivot("sampling", list(SAMPLINGS))
        .agg(F.min("rmse"))
        .withColumnsRenamed(rmse_cols)
        .withColumn("best_rmse", F.least(*rmse_cols.values()))
        .withColumn("place", F.row_number().over(rank_window))
    )


def select_best_candidates(
    candidates_df: DataFrame, tuned_test_df: DataFrame
) -> DataFrame:
    """Select each run's best candidate, keeping the tuned version if its RMSE is no worse."""
    sort_key = F.struct(F.round("rmse", TIE_DECIMALS), "fit_no", "learner", "sampling")
    best_candidate = F.min_by(
        F.struct("learner", "sampling", F.col("rmse").alias("default_rmse")), sort_key
    )
    tuned_df = compute_error_metrics(tuned_test_df, RUN_KEY).select(
        *RUN_KEY, F.col("rmse").alias("tuned_rmse")
    )
    use_tuned = F.round("tuned_rmse", TIE_DECIMALS) <= F.round(
        "default_rmse", TIE_DECIMALS
    )
    return (
        candidates_df.groupBy(*RUN_KEY)
        .agg(best_candidate.alias("winner"))
        .select(*RUN_KEY, "winner.*")
        .join(tuned_df, list(RUN_KEY), "left")
        .withColumn("kept", F.when(use_tuned, "tuned").otherwise("default"))
        .withColumn(
            "final_rmse", F.expr("if(kept = 'tuned', tuned_rmse, default_rmse)")
        )
    )


def compute_interval_offsets(
    out_of_fold_df: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute the exact 10th and 90th percentiles of the log-scale residuals."""
    residuals_df = materialize(_compute_residuals(out_of_fold_df, by))
    quantiles = {
        name: ("residual", probability)
        for name, probability in INTERVAL_QUANTILES.items()
    }
    return compute_exact_quantiles(residuals_df, by, quantiles, F.count("*").alias("n"))


def approximate_interval_offsets(
    out_of_fold_df: DataFrame, by: Sequence[str] = RUN_KEY, accuracy: int = 10_000
) -> DataFrame:
    """Approximate `compute_interval_offsets` in one pass (relative rank error <= 1/accuracy)."""
    quantiles = F.percentile_approx(
        "residual", list(INTERVAL_QUANTILES.values()), accuracy
    )
    offsets = [
        quantiles[index].alias(name) for index, name in enumerate(INTERVAL_QUANTILES)
    ]
    return (
        _compute_residuals(out_of_fold_df, by)
        .groupBy(*by)
        .agg(F.count("*").alias("n"), *offsets)
    )


def add_prediction_intervals(
    predictions_df: DataFrame, offsets_df: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Add offsets and unclipped interval bounds to each prediction; null if no offsets match."""
    lookup_df = broadcast_if_small(
        materialize(offsets_df.select(*by, *INTERVAL_QUANTILES))
    )
    return predictions_df.join(lookup_df, list(by), "left").withColumns(
        {
            "band_low": apply_log_offset(F.col("predicted"), F.col("p10")),
            "band_high": apply_log_offset(F.col("predicted"), F.col("p90")),
        }
    )


def coverage_rate() -> Column:
    """Aggregate `add_prediction_intervals` output into a coverage rate, with inclusive bounds."""
    return F.expr("avg(int(actual >= band_low AND actual <= band_high)) AS coverage")


def summarize_interval_coverage(
    intervals_df: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Count actuals below, inside and above the intervals from `add_prediction_intervals`."""
    return intervals_df.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(int(actual < band_low)) AS below"),
        F.expr("sum(int(actual >= band_low AND actual <= band_high)) AS inside"),
        F.expr("sum(int(actual > band_high)) AS above"),
        coverage_rate(),
        F.expr("avg(band_high - band_low) AS mean_width"),
    )


def compute_mae_by_family(
    predictions_df: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute MAE and median price per known phone family, as overall MAE hides weak families."""
    family_order = {}
    for position, model in enumerate(vocabulary.model, start=1):
        family_order.setdefault(model.split()[0], position)
    family = model_family(F.col("model"))
    family_df = predictions_df.select(
        *by, family.alias("family"), "actual", "predicted"
    )
    return compute_exact_quantiles(
        materialize(family_df).filter(F.col("family").isin(list(family_order))),
        [*by, "family"],
        {"median_actual": ("actual", 0.5)},
        nested_literal(family_order, "map<string, int>")[F.col("family")].alias(
            "family_ord"
        ),
        F.expr("count(*) AS n"),
        F.expr("round(avg(abs(predicted - actual)), 2) AS mae"),
    )


def prepare_chart_points(
    predictions_df: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Clip predictions at 0 and add chart axis limits, using a log scale if all values are > 0."""
    points_df = materialize(
        predictions_df.withColumn("predicted", clip_at_zero(F.col("predicted")))
    )
    ranges_df = points_df.groupBy(*by).agg(
        F.expr("min(least(actual, predicted)) AS low"),
        F.expr("max(greatest(actual, predicted)) AS high"),
    )
    axes_df = ranges_df.selectExpr(
        *by,
        "low > 0 AS log_axes",
        "if(low > 0, 0.9D * low, 0D) AS axis_low",
        "if(low > 0, 1.1D, 1.05D) * high AS axis_high",
    )
    return points_df.join(broadcast_if_small(materialize(axes_df)), list(by))


def _compute_residuals(out_of_fold_df: DataFrame, by: Sequence[str]) -> DataFrame:
    residual = log_residual(F.col("actual"), F.col("predicted"))
    return out_of_fold_df.filter("actual >= 0").select(*by, residual.alias("residual"))
