"""Queries over the predictions logged by earlier training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.operators import evaluation
from resaleworks.plans.report import report_logged_runs
from resaleworks.queries.inputs import table, vocabulary
from resaleworks.runtime import materialize, new_scratch_path


def sweep_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return test RMSE, MAE and R squared for each run's candidates, and write them as CSV."""
    metrics_df = materialize(_load_candidate_errors(spark, folder))
    metrics_df.write.csv(
        f"{new_scratch_path(spark, 'sweep')}/model_comparison", header=True
    )
    return metrics_df


def sweep_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each learner's test RMSE by sampling strategy to show whether oversampling helps."""
    return evaluation.rmse_by_sampling(_load_candidate_errors(spark, folder))


def choose_final_model(spark: SparkSession, folder: str) -> DataFrame:
    """Select each run's best candidate and choose between its tuned and default versions."""
    return evaluation.select_best_candidates(
        _load_candidate_errors(spark, folder),
        _load_tuned_predictions(spark, folder, "test"),
    )


def band_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's 80% prediction interval offsets from its out-of-fold residuals."""
    return evaluation.compute_interval_offsets(
        _load_tuned_predictions(spark, folder, "oof")
    )


def approx_band_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the prediction interval offsets in a single pass."""
    return evaluation.approximate_interval_offsets(
        _load_tuned_predictions(spark, folder, "oof")
    )


def band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the empirical coverage of each run's 80% prediction interval on held-out sales."""
    intervals_df = evaluation.add_prediction_intervals(
        _load_tuned_predictions(spark, folder, "test"), band_offsets(spark, folder)
    )
    return evaluation.summarize_interval_coverage(intervals_df)


def mae_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's test MAE per phone family, along with the family's median price."""
    test_df = _load_tuned_predictions(spark, folder, "test", "model")
    return evaluation.compute_mae_by_family(test_df, vocabulary(spark, folder))


def predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points and axis limits, in dollars, of each model's predicted vs. actual chart."""
    return evaluation.prepare_chart_points(
        _load_tuned_predictions(spark, folder, "test")
    )


def comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each run's Markdown report: candidates, error by family, final models."""
    return report_logged_runs(
        table(spark, folder, "sweep_predictions"),
        table(spark, folder, "tuned_predictions"),
        vocabulary(spark, folder),
        new_scratch_path(spark, "report"),
    )


def _load_candidate_errors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.compute_candidate_metrics(
        table(spark, folder, "sweep_predictions")
    )


def _load_tuned_predictions(
    spark: SparkSession, folder: str, split: str, *columns: str
) -> DataFrame:
    predictions_df = table(spark, folder, "tuned_predictions").filter(
        F.col("split") == split
    )
    return evaluation.select_valid_predictions(predictions_df, *columns)
