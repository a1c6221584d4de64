"""Queries for release validation, request validation and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.learners.catalog import Candidate
from resaleworks.operators import parity, scoring
from resaleworks.operators.cleaning import clean_listings
from resaleworks.operators.releases import Releases, vector_positions
from resaleworks.operators.requests import accepted_requests
from resaleworks.plans import score, train
from resaleworks.plans.end_to_end import PricingPipeline
from resaleworks.plans.export import export, load_export
from resaleworks.queries.inputs import (
    AS_OF,
    read_active_history,
    load_cleaning_rules,
    releases,
    table,
    vocabulary,
)
from resaleworks.runtime import new_scratch_path
from resaleworks.schemas import FEATURES
from resaleworks.sources.models import ModelSet
from resaleworks.sources.releases import read_release_files, parse_trained_targets


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's validation status and invalid fields; quarantine rejected requests."""
    requests_df = table(spark, folder, "price_requests")
    output_dir = new_scratch_path(spark, "score")
    validated_df = score.screen(requests_df, output_dir, vocabulary(spark, folder))
    return validated_df.select("request_id", "accepted", "errors")


def fill_request_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed features of each valid request, with defaults for missing fields."""
    return _load_accepted_requests(spark, folder).select("request_id", *FEATURES)


def release_constants(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten serving documents into vector positions with preprocessing constants and weights."""
    return vector_positions(table(spark, folder, "model_releases"))


def release_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the learner, hyperparameters and test metrics for each release and target."""
    params_expr = "array_sort(transform(map_entries(best_params), p -> concat(p.key, '=', p.value)))"
    return parse_trained_targets(table(spark, folder, "model_releases")).selectExpr(
        "release_id",
        "target",
        "trained_on",
        "n_rows",
        "learner",
        "sampling",
        f"{params_expr} AS params",
        "rmse",
        "mae",
        "r2",
        "p10",
        "p90",
        "coverage",
        "n_train",
        "n_test",
        "exported",
    )


def request_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build each valid request's feature vector from its release's exported constants."""
    return scoring.request_vectors(
        _load_accepted_requests(spark, folder), releases(spark, folder)
    )


def unseen_request_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find request categories that were absent from the requested release's training data."""
    return scoring.unseen_categories(
        _load_accepted_requests(spark, folder), releases(spark, folder)
    )


def parity_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Create parity cases by scoring 25 random sales with the latest release."""
    return parity.record_newest(
        table(spark, folder, "modeling_rows"), releases(spark, folder)
    )


def parity_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every release's parity cases and measure drift from the recorded predictions."""
    return parity.replay(releases(spark, folder))


def parity_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check each release's parity cases at 0.5% tolerance and flag the latest passing release."""
    return parity.verdicts(releases(spark, folder)).drop("trained_on")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's status, predictions and 80% intervals using its requested release."""
    return score.score_by_own_release(
        table(spark, folder, "price_requests"),
        releases(spark, folder),
        new_scratch_path(spark, "score"),
        vocabulary(spark, folder),
    )


def score_with_gated_release(spark: SparkSession, folder: str) -> DataFrame:
    """Score all valid requests with the latest release that passes its parity check."""
    return score.score_by_current_release(
        table(spark, folder, "price_requests"),
        releases(spark, folder),
        new_scratch_path(spark, "score"),
        vocabulary(spark, folder),
    ).answers


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload boosted models with prediction intervals; score valid requests."""
    output_dir = new_scratch_path(spark, "score")
    sales_df = table(spark, folder, "modeling_rows")
    models = train.train_calibrated(sales_df, Candidate.of("boosted"), AS_OF.date())
    models.save(spark, f"{output_dir}/models")
    return score.score_by_models(
        table(spark, folder, "price_requests"),
        ModelSet.load(spark, f"{output_dir}/models"),
        output_dir,
        vocabulary(spark, folder),
    )


def export_serving_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Train ridge models on all sales, export a serving document, reload it and check parity."""
    sales_df = table(spark, folder, "modeling_rows")
    output_dir = new_scratch_path(spark, "export")
    train.train_one(sales_df, Candidate.of("ridge"), AS_OF.date()).save(
        spark, f"{output_dir}/models"
    )
    export(
        f"{output_dir}/models",
        sales_df,
        f"{output_dir}/serving",
        vocabulary(spark, folder),
    )
    exported = Releases(read_release_files(spark, [f"{output_dir}/serving"]))
    parity.require_no_drift(parity.replay(exported), "The new export")
    target_summary_df = exported.targets.select(
        "target", "band_log_offsets.*", F.size("parity").alias("cases")
    )
    return (
        vector_positions(exported.table)
        .drop("release_id")
        .join(target_summary_df, "target")
    )


def score_with_checked_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export non-linear models and verify their parity cases before scoring valid requests."""
    sales_df = table(spark, folder, "modeling_rows")
    output_dir = new_scratch_path(spark, "export")
    train.train_one(sales_df, Candidate.of("neural_net"), AS_OF.date()).save(
        spark, f"{output_dir}/models"
    )
    export(
        f"{output_dir}/models",
        sales_df,
        f"{output_dir}/serving",
        vocabulary(spark, folder),
    )
    models, vocab = load_export(spark, f"{output_dir}/serving")
    return score.score_by_models(
        table(spark, folder, "price_requests"), models, output_dir, vocab
    )


def appraise_active_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Label active listings as priced below, within or above the current release's 80% interval."""
    listings_df = clean_listings(
        read_active_history(spark, folder), load_cleaning_rules(spark, folder)
    )
    all_releases = releases(spark, folder)
    release_id, _ = parity.current_release(all_releases)
    return scoring.appraise(listings_df, all_releases, release_id)


def release_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each release's error and interval coverage on sales made while it was the latest."""
    return scoring.backtest(
        table(spark, folder, "modeling_rows"), releases(spark, folder)
    )


def pages_to_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Run end to end: extract and clean listings, train ridge models and score valid requests."""
    return PricingPipeline(
        table(spark, folder, "search_pages"),
        table(spark, folder, "price_requests"),
        new_scratch_path(spark, "pages-to-prices"),
        load_cleaning_rules(spark, folder),
    ).run()


def _load_accepted_requests(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_requests(
        table(spark, folder, "price_requests"), vocabulary(spark, folder)
    )
