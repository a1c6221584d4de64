"""Concurrent model fitting, prediction and cross-validation."""

from __future__ import annotations

import statistics
import time
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from types import ModuleType

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from resaleworks.learners.base import Model, TrainingSets, filter_by_values
from resaleworks.learners.catalog import Candidate
from resaleworks.learners.ridge import LinearModel, score_linear_models
from resaleworks.operators.evaluation import compute_error_metrics
from resaleworks.operators.splits import NUM_FOLDS, outside_each_fold
from resaleworks.runtime import run_concurrently, nested_literal
from resaleworks.schemas import TARGETS

# Candidates to fit, keyed by target name.
CandidatesByTarget = Mapping[str, Sequence[Candidate]]


@dataclass(frozen=True)
class FittedCandidate:
    """A candidate fitted on the training set identified by the column values in `key`."""

    key: Mapping[str, object]
    candidate: Candidate
    model: Model
    seconds: float

    @property
    def target(self) -> str:
        """The name of the target the model predicts."""
        return self.key["target"]


def for_all_targets(*candidates: Candidate) -> CandidatesByTarget:
    """Map every target to the same candidates."""
    return dict.fromkeys(TARGETS, candidates)


def fit_candidates(
    training_sets: TrainingSets,
    candidates: CandidatesByTarget,
    cached_fits: Sequence[FittedCandidate] = (),
) -> list[FittedCandidate]:
    """Concurrently fit each target's candidates on every training set for that target.

    Candidates that are identical after applying the round limit are fitted only once.
    `cached_fits` are reused and must have been fitted on these same training sets.
    """
    spark = training_sets.rows.sparkSession
    target_index = training_sets.keys.index("target")
    jobs = [
        (key, candidate)
        for key in training_sets.preprocessing
        for candidate in candidates[key[target_index]]
    ]

    def prepare_inputs(family: ModuleType) -> tuple[dict, float]:
        start_time = time.perf_counter()
        preps = {
            key: training_sets.preprocessing[key]
            for key, candidate in pending_jobs
            if candidate.family is family
        }
        train_df = training_sets.rows.filter(
            F.col("target").isin([key[target_index] for key in preps])
        )
        prepared = family.prepare(TrainingSets(train_df, training_sets.keys, preps))
        return prepared, (time.perf_counter() - start_time) / len(preps)

    def fit_candidate(job: tuple[tuple, Candidate]) -> FittedCandidate:
        (key, candidate), start_time = job, time.perf_counter()
        prepared, prep_seconds = inputs_by_family[candidate.family]
        model = candidate.family.fit(
            prepared[key], training_sets.preprocessing[key], **candidate.capped_settings
        )
        seconds = prep_seconds + time.perf_counter() - start_time
        return FittedCandidate(
            dict(zip(training_sets.keys, key)), candidate, model, seconds
        )

    def get_cache_key(key: tuple, candidate: Candidate) -> tuple:
        return key, candidate.family, frozenset(candidate.capped_settings.items())

    fits = {
        get_cache_key(tuple(fit.key.values()), fit.candidate): fit
        for fit in cached_fits
    }
    pending_jobs = [job for job in jobs if get_cache_key(*job) not in fits]
    families = list(dict.fromkeys(candidate.family for _, candidate in pending_jobs))
    inputs_by_family = dict(
        zip(families, run_concurrently(spark, prepare_inputs, families))
    )
    unique_jobs = {get_cache_key(*job): job for job in pending_jobs}
    if len(families) == 1:
        # Start the longest fits first so a straggler doesn't leave the cluster idle. Keep multiple
        # families interleaved so the forests are not all in memory at once.
        unique_jobs = dict(
            sorted(unique_jobs.items(), key=lambda item: -item[1][1].boosting_levels)
        )
    fits.update(
        zip(unique_jobs, run_concurrently(spark, fit_candidate, unique_jobs.values()))
    )
    return [
        replace(fits[get_cache_key(key, candidate)], candidate=candidate)
        for key, candidate in jobs
    ]


def predict_with_fits(
    examples_df: DataFrame,
    fits: Sequence[FittedCandidate],
    on: Sequence[str] = ("target",),
) -> DataFrame:
    """Score each example with every fit whose key matches its `on` columns.

    The result includes `actual` and `predicted` in dollars, and `fit`, the index into `fits`.
    """
    return reduce(DataFrame.unionByName, _predict_by_model_group(examples_df, fits, on))


def evaluate_fits(
    examples_df: DataFrame,
    fits: Sequence[FittedCandidate],
    on: Sequence[str] = ("target",),
) -> list[Row]:
    """Return the `compute_error_metrics` result for each fit on its matching examples."""
    metrics_by_group = run_concurrently(
        examples_df.sparkSession,
        lambda df: compute_error_metrics(df, ["fit"]).collect(),
        _predict_by_model_group(examples_df, fits, on),
    )
    metrics_by_fit = {row.fit: row for metrics in metrics_by_group for row in metrics}
    return [metrics_by_fit[index] for index in range(len(fits))]


def build_fold_training_sets(folds_df: DataFrame) -> TrainingSets:
    """Build a training set per target and fold from the rows in the other folds.

    Targets with an empty fold are skipped.
    """
    training_sets = TrainingSets.of(outside_each_fold(folds_df), ["target", "fold"])

    def count_examples(target: str) -> int:
        total_rows = sum(
            prep.rows
            for key, prep in training_sets.preprocessing.items()
            if key[0] == target
        )
        return total_rows // (NUM_FOLDS - 1)

    valid_preps = {
        key: prep
        for key, prep in training_sets.preprocessing.items()
        if count_examples(key[0]) >= NUM_FOLDS
    }
    return replace(training_sets, preprocessing=valid_preps)


def predict_out_of_fold(
    folds_df: DataFrame,
    candidates: CandidatesByTarget,
    cached_fits: Sequence[FittedCandidate] = (),
) -> DataFrame:
    """Score each row with a model and preprocessor that were both fitted on the other folds."""
    training_sets = build_fold_training_sets(folds_df)
    return predict_with_fits(
        folds_df,
        fit_candidates(training_sets, candidates, cached_fits),
        training_sets.keys,
    )


def cross_validate(
    folds_df: DataFrame, candidates: CandidatesByTarget
) -> tuple[dict[str, list[float]], list[FittedCandidate]]:
    """Return the mean dollar RMSE across folds (per target, in candidate order) and all fits."""
    training_sets = build_fold_training_sets(folds_df)
    fits = fit_candidates(training_sets, candidates)
    fold_rmses = defaultdict(lambda: defaultdict(list))
    for fit, metrics in zip(fits, evaluate_fits(folds_df, fits, training_sets.keys)):
        fold_rmses[fit.target][fit.key["fold"]].append(metrics.rmse)
    scores = {
        target: [
            statistics.fmean(candidate_rmses)
            for candidate_rmses in zip(*folds.values())
        ]
        for target, folds in fold_rmses.items()
    }
    return scores, fits


def _predict_by_model_group(
    examples_df: DataFrame, fits: Sequence[FittedCandidate], on: Sequence[str]
) -> list[DataFrame]:
    """Return a prediction DataFrame per scan: one for all linear models and one per other model."""
    linear_models, scored_dfs = {}, []
    for index, fit in enumerate(fits):
        key = {column: fit.key[column] for column in on}
        if isinstance(fit.model, LinearModel):
            linear_models[index] = tuple(key.values()), fit.model
        else:
            scored_df = fit.model.transform(filter_by_values(examples_df, key))
            scored_dfs.append(scored_df.withColumn("fit", F.lit(index)))
    if linear_models or not scored_dfs:
        fit_index = nested_literal(list(linear_models), "array<int>")[F.col("model_no")]
        scored_df = score_linear_models(examples_df, on, list(linear_models.values()))
        scored_dfs.append(scored_df.withColumn("fit", fit_index).drop("model_no"))
    dollar_columns = {"actual": F.col("label"), "predicted": F.expm1("score")}
    return [df.withColumns(dollar_columns) for df in scored_dfs]
