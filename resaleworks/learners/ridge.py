"""Closed-form ridge regression from sufficient statistics computed in a single aggregation.

One pass covers every training set, and the statistics are reused for every penalty. A search over
25 penalties, 3 folds and 2 targets therefore scans the data once instead of 150 times.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions.vectors import (
    ENCODER_SCHEMA,
    REGRESSOR_SCHEMA,
    linear_score,
    sparse_vector,
)
from resaleworks.learners.base import TrainingSets
from resaleworks.operators.features import FittedPreprocessor, encode_by_group
from resaleworks.runtime import with_columns_evaluated_once, lookup_literal
from resaleworks.schemas import CATEGORICALS, NUMERICS

# Gram matrix indices of the constant 1 and the log label, which follow the feature indices.
_ONE, _LABEL = -2, -1
_MODEL_GROUPS_SCHEMA = f"""array<struct<
    encoder {ENCODER_SCHEMA}, models array<struct<model_no int, regressor {REGRESSOR_SCHEMA}>>
>>"""


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per encoded feature."""

    family: ClassVar[str] = "linear"
    prep: FittedPreprocessor
    intercept: float
    weights: Sequence[float]

    def regressor(self) -> dict:
        """Return the intercept and weights as a dict matching `REGRESSOR_SCHEMA`."""
        return {"intercept": self.intercept, "weights": self.weights}

    def transform(self, rows: DataFrame) -> DataFrame:
        return score_linear_models(rows, [], [((), self)]).drop("model_no")

    def save(self, spark: SparkSession, folder: str) -> dict:
        return self.regressor()

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, prep: FittedPreprocessor, saved: dict
    ) -> LinearModel:
        return cls(prep, saved["intercept"], saved["weights"])


def score_linear_models(
    rows: DataFrame, on: Sequence[str], models: Sequence[tuple[tuple, LinearModel]]
) -> DataFrame:
    """Score each row with every model whose key matches the row's `on` columns.

    Adds `score` and `model_no`, the index into `models`. All models are scored in a single scan,
    and models that share a preprocessor reuse the same feature vector.
    """
    groups = {}
    for index, (key, model) in enumerate(models):
        new_group = {"encoder": model.prep.encoder(), "models": []}
        group = groups.setdefault(key, {}).setdefault(id(model.prep), new_group)
        group["models"].append({"model_no": index, "regressor": model.regressor()})
    matching_groups = lookup_literal(
        {key: list(by_prep.values()) for key, by_prep in groups.items()},
        on,
        _MODEL_GROUPS_SCHEMA,
    )
    encoded_df = with_columns_evaluated_once(
        rows.select("*", F.inline(matching_groups)), {"vector": sparse_vector()}
    )
    exploded_df = encoded_df.select(*rows.columns, "vector", F.inline("models"))
    return exploded_df.select(*rows.columns, "model_no", linear_score().alias("score"))


@dataclass(frozen=True)
class GramMatrix:
    """A Gram matrix stored without the rows of the highest-cardinality categorical feature.

    `wide` holds that feature's indices. Its categories are mutually exclusive, so their block is
    just a diagonal of counts. `cross` holds the rows for the remaining indices, `narrow`.
    """

    wide: np.ndarray
    narrow: np.ndarray
    cross: np.ndarray

    @classmethod
    def of(cls, entries: pd.DataFrame, prep: FittedPreprocessor) -> GramMatrix:
        """Build the matrix from the (i, j, total) entries of one triangle."""
        size = prep.width + 2
        wide = max(_categorical_indices(prep), key=len)
        narrow = np.setdiff1d(np.arange(size), wide)
        cross = np.zeros((len(narrow), size))
        i, j, totals = (entries[name].to_numpy() for name in ("i", "j", "total"))
        for rows, columns in ((i % size, j), (j % size, i)):
            is_narrow = np.isin(rows, narrow)
            cross[np.searchsorted(narrow, rows[is_narrow]), columns[is_narrow]] = (
                totals[is_narrow]
            )
        return cls(wide, narrow, cross)


def prepare(training_sets: TrainingSets) -> dict[tuple, GramMatrix]:
    """Compute each training set's Gram matrix, the summed pairwise products of vector entries.

    Rows with the same categories share a sparsity pattern, so they are pre-aggregated and only
    the partial sums are exploded into matrix entries.
    """
    factors = ["one", "log_label", *NUMERICS]
    pairs = itertools.product(factors, repeat=2)
    products_sql = ", ".join(f"sum({' * '.join(sorted(pair))})" for pair in pairs)
    # A row's non-zero entries as (factor index, matrix index). Categoricals use the constant 1.
    nonzeros = [
        *enumerate([_ONE, _LABEL, *range(len(NUMERICS))]),
        *((0, c) for c in CATEGORICALS),
    ]
    structs_sql = ", ".join(
        f"struct({index} AS at, {factor} AS factor)" for factor, index in nonzeros
    )
    inline_sql = f"inline(array({structs_sql}))"
    entries_df = (
        encode_by_group(
            training_sets.rows, training_sets.keys, training_sets.preprocessing
        )
        .selectExpr(
            *training_sets.keys, "1D AS one", "log1p(label) AS log_label", "vector.*"
        )
        .groupBy(*training_sets.keys, *CATEGORICALS)
        .agg(F.expr(f"array({products_sql}) AS sums"))
        .selectExpr("*", f"{inline_sql} AS (i, i_factor)")
        .selectExpr("*", f"{inline_sql} AS (j, j_factor)")
        .where("i <= j")
        .groupBy(*training_sets.keys, "i", "j")
        .agg(F.expr(f"sum(sums[i_factor * {len(factors)} + j_factor]) AS total"))
    )
    return {
        key: GramMatrix.of(entries, training_sets.preprocessing[key])
        for key, entries in entries_df.toArrow()
        .to_pandas()
        .groupby(list(training_sets.keys))
    }


def fit(gram: GramMatrix, prep: FittedPreprocessor, alpha: float) -> LinearModel:
    """Minimize the sum of squared errors plus an L2 penalty of strength `alpha`.

    The weights of the highest-cardinality categorical are eliminated first (Schur complement), so
    the linear system stays small regardless of that feature's cardinality.
    """
    indices = gram.narrow[:_LABEL]
    # At the optimum, each categorical's weights sum to 0 because the unpenalized intercept absorbs
    # any common offset. Adding this constraint doesn't change the solution, but keeps the system
    # well conditioned when the row count exceeds the penalty by many orders of magnitude.
    complete_blocks = [
        block
        for block in _categorical_indices(prep)
        if gram.cross[_ONE, block].sum() == prep.rows
    ]
    equations = np.pad(gram.cross[:_LABEL], ((0, len(complete_blocks)), (0, 0)))
    for block_index, block in enumerate(complete_blocks):
        equations[len(indices) + block_index, block] = prep.rows
    equations[np.arange(len(indices) - 1), indices[:-1]] += alpha
    constraints = np.pad(
        equations[len(indices) :, indices], ((0, 0), (0, len(complete_blocks)))
    )
    system = np.hstack([equations[:, indices], constraints.T])

    coupling = equations[:, gram.wide]
    diagonal = gram.cross[_ONE, gram.wide] + alpha
    wide_rhs = gram.cross[_LABEL, gram.wide]
    scaled_coupling = coupling / diagonal
    reduced_rhs = equations[:, _LABEL] - scaled_coupling @ wide_rhs
    reduced_solution = np.linalg.solve(
        system - scaled_coupling @ coupling.T, reduced_rhs
    )
    solution = np.empty(prep.width + 1)
    solution[indices] = reduced_solution[: len(indices)]
    solution[gram.wide] = (wide_rhs - coupling.T @ reduced_solution) / diagonal
    *weights, intercept = solution.tolist()
    return LinearModel(prep, intercept, weights)


def _categorical_indices(prep: FittedPreprocessor) -> list[np.ndarray]:
    """Return the feature vector indices for each categorical column."""
    cardinalities = [len(prep.categories[name]) for name in CATEGORICALS]
    offsets = itertools.accumulate(cardinalities, initial=len(NUMERICS))
    return [np.arange(start, end) for start, end in itertools.pairwise(offsets)]
