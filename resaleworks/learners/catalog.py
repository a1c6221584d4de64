"""Registry of learners with their default hyperparameters and tuning search spaces."""

from __future__ import annotations

import itertools
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import ModuleType
from typing import Any

from resaleworks.functions.draws import SEED
from resaleworks.learners import boosted, forest, network, ridge

# Hyperparameters capped by `round_limit`.
_ITERATION_PARAMS = ("rounds", "trees", "epochs")


@dataclass(frozen=True)
class Learner:
    """A model family with default hyperparameters and a search space."""

    family: ModuleType
    defaults: Mapping[str, Any]
    search_space: Mapping[str, Sequence]


# Model family, default hyperparameters and search space for each learner, in sweep order.
LEARNERS = {
    "ridge": Learner(
        ridge,
        {"alpha": 1.0},
        {"alpha": [10 ** (-3 + step / 4) for step in range(25)]},
    ),
    "boosted": Learner(
        boosted,
        {"rounds": 100, "learning_rate": 0.1, "depth": 5, "min_leaf_rows": 20},
        {
            "learning_rate": [0.02, 0.05, 0.1, 0.2],
            "rounds": [200, 400, 800],
            "depth": [4, 5, 6, 7],
        },
    ),
    "random_forest": Learner(
        forest,
        {"trees": 300, "group_trees": 25},
        {
            "trees": [200, 400, 800],
            "depth": [None, 10, 20, 30],
            "min_leaf_rows": [1, 2, 5],
            "feature_share": [0.5, 0.8, 1.0],
        },
    ),
    "boosted_sampled": Learner(
        boosted,
        {
            "rounds": 600,
            "learning_rate": 0.05,
            "depth": 6,
            "row_share": 0.9,
            "feature_share": 0.9,
        },
        {
            "rounds": [300, 600, 1000],
            "learning_rate": [0.02, 0.05, 0.1],
            "depth": [4, 6, 8, 10],
            "min_leaf_rows": [1, 3, 5],
            "row_share": [0.7, 0.9, 1.0],
            "feature_share": [0.7, 0.9, 1.0],
        },
    ),
    "boosted_leafy": Learner(
        boosted,
        {"rounds": 600, "learning_rate": 0.05, "depth": 6, "min_leaf_rows": 20},
        {
            "rounds": [300, 600, 1000],
            "learning_rate": [0.02, 0.05, 0.1],
            "depth": [5, 6, 7],
            "min_leaf_rows": [10, 20, 40],
            "row_share": [0.7, 0.9, 1.0],
            "feature_share": [0.7, 0.9, 1.0],
        },
    ),
    "boosted_deep": Learner(
        boosted,
        {"rounds": 800, "learning_rate": 0.05, "depth": 8},
        {
            "rounds": [400, 800, 1200],
            "learning_rate": [0.02, 0.05, 0.1],
            "depth": [4, 6, 8, 10],
        },
    ),
    "neural_net": Learner(
        network,
        {
            "epochs": 300,
            "hidden": (128, 64),
            "learning_rate": 0.001,
            "batch_rows": 256,
            "shard_rows": 12_500,
            "epochs_per_pass": 4,
        },
        {
            "hidden": [(64,), (128, 64), (256, 128, 64)],
            "learning_rate": [0.0003, 0.001, 0.003],
            "batch_rows": [128, 256],
        },
    ),
}


@dataclass(frozen=True)
class Candidate:
    """A learner with its hyperparameters and an optional cap on rounds, trees or epochs."""

    learner: str
    settings: Mapping[str, Any]
    round_limit: int | None = None

    @classmethod
    def of(
        cls, learner: str, round_limit: int | None = None, **overrides: Any
    ) -> Candidate:
        """Create a candidate from the learner's defaults with `overrides` applied."""
        if learner not in LEARNERS:
            raise ValueError(
                f"Unknown learner {learner!r}; choose from {list(LEARNERS)}."
            )
        return cls(learner, {**LEARNERS[learner].defaults, **overrides}, round_limit)

    @property
    def family(self) -> ModuleType:
        """The module that fits this candidate."""
        return LEARNERS[self.learner].family

    @property
    def capped_settings(self) -> dict[str, Any]:
        """The effective hyperparameters after applying `round_limit`."""
        return {
            name: (
                min(value, self.round_limit)
                if self.round_limit and name in _ITERATION_PARAMS
                else value
            )
            for name, value in self.settings.items()
        }

    @property
    def boosting_levels(self) -> int:
        """The number of tree levels boosted sequentially (one Spark job each); 0 if not boosted."""
        settings = self.capped_settings
        return settings["rounds"] * settings["depth"] if self.family is boosted else 0


def sample_candidates(
    learner: str, draws: int, round_limit: int | None = None, seed: int = SEED
) -> list[Candidate]:
    """Sample `draws` candidates from a learner's search space without replacement.

    Return the full grid, in order, if `draws` is at least the grid size.
    """
    search_space = LEARNERS[learner].search_space
    grid = list(itertools.product(*search_space.values()))
    sampled = grid if draws >= len(grid) else random.Random(seed).sample(grid, draws)
    return [
        Candidate.of(learner, round_limit, **dict(zip(search_space, values)))
        for values in sampled
    ]
