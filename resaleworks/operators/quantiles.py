"""Exact quantiles and order statistics for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in one task, which works for most
groups but runs out of memory on a hot key. For large groups, a quantile sketch first finds a
*bracket*: lower and upper bounds guaranteed to contain the target ranks. Each further pass narrows
it by a factor of at least 200. Values outside the bracket only need to be counted. No input rows
are sorted or shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleworks.runtime import broadcast_if_small, nested_literal, materialize

# Maximum number of distinct values per group that a task should hold in memory.
VALUES_PER_TASK = 100_000

_GRID_STEPS = 1000
_SKETCH_ACCURACY = 10 * _GRID_STEPS
# A bracket spans the target grid step, one step of padding on each side, and the sketch error.
_NARROWING_FACTOR = _GRID_STEPS / 5
# Ranks within this distance of a quantile's exact position are kept inside its bracket.
_RANK_MARGIN = 4


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantile_specs: Mapping[str, tuple[str, float]],
    *aggregates: Column,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute any `aggregates`, followed by exact quantiles, for each group.

    `quantile_specs` maps each output column name to (input column, fraction). Quantiles are
    interpolated linearly. Keys must not be null; null values are ignored. `df` is read more than
    once, so pass a scan or a materialized table.
    """
    quantile_exprs = []
    for index, (name, (column, fraction)) in enumerate(quantile_specs.items()):
        low, high = _bracket_bounds(index)
        clamped = (
            f"if({column} < {low}, {low}, if({column} > {high}, {high}, {column}))"
        )
        quantile_exprs.append(F.expr(f"percentile({clamped}, {fraction}D) AS {name}"))
    bracketed = _with_brackets(df, keys, list(quantile_specs.values()), values_per_task)
    return bracketed.groupBy(*keys).agg(*aggregates, *quantile_exprs)


def compute_cut_points(
    df: DataFrame,
    keys: Sequence[str],
    unique_id: Column,
    cut_specs: Mapping[float, Callable[[Column], Column]],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return an array column `cuts` with the IDs that split each group at exact row counts.

    `cut_specs` maps each cut point's approximate fraction to a function that takes the group size
    and returns the 1-based rank: the number of rows up to and including the cut point.
    """
    cut_points = []
    for index, rank_fn in enumerate(cut_specs.values()):
        low, high = _bracket_bounds(index)
        ids_in_bracket = f"collect_list(unique_id) FILTER (WHERE rough_id >= {low} AND rough_id <= {high})"
        rank_in_bracket = rank_fn(F.count("*")) - F.expr(f"count_if(rough_id < {low})")
        cut_points.append(
            F.element_at(
                F.expr(f"sort_array({ids_in_bracket})"), rank_in_bracket.cast("int")
            )
        )
    ids = df.select(
        *keys, unique_id.alias("unique_id"), unique_id.cast("double").alias("rough_id")
    )
    bracketed = _with_brackets(
        ids, keys, [("rough_id", fraction) for fraction in cut_specs], values_per_task
    )
    return bracketed.groupBy(*keys).agg(F.array(*cut_points).alias("cuts"))


def _bracket_bounds(index: int) -> tuple[str, str]:
    return f"brackets[{index}][0]", f"brackets[{index}][1]"


def _with_brackets(
    df: DataFrame,
    keys: Sequence[str],
    quantile_specs: Sequence[tuple[str, float]],
    max_distinct: int,
) -> DataFrame:
    """Add `brackets`: one [low, high] per quantile, with up to about `max_distinct` distinct values."""
    unbounded = nested_literal(
        [[-math.inf, math.inf]] * len(quantile_specs), "array<array<double>>"
    )
    distinct_counts = ", ".join(
        f"approx_count_distinct({column}, 0.15)" for column, _ in quantile_specs
    )
    large_groups = (
        df.groupBy(*keys)
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"array_max(array({distinct_counts})) AS variety"),
        )
        .filter(f"variety > {max_distinct}")
    )
    largest_group = large_groups.orderBy(F.desc("size")).first()
    if largest_group is None:
        return df.withColumn("brackets", unbounded)
    narrowed = F.array(
        *[_narrow_bracket(index, *spec) for index, spec in enumerate(quantile_specs)]
    )
    brackets = materialize(large_groups.select(*keys, unbounded.alias("brackets")))
    for _ in range(
        math.ceil(math.log(largest_group.size / max_distinct, _NARROWING_FACTOR))
    ):
        large_group_rows = df.join(broadcast_if_small(brackets), list(keys))
        brackets = materialize(
            large_group_rows.groupBy(*keys).agg(narrowed.alias("brackets"))
        )
    bracketed = df.join(broadcast_if_small(brackets), list(keys), "left")
    return bracketed.withColumn("brackets", F.coalesce("brackets", unbounded))


def _narrow_bracket(index: int, column: str, fraction: float) -> Column:
    """Build an aggregate that narrows a group's bracket using a grid of approximate quantiles."""
    value, low, high = map(F.expr, (column, *_bracket_bounds(index)))
    value_in_bracket = F.when((value > low) & (value < high), value)
    grid_fractions = nested_literal(
        [n / _GRID_STEPS for n in range(_GRID_STEPS + 1)], "array<double>"
    )
    grid = F.percentile_approx(value_in_bracket, grid_fractions, _SKETCH_ACCURACY)
    rank_in_bracket = (F.count(value) - 1) * fraction - F.count_if(value <= low)
    steps_per_rank = F.try_divide(F.lit(_GRID_STEPS), F.count(value_in_bracket))
    lower_step = F.floor((rank_in_bracket - _RANK_MARGIN) * steps_per_rank) - 1
    upper_step = F.ceil((rank_in_bracket + _RANK_MARGIN) * steps_per_rank) + 1

    def get_grid_value(step: Column) -> Column:
        return F.get(
            grid, F.least(F.greatest(step, F.lit(0)), F.lit(_GRID_STEPS)).cast("int")
        )

    return F.array(
        F.when(lower_step >= 0, get_grid_value(lower_step)).otherwise(F.first(low)),
        F.when(upper_step <= _GRID_STEPS, get_grid_value(upper_step)).otherwise(
            F.first(high)
        ),
    )
