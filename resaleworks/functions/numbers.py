"""Numeric helpers for missing values, log-scale transforms and prediction intervals."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, the only missing-value marker in this package."""
    return F.when(is_finite(value), value)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def log_residual(actual: Column, predicted: Column) -> Column:
    """Return the residual (actual minus predicted) on the log scale."""
    return F.log1p(actual) - F.log1p(clip_at_zero(predicted))


def apply_log_offset(predicted: Column, offset: Column) -> Column:
    """Shift a prediction by a log-scale offset and return the result in dollars."""
    return (clip_at_zero(predicted) + 1) * F.exp(offset) - 1


def round_statistic(statistic: float) -> float:
    """Round a statistic to 11 significant digits, since later digits vary with summation order."""
    return float(f"{statistic:.11g}")
