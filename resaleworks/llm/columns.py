"""Helpers for adding computed columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    A single-row generator prevents downstream filters and projections from recomputing the struct.
    """
    inlined_fields = F.inline(F.array(fields))
    field_names = {name.lower() for name in df.select(inlined_fields).columns}
    other_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*[f"`{name}`" for name in other_cols], inlined_fields)


def named_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
