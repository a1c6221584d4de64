"""Test data splits, binning, oversampling strategies and nearest-neighbour search."""

import math

import numpy as np
import pytest
from resaleworks.operators.splits import build_labelled_examples, with_folds, with_split
from resaleworks.schemas import NUMERICS
from tests.support import generate_sales, create_table_df

NUMERIC_COLUMNS = (*NUMERICS, "label")


@pytest.mark.parametrize(
    ("count", "tested", "folds"), [(0, 0, []), (1, 1, [0]), (5, 1, [0, 0, 1, 1, 2])]
)
def test_split_and_fold_assignment_on_small_datasets(spark, count, tested, folds):
    examples_df = build_labelled_examples(
        create_table_df(spark, "modeling_rows", generate_sales(count))
    ).filter("target = 'price'")
    rows = with_folds(with_split(examples_df)).orderBy("row_id").collect()
    assert sum(row.split == "test" for row in rows) == tested
    assert [row.fold for row in rows] == folds
