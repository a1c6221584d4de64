"""Build feature vectors and linear scores from feature columns and fitted parameters.

A vector holds the standardized numeric features, then one position per category. Parameters are
passed as a column, either a literal shared by all rows or joined from each row's release.
Fitting, scoring and the parity check all use the same expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from resaleworks.schemas import CATEGORICALS, NUMERICS

SCALING_FIELDS = ("impute_median", "scale_mean", "scale_std")

# Fitted preprocessing, laid out for fast lookup: SCALING_FIELDS arrays in NUMERICS order, and each
# category's index. `listed` holds the indexes of the numeric features included in a dense vector.
ENCODER_SCHEMA = "struct<{}, {}, listed array<int>, category_count int>".format(
    ", ".join(f"{name} array<double>" for name in SCALING_FIELDS),
    ", ".join(f"{name} map<string, int>" for name in CATEGORICALS),
)
REGRESSOR_SCHEMA = "struct<intercept double, weights array<double>>"


def impute_median_sql(name: str, median: str) -> str:
    """Build SQL that reads a column as a double, imputing the median if null or non-finite."""
    return f"if(abs(double({name})) < double('inf'), {name}, {median})"


def sparse_vector(encoder: str = "encoder") -> Column:
    """Build a struct of standardized numeric values and category indexes (-1 if unseen)."""
    fields = []
    for i, name in enumerate(NUMERICS):
        median, mean, stddev = (
            f"get({encoder}.{field}, {i})" for field in SCALING_FIELDS
        )
        fields.append(
            f"({impute_median_sql(name, median)} - {mean}) / {stddev} AS {name}"
        )
    fields += [
        f"coalesce({encoder}.{name}[{name}], -1) AS {name}" for name in CATEGORICALS
    ]
    return F.expr(f"struct({', '.join(fields)})")


def dense_vector() -> Column:
    """Convert the sparse `vector` to a dense array using `encoder`; unseen categories are zeros."""
    numerics = f"array({', '.join(f'vector.{name}' for name in NUMERICS)})"
    selected = ", ".join(
        f"get({numerics}, get(encoder.listed, {i}))" for i in range(len(NUMERICS))
    )
    # Insert the ones in ascending position order. Unseen categories go past the end of the slice.
    positions = ", ".join(
        f"if(vector.{name} < 0, encoder.category_count, vector.{name} - {len(NUMERICS)}) + 1"
        for name in CATEGORICALS
    )
    one_hot = "array_repeat(0D, encoder.category_count)"
    for i in range(len(CATEGORICALS)):
        one_hot = (
            f"array_insert({one_hot}, get(sort_array(array({positions})), {i}), 1D)"
        )
    return F.expr(f"""concat(slice(array({selected}), 1, size(encoder.listed)),
                   slice({one_hot}, 1, encoder.category_count))""")


def linear_score(regressor: str = "regressor") -> Column:
    """Score the sparse `vector` with a REGRESSOR_SCHEMA struct: intercept plus weighted sum."""
    weight_template = f"get({regressor}.weights, {{}})"
    numeric_terms = [
        f"{weight_template.format(i)} * vector.{name}"
        for i, name in enumerate(NUMERICS)
    ]
    category_terms = [
        f"coalesce({weight_template.format(f'vector.{name}')}, 0D)"
        for name in CATEGORICALS
    ]
    return F.expr(
        " + ".join([f"{regressor}.intercept", *numeric_terms, *category_terms])
    )
