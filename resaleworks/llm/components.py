"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleworks.llm.execution import materialize_and_release_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node in `edges` (node, other) to its `root`, the smallest reachable node.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees.
    The edges between trees form the next graph. Both this loop and `find_roots` take a
    logarithmic number of iterations.
    """
    root_mappings = []
    while True:
        canonical_edges = edges.filter(F.col("node") != F.col("other")).select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        edges = materialize_and_release_shuffles(canonical_edges.distinct())
        if edges.isEmpty():
            break
        roots = find_roots(
            materialize_and_release_shuffles(
                edges.groupBy("node").agg(F.min("other").alias("root"))
            )
        )
        edges = replace_with_roots(
            replace_with_roots(edges, "node", roots), "other", roots
        )
        root_mappings.append(roots)
    if not root_mappings:
        return edges.withColumnRenamed("other", "root")
    components = root_mappings.pop()
    for roots in reversed(root_mappings):
        components = materialize_and_release_shuffles(
            replace_with_roots(roots, "root", components).unionByName(components)
        )
    return components


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve a forest's materialized parent pointers (node, root) to roots by pointer jumping."""
    while not parents.join(
        parents.selectExpr("node AS root"), "root", "left_semi"
    ).isEmpty():
        parents = materialize_and_release_shuffles(
            replace_with_roots(parents, "root", parents)
        )
    return parents


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root; nodes missing from `roots` are unchanged."""
    lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("found_root")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("found_root", column)).select(
        *df.columns
    )
