"""Group near-duplicate documents using LSH banding over HyperMinHash registers.

No step materializes all pairs in a bucket or loads an entire bucket into memory:

1. Exact duplicates collapse into one node. Nodes with a matching sketch band share a bucket.
2. Each candidate node is verified against one pivot, the most central node of its buckets. This
   connects a near-duplicate group of any size in linear time.
3. Buckets that still span multiple components are split into bounded-size tiles, where all
   unresolved pairs are compared. Skewed buckets, such as those caused by boilerplate, are first
   pruned of nodes that provably cannot reach the similarity threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleworks.llm.columns import (
    digest,
    named_struct,
    unique_column_name,
    with_fields,
)
from resaleworks.llm.components import (
    connected_components,
    replace_with_roots,
    find_roots,
)
from resaleworks.llm.execution import (
    map_arrow_batches,
    materialize_and_release_shuffles,
)
from resaleworks.llm.hyperminhash import REGISTER_DTYPE, hash_shingles, build_sketch
from resaleworks.llm.similarity import SimilarityConfig, confirm_pairs, link_tile
from resaleworks.runtime import group_with_fixed_partitions

# For block sizing, a text counts as one row per this many shingles, with a minimum of one row.
SHINGLES_PER_ROW = 1000
# Up to this many blocks, an all-pairs comparison is cheaper than counting shingles for pruning.
SKEW_THRESHOLD_BLOCKS = 4


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1000,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's smallest `doc_id`) and `kept`.

    Words are split on ASCII whitespace, with A-Z lowercased. Null or blank texts have no shingles
    and are never linked. Links depend only on the full, untruncated text, so rows with the same id
    but different texts are separate documents. Null ids sort last, so `component_id` is null only
    if all ids in the component are null. `kept` is true when `doc_id` equals `component_id`
    (null-safe), including for duplicates of a kept row. All rows are preserved. Existing columns
    with the output names are overwritten, and empty input produces empty output.

    Each task compares two blocks of about `block_rows` texts at a time. The block size does not
    affect the result.
    """
    key_col = unique_column_name(docs, "digest")
    group_col = unique_column_name(docs, "group")
    groups = _group_texts(docs, similarity, block_rows).select(
        F.col("digest").alias(key_col),
        F.struct("size", "component_id").alias(group_col),
    )
    joined = docs.withColumn(key_col, _text_key()).join(groups, key_col, "left")
    component_id = F.coalesce(F.col(group_col)["component_id"], "doc_id")
    results = named_struct(
        n_shingles=F.coalesce(F.col(group_col)["size"], F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("doc_id")),
    )
    return with_fields(joined, results).drop(key_col, group_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1000,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` component, choosing the smallest id.

    Rows with the same id and text are deduplicated arbitrarily, even if the text is null or blank.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    representatives = _group_texts(docs, similarity, block_rows).filter("leads")
    representatives = representatives.select(
        _row_key(F.col("digest")).alias(key_col), F.lit(True).alias(keep_col)
    )
    distinct_docs = docs.withColumn(key_col, _row_key(_text_key())).dropDuplicates(
        [key_col]
    )
    is_blank = F.isnull("text") | ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (
        distinct_docs.join(representatives, key_col, "left")
        .filter(F.col(keep_col) | is_blank)
        .drop(key_col, keep_col)
    )


def _text_key() -> Column:
    return digest(F.coalesce("text", F.lit("")))


def _row_key(text_key: Column) -> Column:
    """Build a composite key from the text digest and id, avoiding skew from duplicate texts."""
    return F.concat(
        text_key, F.concat_ws("", F.col("doc_id").cast("string")).cast("binary")
    )


def _group_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return `digest`, `size`, smallest `doc_id`, `component_id` and `leads` per non-blank text."""
    nodes = _sketch_distinct_texts(docs, similarity)
    candidates = _find_candidates(nodes, similarity)
    texts = _fetch_texts(docs, nodes.join(candidates, "node", "left_semi"))

    roots = find_roots(_link_to_pivots(candidates, texts, similarity))
    members = materialize_and_release_shuffles(
        replace_with_roots(
            candidates.selectExpr("*", "node AS component"), "component", roots
        )
    )
    neighbours = _prune_isolated_nodes(
        _find_unresolved_neighbourhoods(members), texts, similarity, block_rows
    )
    tiles = _assign_tiles(neighbours, block_rows).join(texts, "node")
    edges = group_with_fixed_partitions(tiles, ["anchor", "low", "high"]).applyInArrow(
        lambda tile: link_tile(similarity, tile), "node bigint, other bigint"
    )
    merged = replace_with_roots(
        members.select("node", "component"), "component", connected_components(edges)
    )

    assignments = nodes.drop("registers").join(merged, "node", "left")
    assignments = materialize_and_release_shuffles(
        assignments.withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "digest")
    representatives = materialize_and_release_shuffles(
        assignments.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    return assignments.join(representatives, "component").select(
        "digest",
        "size",
        "doc_id",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader.digest") == F.col("digest")).alias("leads"),
    )


def _sketch_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build sketches map-side to avoid shuffling text, and assign each distinct text a node id."""

    def sketch_batch(texts: pa.Array) -> list[tuple[int, bytes]]:
        shingle_sets = hash_shingles(texts, similarity.shingle_words)
        return [
            (len(shingles), build_sketch(shingles).tobytes())
            for shingles in shingle_sets
        ]

    sketch = map_arrow_batches(
        F.col("text"), sketch_batch, "struct<size: bigint, registers: binary>"
    )
    return materialize_and_release_shuffles(
        docs.select(_text_key().alias("digest"), "doc_id", F.inline(F.array(sketch)))
        .filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"), F.any_value("registers").alias("registers")
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes with shared LSH `buckets`, and the sum of those bucket sizes as `centrality`."""
    band_bytes = similarity.band_rows * REGISTER_DTYPE.itemsize
    band = F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    bucket_entries = nodes.withColumn(
        "band", F.explode(F.lit(list(range(similarity.bands))))
    ).select(F.xxhash64("band", band).alias("bucket"), "node")
    # Here and below, materialize the aggregate before joining it back. Otherwise adaptive query
    # execution (AQE) cannot split skewed partitions.
    shared_buckets = materialize_and_release_shuffles(
        bucket_entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    return materialize_and_release_shuffles(
        bucket_entries.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
        .join(nodes.select("node", "size"), "node")
    )


def _fetch_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `size`, `registers` and `text` for each node."""
    texts = docs.select(_row_key(_text_key()).alias("key"), "text").dropDuplicates(
        ["key"]
    )
    keyed_nodes = nodes.select(
        _row_key(F.col("digest")).alias("key"), "node", "size", "registers"
    )
    return materialize_and_release_shuffles(texts.join(keyed_nodes, "key").drop("key"))


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _pivot_value(column: str) -> Column:
    """Select `column` from the most central node. The total ordering keeps pivot links acyclic."""
    return F.max_by(column, F.struct("centrality", "node"))


def _link_to_pivots(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Point each node to the pivot that it meets in most buckets, if they are near duplicates."""
    bucket_entries = _explode_buckets(candidates)
    pivots = materialize_and_release_shuffles(
        bucket_entries.groupBy("bucket").agg(_pivot_value("node").alias("root"))
    )
    pairs = (
        bucket_entries.join(pivots, "bucket")
        .filter(F.col("node") != F.col("root"))
        .groupBy("node")
        .agg(F.mode("root", deterministic=True).alias("root"))
    )
    for endpoint in ("node", "root"):
        content = F.struct("size", "registers", "text").alias(f"{endpoint}_content")
        pairs = pairs.join(
            texts.select(F.col("node").alias(endpoint), content), endpoint
        )
    pair_contents = F.struct("node_content", "root_content")
    is_linked = map_arrow_batches(
        pair_contents, partial(confirm_pairs, similarity), "boolean"
    )
    confirmed_pairs = with_fields(pairs, named_struct(is_linked=is_linked)).filter(
        "is_linked"
    )
    return materialize_and_release_shuffles(confirmed_pairs.select("node", "root"))


def _find_unresolved_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, keyed by the pivot's component (`anchor`).

    Buckets from the same group usually share an anchor, so each text is shuffled roughly once
    rather than once per band.
    """
    bucket_entries = _explode_buckets(members)
    is_unresolved = (F.min("component") < F.max("component")).alias("is_open")
    buckets = bucket_entries.groupBy("bucket").agg(
        _pivot_value("component").alias("anchor"), is_unresolved
    )
    joined = bucket_entries.join(
        materialize_and_release_shuffles(buckets.filter("is_open")), "bucket"
    )
    return materialize_and_release_shuffles(
        joined.select("anchor", "node", "component", "size").distinct()
    )


def _count_blocks(neighbours: DataFrame, block_rows: int) -> DataFrame:
    """Count the blocks each anchor needs for its `own` component and for all `other` components."""
    weight = F.greatest(F.col("size"), F.lit(SHINGLES_PER_ROW))
    in_anchor_component = F.col("component") == F.col("anchor")

    def count_blocks_where(condition: Column) -> Column:
        fractional_blocks = F.sum(F.when(condition, weight).otherwise(0)) / (
            SHINGLES_PER_ROW * block_rows
        )
        return F.ceil(fractional_blocks).cast("int")

    # If all nodes fit in one block, the anchor component does not need a separate block.
    anchor_blocks = F.when(
        count_blocks_where(F.lit(True)) > 1, count_blocks_where(in_anchor_component)
    ).otherwise(0)
    counts = neighbours.groupBy("anchor").agg(
        anchor_blocks.alias("own"),
        count_blocks_where(~in_anchor_component).alias("other"),
    )
    return counts.filter(F.col("other") > 0)


def _prune_isolated_nodes(
    neighbours: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Prune nodes that cannot link to another component from skewed neighbourhoods.

    A node must share at least `similarity.percent` percent of its shingles with another component.
    The number of shingles its component shares with all others is an upper bound on that overlap.
    """
    skewed_anchors = materialize_and_release_shuffles(
        _count_blocks(neighbours, block_rows).filter(
            F.col("other") > SKEW_THRESHOLD_BLOCKS
        )
    )
    if skewed_anchors.isEmpty():
        return neighbours

    def hash_batch(batch: pa.Array) -> list[np.ndarray]:
        return [
            hashes.view(np.int64)
            for hashes in hash_shingles(batch, similarity.shingle_words)
        ]

    skewed_nodes = materialize_and_release_shuffles(
        neighbours.join(skewed_anchors, "anchor", "left_semi")
    )
    shingle = F.explode(
        map_arrow_batches(F.col("text"), hash_batch, "array<bigint>")
    ).alias("shingle")
    component_shingles = texts.join(
        skewed_nodes.select("node", "component").distinct(), "node"
    )
    component_shingles = component_shingles.select("component", shingle).distinct()
    exclusive_shingles = (
        component_shingles.groupBy("shingle")
        .agg(F.min("component").alias("component"), F.count("*").alias("owners"))
        .filter(F.col("owners") == 1)
    )
    count_deltas = component_shingles.selectExpr("component", "1 AS n").union(
        exclusive_shingles.selectExpr("component", "-1")
    )
    shared_counts = materialize_and_release_shuffles(
        count_deltas.groupBy("component").agg(F.sum("n").alias("shared"))
    )
    eligible_nodes = skewed_nodes.join(shared_counts, "component").filter(
        100 * F.col("shared") >= similarity.percent * F.col("size")
    )
    non_skewed_nodes = neighbours.join(skewed_anchors, "anchor", "left_anti")
    return materialize_and_release_shuffles(
        non_skewed_nodes.unionByName(eligible_nodes.drop("shared"))
    )


def _assign_tiles(neighbours: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition neighbourhoods into blocks and replicate each to its tiles (anchor, low, high).

    The anchor component occupies the last blocks, which need not be compared with each other.
    """
    joined = neighbours.join(
        materialize_and_release_shuffles(_count_blocks(neighbours, block_rows)),
        "anchor",
    )
    anchor_blocks = F.col("own")
    other_blocks = F.col("other")
    node_hash = F.xxhash64("node")
    in_anchor_block = (F.col("component") == F.col("anchor")) & (anchor_blocks > 0)
    block = F.when(
        in_anchor_block, other_blocks + F.pmod(node_hash, anchor_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_anchor_block, other_blocks).otherwise(other_blocks + anchor_blocks)
        - 1,
    )
    return joined.withColumn("partner", F.explode(partner_blocks)).select(
        "anchor",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
        "node",
        "component",
        (block <= F.col("partner")).alias("is_probe"),
        (block >= F.col("partner")).alias("is_target"),
    )
