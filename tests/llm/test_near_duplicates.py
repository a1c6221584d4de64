"""Groups of near duplicates equal those of comparing all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from resaleworks.llm.components import connected_components
from resaleworks.llm.hyperminhash import (
    estimate_jaccard,
    collision_profiles,
    build_sketch,
)
from resaleworks.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from resaleworks.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    spaced_words,
)
from tests.support import assert_same_rows, read_table_records


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def assert_matches_brute_force(rows, texts):
    shingle_sets = [
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in map(spaced_words, map(ascii_lower, texts))
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (n_shared := len(a & b)) >= 75 * (len(a) + len(b) - n_shared)
    ]
    roots = reference_connected_components(len(texts), edges)
    expected = [(len(shingle_sets[i]), root, root == i) for i, root in enumerate(roots)]
    assert [
        (row["n_shingles"], row["component_id"], row["kept"]) for row in rows
    ] == expected


def build_adversarial_corpus():
    """Build exact and borderline duplicates, a similarity chain, and boilerplate for bucket skew."""
    rng = random.Random(1)
    base, boilerplate, chain_words = (
        generate_text(seed, n).split() for seed, n in enumerate((90, 60, 300))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e f g",
        "a b c d e f g h",
        "a b c",
        "a b c d",
    ]
    texts += [" ".join(base)] * 40
    for _ in range(90):
        edited = list(base)
        for _ in range(rng.randint(1, 5)):
            i = rng.randrange(len(edited))
            edited[i : i + 1] = rng.choice([[], [f"new{rng.random()}"]])
        texts.append(" ".join(edited))
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 240, 8)]
    texts += [
        " ".join(boilerplate) + " " + generate_text(10 + n, rng.randint(7, 30))
        for n in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_rows", [1000, 12])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_rows):
    texts = build_adversarial_corpus()
    grouped_df = group_near_duplicates(
        create_documents_df(spark, texts), block_rows=block_rows
    )
    assert_matches_brute_force(collect_sorted_by_id(grouped_df), texts)


def test_groups_match_brute_force_on_stored_documents(spark, small_data):
    texts = [row["text"] for row in read_table_records(small_data, "documents")]
    assert_matches_brute_force(
        collect_sorted_by_id(near_duplicate_groups(spark, small_data)), texts
    )


def test_handles_null_and_duplicate_ids(spark):
    ids = [5, 5, 5, None, 7, None, None, 8, 9]
    texts = ["one", "one", "two", "ONE", "two", "three", "Three", None, None]
    docs = create_documents_df(spark, texts, ids)
    roots = [5, 5, 5, 5, 5, None, None, 8, 9]
    grouped_df = group_near_duplicates(docs).drop("n_shingles")
    assert_same_rows(
        grouped_df, [(*row, row[0] == row[2]) for row in zip(ids, texts, roots)]
    )
    deduplicated_df = drop_near_duplicates(docs).selectExpr("doc_id", "lower(text)")
    assert_same_rows(
        deduplicated_df, [(5, "one"), (5, "two"), (None, "three"), (8, None), (9, None)]
    )


@pytest.mark.parametrize("size", [8, 400, 8000])
def test_jaccard_estimates_are_unbiased_and_collision_rate_matches_prediction(size):
    rng = np.random.default_rng(size)
    collision_prob = np.vecdot(*[collision_profiles(np.array([size * 7 // 8]))] * 2)
    left_sketches, right_sketches = [], []
    for _ in range(300):
        union = rng.integers(0, 2**64, size, np.uint64)
        left_sketches.append(build_sketch(union[size // 8 :]))
        right_sketches.append(build_sketch(union[: -size // 8]))
    left_sketches, right_sketches = np.array(left_sketches), np.array(right_sketches)
    estimates = estimate_jaccard(left_sketches == right_sketches, collision_prob)
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.006) and estimates.std() < 0.031
    )
    random_collisions = [
        left_sketches == np.roll(left_sketches, shift, axis=0)
        for shift in range(1, 100)
    ]
    assert np.mean(random_collisions) == pytest.approx(collision_prob[0], rel=0.15)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *[(199, leaf) for leaf in range(100, 200)]]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    roots = enumerate(reference_connected_components(400, edges))
    assert_same_rows(
        components_df, [(node, root) for node, root in roots if node != root]
    )
