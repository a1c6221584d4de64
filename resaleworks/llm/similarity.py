"""Decides inside a task which candidate texts are near duplicates: by sketch, then exactly."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from resaleworks.llm.arrays import lengths_to_offsets
from resaleworks.llm.hyperminhash import (
    BUCKETS,
    REGISTER_DTYPE,
    estimate_jaccard,
    collision_profiles,
    hash_shingles,
)


class SimilarityConfig(NamedTuple):
    """Near-duplicate settings: texts match at a shingle Jaccard similarity of `percent` or more.

    A pair is verified only if it shares an LSH band of `band_rows` registers and its estimated
    similarity is at most five standard errors below the threshold. With the defaults, these two
    filters miss about two in a million pairs at the threshold, and far fewer above it.
    """

    shingle_words: int = 5
    percent: int = 75
    band_rows: int = 5

    @property
    def bands(self) -> int:
        """The number of LSH bands in a sketch."""
        return BUCKETS // self.band_rows

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity that qualifies a pair for exact verification."""
        threshold = self.percent / 100
        return threshold - 5 * math.sqrt(threshold * (1 - threshold) / BUCKETS)

    def holds(
        self, intersection_size: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def confirm_pairs(similarity: SimilarityConfig, pairs: pa.StructArray) -> pa.Array:
    """Return whether each pair of (size, registers, text) structs is a near duplicate."""
    left, right = pairs.flatten()
    register_matches = _unpack_registers(left.field("registers")) == _unpack_registers(
        right.field("registers")
    )
    profiles = [
        collision_profiles(side.field("size").to_numpy()) for side in (left, right)
    ]
    is_candidate = (
        estimate_jaccard(register_matches, np.vecdot(*profiles))
        >= similarity.least_estimate
    )
    is_match = np.zeros(len(pairs), bool)
    if is_candidate.any():
        texts = [side.field("text").filter(is_candidate) for side in (left, right)]
        is_match[is_candidate] = [
            similarity.holds(len(np.intersect1d(a, b, True)), len(a) + len(b))
            for a, b in zip(
                *[hash_shingles(side, similarity.shingle_words) for side in texts]
            )
        ]
    return pa.array(is_match)


def link_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return edges (node, other) that give the same components as all similar pairs in a tile.

    Rows flagged `is_probe` are compared with rows flagged `is_target`. Pairs already in the same
    connected component are skipped, so there are fewer edges than rows.
    """
    components = tile["component"].to_numpy().copy()
    sizes = tile["size"].to_numpy()
    registers = _unpack_registers(tile["registers"])
    profiles = collision_profiles(sizes)
    is_active_target = tile["is_target"].to_numpy().copy()
    shingle_index, edges = None, []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_active_target[probe] = False
        targets = np.flatnonzero(is_active_target & (components != components[probe]))
        register_matches = registers[targets] == registers[probe]
        estimates = estimate_jaccard(
            register_matches, (profiles @ profiles[probe])[targets]
        )
        is_candidate = estimates >= similarity.least_estimate
        banded_matches = register_matches[
            is_candidate, : similarity.bands * similarity.band_rows
        ]
        matches_by_band = banded_matches.reshape(
            -1, similarity.bands, similarity.band_rows
        )
        targets = targets[is_candidate][matches_by_band.all(axis=2).any(axis=1)]
        if not len(targets):
            continue
        shingle_index = shingle_index or _ShingleIndex(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        is_match = similarity.holds(
            shingle_index.count(probe, targets), sizes[probe] + sizes[targets]
        )
        matched_components = np.unique(components[targets[is_match]])
        edges += [(components[probe], component) for component in matched_components]
        components[np.isin(components, matched_components)] = components[probe]
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": sources, "other": targets})


class _ShingleIndex:
    """Full shingle sets, dictionary-encoded to intersect one set with many in a single pass."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        sets = hash_shingles(texts, shingle_words)
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self._sets = np.split(
            encoded.indices.to_numpy(), lengths_to_offsets(list(map(len, sets)))[1:-1]
        )
        self._is_marked = np.zeros(len(encoded.dictionary), bool)

    def count(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Count the shingles the probe shares with each target. Target sets must be non-empty."""
        sets = [self._sets[target] for target in targets.tolist()]
        self._is_marked[self._sets[probe]] = True
        is_shared = self._is_marked.take(np.concatenate(sets))
        self._is_marked[self._sets[probe]] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(list(map(len, sets)))[:-1], dtype=np.int64
        )


def _unpack_registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), REGISTER_DTYPE).reshape(
        -1, BUCKETS
    )
