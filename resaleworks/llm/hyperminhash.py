"""HyperMinHash sketches (Yu and Weber, 2017) over word shingles.

The top bits of a shingle's hash select a bucket. Each bucket's minimum hash is compressed into a
16-bit register that stores the number of leading zeros and the ten bits after the leading one.
"""

import numpy as np
import pyarrow as pa
import xxhash

from resaleworks.llm.arrays import WHITESPACE_SPLIT_TABLE, splitmix64, split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
VALUE_BITS = 48
VALUE_MASK = (1 << VALUE_BITS) - 1
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

EMPTY_BUCKET = np.iinfo(np.uint64).max
# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
REHASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    A text with at least one but fewer than `width` words yields a single shingle.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that its shingles do not extend into the next text.
    hashes = np.insert(vocab_hashes[words.ids], np.repeat(words.first[1:], width), 0)
    shingles = np.zeros(len(hashes) - width, np.uint64)
    for shift in range(width):
        shingles = shingles * REHASH_INCREMENT + hashes[shift : shift - width]
    starts = words.first[:-1] + width * np.arange(len(texts))
    lengths = np.diff(words.first)
    ends = starts + np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingle_sets = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        sorted_shingles = np.sort(shingles[start:end])
        is_first_occurrence = np.ones(len(sorted_shingles), bool)
        is_first_occurrence[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
        shingle_sets.append(sorted_shingles[is_first_occurrence])
    return shingle_sets


def build_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers of a shingle set. The result is undefined for an empty set."""
    fraction, exponent = np.frexp((_bucket_minima(shingles) | 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return ((VALUE_BITS - exponent) << MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)


def _bucket_minima(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum hash in each bucket.

    Empty buckets would inflate the similarity of short texts, so shingles are rehashed until
    every bucket is filled. Earlier rounds take precedence over later ones (Dahlgaard, Knudsen
    and Thorup, 2017).
    """
    minima = np.full(BUCKETS, EMPTY_BUCKET, np.uint64)
    n_rounds = 0
    while len(shingles) and minima.max() == EMPTY_BUCKET:
        rounds = np.arange(
            n_rounds, n_rounds + 7 * BUCKETS // len(shingles) + 1, dtype=np.uint64
        )
        hashes = splitmix64(shingles + (rounds * REHASH_INCREMENT)[:, None])
        ranked = (rounds << VALUE_BITS)[:, None] | (hashes & VALUE_MASK)
        np.minimum.at(
            minima,
            (hashes >> (64 - BUCKET_BITS)).view(np.int64).ravel(),
            ranked.ravel(),
        )
        n_rounds += len(rounds)
    return minima & VALUE_MASK


def collision_profiles(sizes: np.ndarray) -> np.ndarray:
    """Return one vector per set size; the dot product of two is their collision probability.

    This is the probability that two disjoint sets have the same value in a register: the sum,
    over all register values, of the product of their probabilities. Values are grouped into four
    bins per exponent and are approximately uniform within each bin.
    """
    bin_edges = np.append(
        np.outer(2.0 ** np.arange(-VALUE_BITS // 2, 0), [1, 1.25, 1.5, 1.75]), 1
    )
    load_factor = np.maximum(sizes, 1)[:, None] / BUCKETS
    cdf = np.expm1(-load_factor * bin_edges) / np.expm1(-load_factor)
    return np.diff(cdf) / np.sqrt((1 << MANTISSA_BITS) / 4)


def estimate_jaccard(
    register_matches: np.ndarray, collision_prob: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of matching registers, corrected for collisions.

    `register_matches` has one row per pair of sketches, indicating which registers are equal.
    """
    n_matches = np.bitwise_count(
        np.packbits(register_matches, axis=1).view(np.uint64)
    ).sum(axis=1)
    return (n_matches / BUCKETS - collision_prob) / (1 - collision_prob)
