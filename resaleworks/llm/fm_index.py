"""FM-index (Ferragina and Manzini, 2000) over a single shard, with vectorized phrase search."""

import numpy as np

from resaleworks.llm.arrays import lengths_to_offsets

SAMPLE_STEP = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `symbols` must end with a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied, which are rare in natural language.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, where zeros are ordered before ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self._zeros + n_ones, positions - n_ones)


class FmIndex:
    """Burrows-Wheeler transform of positive symbols in a wavelet tree, with a sampled suffix array.

    The tree is stored level by level, least significant bit first, so its leaves are sorted.
    Descending from row i by the bits of symbol c leads to row
    (number of symbols less than c) + (rank of c before i).
    """

    def __init__(self, symbols: np.ndarray):
        text = np.pad(symbols.astype(np.int32), (0, 1))
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._size = len(text)
        self._largest = int(text.max())
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        bwt = text[suffixes - 1]
        for level in range(self._largest.bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of rows whose suffixes start with each phrase `symbols[start:end]`.

        Uses backward search, stopping early for a phrase once its range is empty.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[ends[active] - n_matched]
            rows = bounds[:, active]
            for level, bits in enumerate(self._levels):
                rows = bits.descend(rows, (symbol >> level) & 1)
            bounds[:, active] = rows = rows * ((0 < symbol) & (symbol <= self._largest))
            active = active[
                (rows[0] < rows[1]) & (ends[active] - n_matched > starts[active])
            ]
        return bounds[0], bounds[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for bits in self._levels:
                rows = bits.descend(rows, bits.get(rows))
        return positions
