"""Suffix arrays and FM-indexes over an integer-encoded chunk of text within a single task."""

import numpy as np

from tallyforge.llm.texts import lengths_to_offsets

SAMPLE_STEP = 16


def build_suffix_array(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each text position. Tied suffixes share their group's first row as rank.

    Prefix doubling re-sorts only suffixes that are still tied, so the cost scales with the amount of repetition. If
    `depth` is set, only that many symbols are compared, and tied suffixes share a prefix of that length.
    """
    size = len(symbols)
    depth = size if depth is None else depth
    suffixes, rows = np.arange(size), np.arange(size)
    # Append an end-of-text sentinel, which sorts first.
    ranks = np.append(symbols.astype(np.int64), -1)
    prefix_length = 1
    while len(rows):
        step = min(prefix_length, depth - prefix_length)
        tied = suffixes[rows]
        keys = ranks[tied] << 32 | ranks[np.minimum(tied + step, size)] + 1
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[rows] = tied
        ranks[tied] = np.maximum.accumulate(rows * is_group_start[:-1])
        prefix_length += step
        rows = (
            rows[~(is_group_start[:-1] & is_group_start[1:])]
            if prefix_length < depth
            else rows[:0]
        )
    return suffixes, ranks[:size]


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """A symbol sequence that supports rank queries in one step per symbol bit.

    The nodes of each level share one bit vector, with all left children before all right children (a wavelet matrix).
    """

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(int(symbols.max()) + 1)
        self._levels = []
        for bit in reversed(range(int(alphabet[-1]).bit_length())):
            is_right = symbols & (1 << bit) != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((bit, BitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros_like(alphabet)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Symbols must occur in the sequence."""
        for bit, bits, left_size in self._levels:
            ones = bits.rank(positions)
            positions = np.where(symbols >> bit & 1, left_size + ones, positions - ones)
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for _, bits, left_size in self._levels:
            is_right = bits.at(positions)
            ones = bits.rank(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, left_size + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """An index over positive symbols, storing the Burrows-Wheeler transform and every `SAMPLE_STEP`-th position."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes, _ = build_suffix_array(text)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._transform = WaveletTree(text[suffixes - 1])
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched backward search and return each pattern's first matching row and match count.

        Each pattern is a non-empty span of `symbols`. A symbol must occur in the text or be 0, which matches nothing.
        """
        last_symbols = symbols[starts + lengths - 1]
        low = self._first_rows[last_symbols]
        high = self._first_rows[last_symbols + 1] * (last_symbols > 0)
        active = np.arange(len(starts))
        for num_matched in range(1, lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched) & (low[active] < high[active])
            ]
            targets = symbols[starts[active] + lengths[active] - 1 - num_matched]
            for bound in (low, high):
                bound[active] = (
                    self._first_rows[targets]
                    + self._transform.rank(targets, bound[active])
                ) * (targets > 0)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_rows[symbols] + ranks
        return positions
