"""An FM-index (Ferragina and Manzini, 2000) over a sequence of integer symbols, with vectorized phrase search."""

import numpy as np

_SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._blocks)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, partitioned by the least significant bit first.

    This leaves the last level sorted by symbol. A traversal therefore ends at the number of smaller symbols plus the
    rank of the symbol itself, which is the LF-mapping step of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << shift) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols, plus the equal symbols before each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for shift, level in enumerate(self._levels):
            bit = level.at(positions) if symbols is None else symbols >> shift & 1
            ones_before = level.rank(positions)
            positions = np.where(
                bit, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive `symbols`, stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % _SUFFIX_SAMPLE_INTERVAL == 0
        self._size, self._largest = len(text), text.max()
        self._previous = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count for each phrase `symbols[start:start + length]`."""
        row_ranges = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - step]
            in_alphabet = (symbol > 0) & (symbol <= self._largest)
            row_ranges[:, active] = in_alphabet * self._previous.sorted_rank(
                row_ranges[:, active], symbol
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._previous.sorted_rank(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must end with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the compared prefix length and re-sorts only the suffixes still tied.
    """
    size = len(text)
    suffix_array = np.arange(size)
    rank = text.astype(np.int64)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return suffix_array
