"""Vectorized word tokenization, with words represented as offsets into the texts' UTF-8 bytes."""

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    list_element_indices,
    mix64,
    get_string_buffers,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words on ASCII `separators`, with ASCII letters lowercased. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        raw_bytes, self.text_bounds = get_string_buffers(texts)
        lowered = raw_bytes.tobytes().lower()
        self.data = np.frombuffer(lowered + bytes(8), np.uint8)
        self._inside = np.frombuffer(
            lowered.translate(bytes(code not in separators for code in range(256))),
            bool,
        )

        continues_word = np.zeros(len(lowered) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return to_binary_array(
            self.data[:-8][self._inside], sizes_to_offsets(self.ends - self.starts)
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_ranges(self.starts, self.ends - self.starts)

    def hash_ranges(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range of `data`, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = (
            mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_ranges = np.flatnonzero(lengths > 8)
        parent_idx, block_idx = list_element_indices((lengths[long_ranges] - 1) // 8)
        range_idx = long_ranges[parent_idx]
        offset = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[starts[range_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offset, 8)]
        )
        np.add.at(hashes, range_idx, mix64(tail_blocks ^ mix64(offset)))
        return mix64(hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of `size` words.

        A non-empty text with fewer than `size` words produces a single window.
        """
        text_idx, window_idx = list_element_indices(
            np.where(self.counts > size, self.counts - size + 1, self.counts > 0)
        )
        return text_idx, self.bounds[text_idx] + window_idx

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each window from `windows`, and each text's offsets into those hashes."""
        text_idx, first_word_idx = self.windows(size)
        # Zero-pad after each text so that texts shorter than `size` still fill a window.
        padded = np.insert(self.fingerprints(), np.repeat(self.bounds[1:], size), 0)
        rolling_hash = padded.copy()
        for offset in range(1, size):
            rolling_hash *= GOLDEN_RATIO_64
            rolling_hash[:-offset] += padded[offset:]
        return mix64(rolling_hash[first_word_idx + size * text_idx]), np.searchsorted(
            text_idx, np.arange(len(self.bounds))
        )

    def characters_before(
        self, byte_offsets: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets from the start of the corresponding text."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[text_idx]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_bytes, byte_offsets)
                - np.searchsorted(continuation_bytes, text_starts)
            )
        )
