"""Detect licence notices in documents.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased, so formatting and
comment markers are ignored. A template matches a span of text, up to 25% longer than the template, that contains at
least `min_containment` of its distinct word shingles.

Texts are split into overlapping windows so that any such span lies entirely within one window. This gives a lower
bound on the Jaccard similarity of the window and the template, and the number of MinHash bands is chosen to produce a
collision at that bound with a given probability. Only windows that collide with a template are verified exactly.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from wardlens.llm.arrays import (
    to_struct_array,
    group_into_lists,
    list_element_indices,
    mix64,
)
from wardlens.llm.license_templates import TEMPLATES
from wardlens.llm.tasks import apply_vectorized
from wardlens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

_ROWS_PER_BAND = 2


class _Template(NamedTuple):
    license: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray
    stretch: int


class _Match(NamedTuple):
    containment: float
    shingles: int
    license: str
    first_word: int
    last_word: int


def min_bands_required(
    similarity: float, max_miss_probability: float, rows_per_band: int = _ROWS_PER_BAND
) -> int:
    """Return the minimum number of LSH bands that satisfies `max_miss_probability` at this Jaccard similarity."""
    return math.ceil(
        math.log(max_miss_probability) / math.log1p(-(similarity**rows_per_band))
    )


class _BandIndex:
    """LSH index of the templates whose maximum match span fits in one `stride`. Windows are two strides long."""

    def __init__(
        self,
        stride: int,
        templates: list[_Template],
        min_containment: float,
        max_miss_probability: float,
    ):
        sizes = np.array([len(template.shingles) for template in templates])
        min_overlap = np.ceil(min_containment * sizes - 1e-9)
        num_bands = min_bands_required(
            (min_overlap / (2 * stride + sizes - min_overlap)).min(),
            max_miss_probability,
        )
        self.stride, self.templates = stride, templates
        self._multipliers = (
            (mix64(np.arange(1, 1 + num_bands * _ROWS_PER_BAND)) | 1)
            .astype(np.uint32)
            .reshape(num_bands, _ROWS_PER_BAND)
        )
        padded_hashes = np.stack(
            [np.resize(template.hashes, stride) for template in templates], axis=1
        )
        self._keys = [
            keys[::2] for keys in self._window_keys(np.repeat(padded_hashes, 2, axis=1))
        ]

    def collisions(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        """Return (text index, template index, shingle offset) for each window that shares a band with a template."""
        sizes = np.diff(bounds)
        # Pad each text with a block that repeats its last shingle, so that no window crosses into the next text.
        text_idx, block_idx = list_element_indices(
            np.where(sizes, -(-sizes // self.stride) + 1, 0)
        )
        offset = block_idx * self.stride
        blocks = hashes[
            np.minimum(
                bounds[text_idx] + offset + np.arange(self.stride)[:, None],
                bounds[text_idx + 1] - 1,
            )
        ]
        pair_ids = np.empty(0, np.int64)
        for window_keys, template_keys in zip(self._window_keys(blocks), self._keys):
            hits = np.flatnonzero(np.isin(window_keys, template_keys, kind="sort"))
            hit_idx, template_idx = np.nonzero(window_keys[hits, None] == template_keys)
            pair_ids = np.union1d(
                pair_ids, hits[hit_idx] * len(template_keys) + template_idx
            )
        window_idx, template_idx = np.divmod(pair_ids, len(self.templates))
        in_bounds = offset[window_idx] < sizes[text_idx[window_idx]]
        return zip(
            *(
                values[in_bounds].tolist()
                for values in (text_idx[window_idx], template_idx, offset[window_idx])
            )
        )

    def _window_keys(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per band, with the band key of each window (a pair of adjacent columns in `blocks`)."""
        for multipliers in self._multipliers:
            keys = np.uint32(0)
            for multiplier in multipliers:
                min_hashes = (blocks * multiplier).min(axis=0)
                keys = keys * multiplier + np.minimum(min_hashes[:-1], min_hashes[1:])
            yield keys


class LicenseIndex:
    """Search index over (licence name, notice text) pairs. The false negative rate is at most `max_miss_probability`."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        min_containment: float = 0.8,
        shingle_words: int = 3,
        max_miss_probability: float = 1e-4,
    ):
        self._min_containment = min_containment
        self._size = shingle_words
        templates_by_stride = defaultdict(list)
        for name, notice_text in templates:
            words = TokenizedTexts(
                pa.array([notice_text], pa.string()), NOT_ALPHANUMERIC
            )
            shingles = self._spelt_shingles(words, 0, words.counts[0])
            if not shingles:
                raise ValueError(
                    f"a template of {name} has fewer than {shingle_words} words"
                )
            max_span = len(shingles) * 5 // 4
            hashes = words.shingles(shingle_words)[0].astype(np.uint32)
            templates_by_stride[1 << (max_span - 1).bit_length()].append(
                _Template(name, frozenset(shingles), hashes, max_span)
            )
        self._bands = [
            _BandIndex(*entry, min_containment, max_miss_probability)
            for entry in templates_by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        hashes, bounds = words.shingles(self._size)
        matches_by_text = [set() for _ in range(len(texts))]
        for band_index in self._bands:
            for text_idx, template_idx, offset in band_index.collisions(
                hashes.astype(np.uint32), bounds
            ):
                start = int(words.bounds[text_idx]) + offset
                stop = min(
                    start + 2 * band_index.stride + self._size - 1,
                    words.bounds[text_idx + 1],
                )
                matches_by_text[text_idx].update(
                    self._verified(
                        band_index.templates[template_idx], words, start, stop
                    )
                )

        selected = [
            (text_idx, match)
            for text_idx, matches in enumerate(matches_by_text)
            for match in _select_non_overlapping_matches(matches)
        ]
        text_idx, start, last = (
            np.array(
                [
                    (text_idx, match.first_word, match.last_word)
                    for text_idx, match in selected
                ],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )
        matches = to_struct_array(
            license=pa.array([match.license for _, match in selected], pa.string()),
            containment=pa.array(
                [match.containment for _, match in selected], pa.float64()
            ),
            start=words.characters_before(words.starts[start], text_idx),
            end=words.characters_before(words.ends[last], text_idx),
        )
        return group_into_lists(matches, text_idx, len(texts))

    def _verified(
        self, template: _Template, words: TokenizedTexts, start: int, stop: int
    ) -> Iterator[_Match]:
        """Yield the spans in a window that meet the containment threshold, comparing words rather than hashes."""
        shingles = self._spelt_shingles(words, start, stop)
        hits = [
            (position, shingle)
            for position, shingle in enumerate(shingles, start)
            if shingle in template.shingles
        ]
        span_counts, left = Counter(), 0
        for position, shingle in hits:
            span_counts[shingle] += 1
            while (
                hits[left][0] <= position - template.stretch
                or span_counts[hits[left][1]] > 1
            ):
                span_counts -= Counter([hits[left][1]])
                left += 1
            if (
                containment := len(span_counts) / len(template.shingles)
            ) >= self._min_containment:
                yield _Match(
                    containment,
                    len(span_counts),
                    template.license,
                    hits[left][0],
                    position + self._size - 1,
                )

    def _spelt_shingles(
        self, words: TokenizedTexts, start: int, stop: int
    ) -> list[tuple[bytes, ...]]:
        tokens = [
            words.data[words.starts[word_idx] : words.ends[word_idx]].tobytes()
            for word_idx in range(start, stop)
        ]
        return list(zip(*(tokens[shift:] for shift in range(self._size))))


def scan_licenses(
    docs: DataFrame,
    index: LicenseIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's `matches` in text order and its distinct `licenses` sorted by name.

    The output has one row per input row, even for null or duplicate ids. Each match has a `license`, a `containment`
    and code point offsets `start` (inclusive) and `end` (exclusive). Overlapping matches are resolved by highest
    containment, then greatest length, then licence name. Null and empty texts have no matches.
    Texts are scanned in full, and no shuffle is needed.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index or LicenseIndex())
    return_type = (
        "array<struct<license:string, containment:double, start:bigint, end:bigint>>"
    )
    matches = apply_vectorized(
        lambda texts: broadcast_index.value.scan(texts),
        col(text_col),
        return_type,
        slice_bytes=2**20,
    )
    scanned = docs.select(col(id_col).alias("id"), matches.alias("matches"))
    license_names = sort_array(array_distinct("matches.license"))
    return scanned.select(
        col("id").alias(id_col), "matches", license_names.alias("licenses")
    )


def _select_non_overlapping_matches(matches: Iterable[_Match]) -> list[_Match]:
    covered_positions, selected = set(), []
    for match in sorted(
        matches, key=lambda match: (-match.containment, -match.shingles, *match[2:])
    ):
        positions = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
