"""Byte-level BPE encoding and decoding that splits texts at guaranteed token boundaries.

Every merge produces a token, so a byte pair that occurs in no vocabulary token is always a token boundary. So are the
pre-tokenizer's word boundaries. The fragments between these boundaries are independent: each distinct fragment is
encoded once per batch, and the resulting ids are concatenated.
"""

import json
import re
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, normalizers

from wardlens.llm.arrays import (
    to_list_array,
    to_binary_array,
    to_struct_array,
    sizes_to_offsets,
    lookup_indices,
    lookup_sorted_indices,
    get_string_buffers,
)
from wardlens.llm.tasks import apply_vectorized

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = re.compile("'(?:s|t|re|ve|m|ll|d)")
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 2**22


class BytePairCodec:
    """A byte-level BPE encoder and decoder loaded from a tokenizer JSON file. Other tokenizer types are rejected."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._kinds = _build_character_class_table()

        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if token not in self._added
        }
        token_bytes, token_offsets = get_string_buffers(
            pa.array(list(id_to_bytes.values()))
        )
        non_initial_idx = np.delete(np.arange(len(token_bytes)), token_offsets[:-1])
        self._forced = np.ones(2**16, bool)
        self._forced[
            token_bytes[non_initial_idx - 1].astype(np.uint16) << 8
            | token_bytes[non_initial_idx]
        ] = False

        id_to_bytes |= {id_: token.encode() for token, id_ in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._pairs = np.sort(pairs)
        self._ranks = np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(texts)
        fragment_offsets = self.cuts(data, offsets)
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(fragment_offsets, offsets)],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, offsets = get_string_buffers(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = to_binary_array(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the fragment boundaries for the texts in `data`, delimited by `offsets`."""
        text = data.tobytes().decode()
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        char_offsets = np.searchsorted(byte_offsets, offsets)
        added_token_pattern = re.compile(
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        added_token_spans = [
            match.span()
            for start, stop in zip(char_offsets, char_offsets[1:])
            for match in added_token_pattern.finditer(text, start, stop)
        ]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._forced.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[
            byte_offsets[
                self._word_cuts(
                    text, np.append(char_offsets, added_token_spans).astype(np.int64)
                )
            ]
        ] = True
        for start, stop in added_token_spans:
            is_boundary[byte_offsets[start] + 1 : byte_offsets[stop]] = False
        return np.flatnonzero(is_boundary)

    def _word_cuts(self, text: str, segment_offsets: np.ndarray) -> np.ndarray:
        """Return the character offsets at which the byte-level pre-tokenizer would split each segment of `text`.

        Its pattern matches runs of letters, numbers, other symbols and whitespace. The last whitespace character
        before a word is split from its run, and joins the word if it is a space. English contractions are split off.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        char_class = self._kinds.take(code_points)
        is_segment_boundary = np.zeros(len(code_points) + 1, bool)
        is_segment_boundary[segment_offsets] = True
        is_space_before_word = (
            (char_class[:-1] == _SPACE)
            & (char_class[1:] != _SPACE)
            & ~is_segment_boundary[1:-1]
        )
        is_boundary = is_segment_boundary.copy()
        is_boundary[1:-1] |= (char_class[:-1] != char_class[1:]) & ~(
            is_space_before_word & (code_points[:-1] == ord(" "))
        )
        is_boundary[:-2] |= is_space_before_word
        for start, stop in map(re.Match.span, _CONTRACTIONS.finditer(text)):
            if is_boundary[start] and not is_segment_boundary[start + 1 : stop].any():
                is_boundary[start + 1], is_boundary[stop] = False, True
        return np.flatnonzero(is_boundary)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode all fragments in one vectorized loop. Each iteration applies every fragment's lowest-rank merge."""
        data, offsets = get_string_buffers(fragments)
        result = np.full(len(data), -1, np.int32)
        added_token_idx = lookup_indices(
            fragments,
            pa.array([token.encode() for token in self._added], pa.large_binary()),
        )
        result[offsets[:-1]] = np.append(list(self._added.values()), -1)[
            added_token_idx
        ]

        fragment_idx = np.repeat(
            np.arange(len(fragments), dtype=np.int32), np.diff(offsets)
        )
        positions = np.flatnonzero(added_token_idx[fragment_idx] < 0)
        ids, fragment_idx = self._byte_ids[data[positions]], fragment_idx[positions]
        ranks, is_stale = np.full(len(ids), _NO_MERGE, np.int32), np.ones(
            len(ids), bool
        )
        while len(ids):
            is_same_fragment = fragment_idx[:-1] == fragment_idx[1:]
            left_idx = np.flatnonzero(is_same_fragment & (is_stale[:-1] | is_stale[1:]))
            ranks[left_idx] = self._ranks[
                lookup_sorted_indices(
                    ids[left_idx].astype(np.int64) << 32 | ids[left_idx + 1],
                    self._pairs,
                )
            ]
            fragment_starts = np.append(0, np.flatnonzero(~is_same_fragment) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, fragment_starts),
                np.diff(fragment_starts, append=len(ids)),
            )
            is_active = min_ranks != _NO_MERGE
            result[positions[~is_active]] = ids[~is_active]

            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # When a pair overlaps itself, as in "aaaaa", merge every other occurrence, starting from the left.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            is_stale = np.zeros(len(ids), bool)
            ids[merge_idx], ranks[merge_idx], is_stale[merge_idx] = (
                self._merged[ranks[merge_idx]],
                _NO_MERGE,
                True,
            )
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            ids, ranks, is_stale, positions, fragment_idx = (
                values[active_idx]
                for values in (ids, ranks, is_stale, positions, fragment_idx)
            )
        token_positions = np.flatnonzero(result >= 0)
        return to_list_array(
            result[token_positions], np.searchsorted(token_positions, offsets)
        )


def encode(text: Column, codec: BytePairCodec) -> Column:
    """Encode the full text as token ids, without adding special tokens.

    Null is treated as empty, and special tokens in the text map to their ids. Invalid UTF-8 bytes are read as the
    replacement character.
    """
    broadcast_codec = SparkSession.active().sparkContext.broadcast(codec)
    return apply_vectorized(
        lambda texts: broadcast_codec.value.encode(texts),
        make_valid_utf8(text),
        "array<int>",
        _SLICE_BYTES,
    )


def decode(ids: Column, codec: BytePairCodec) -> Column:
    """Decode token ids to text, including special tokens.

    A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8 bytes decode to the
    replacement character.
    """
    broadcast_codec = SparkSession.active().sparkContext.broadcast(codec)
    return apply_vectorized(
        lambda id_lists: broadcast_codec.value.decode(id_lists), ids, "string"
    )


def round_trip(
    docs: DataFrame,
    codec: BytePairCodec,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `token_ids` (as from `encode`) and their `decoded` text for every input row, regardless of its id.

    Both steps run in the same Python worker, so the ids are transferred to the JVM only once.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return to_struct_array(token_ids=ids, decoded=broadcast_codec.value.decode(ids))

    result_struct = apply_vectorized(
        encode_and_decode,
        make_valid_utf8(text_col),
        "token_ids array<int>, decoded string",
        _SLICE_BYTES,
    )
    return docs.select(col(id_col).alias("id"), result_struct.alias("both")).select(
        col("id").alias(id_col), "both.*"
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each vocabulary character to the byte it represents. Unprintable bytes use code points from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }


@cache
def _build_character_class_table() -> np.ndarray:
    """Return the character class of every code point, using the Unicode version of `tokenizers`, not Python's."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    non_surrogates = np.delete(
        np.arange(len(char_classes), dtype="<u4"), slice(0xD800, 0xE000)
    )
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        filter_to_class = normalizers.Replace(Regex(negated_pattern), "").normalize_str
        for code_points in np.array_split(non_surrogates, 100):
            class_chars = filter_to_class(code_points.tobytes().decode("utf-32-le"))
            char_classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = (
                char_class
            )
    return char_classes
