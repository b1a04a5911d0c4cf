"""Detect and remove benchmark contamination in training documents.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. A benchmark phrase
is any n-gram of `window` words in a benchmark item, or the entire item if it is shorter. A null text has no words.

Each task groups its documents into shards of a few megabytes, builds an FM-index over each shard's words, and
searches it for every phrase. Documents are never shuffled or split. Words are compared by value, not by hash.

Consecutive phrases overlap, so the half-window that a run of them shares (the anchor) is searched for first. Most
anchors don't occur in a shard, in which case a single search prunes the whole run.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
)

from wardlens.llm import storage
from wardlens.llm.arrays import (
    to_binary_array,
    to_struct_array,
    sizes_to_offsets,
    group_into_lists,
    list_element_indices,
    lookup_indices,
    get_string_buffers,
)
from wardlens.llm.fm_index import FMIndex
from wardlens.llm.tasks import slice_by_bytes, apply_vectorized
from wardlens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from wardlens.sources.scratch import materialize

_SHARD_BYTES = 2**22
_BROADCAST_BYTES = 2**26
_ROW_BYTES = 32
# Symbol that terminates each document in the FM-index. Word symbols start after it.
_BOUNDARY = 1


class _Items(NamedTuple):
    """A dictionary-encoded block of benchmark items.

    The words of item `i` are `codes[bounds[i]:bounds[i + 1]]`, as indices into `vocabulary`.
    """

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Items":
        words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        # Copy the ids, because serializing a slice would include its entire parent column.
        return cls(
            pa.concat_arrays([batch["item_id"]]),
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.bounds,
        )


BlockReader = Callable[[], Iterable[_Items]]


class _Hits(NamedTuple):
    """Merged spans of matched words (text index, first word, last word) and the benchmark items matched per text."""

    words: TokenizedTexts
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    items: list[pa.Table]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    shard_bytes: int = _SHARD_BYTES,
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Return `n_words`, `n_hit`, `spans` and `item_ids` for every input row, even if its id is null or duplicated.

    `benchmark` must have `item_id` and `text` columns. `n_hit` counts the words covered by any benchmark phrase.
    Overlapping and adjacent matches are merged into one span, `[start, end)` in code points. `item_ids` holds the
    sorted, distinct ids of the items with a phrase in the document; an item with a null id still matches words but
    isn't listed. An empty benchmark matches nothing.
    """
    read_blocks = _make_block_reader(benchmark, broadcast_bytes)

    def summarize_hits(texts: pa.Array) -> pa.Array:
        words, text_idx, first_word, last_word, item_matches = _find_hits(
            texts, read_blocks, window
        )
        start, end = (
            words.characters_before(offsets, text_idx)
            for offsets in (words.starts[first_word], words.ends[last_word])
        )
        if item_matches:
            matches = pa.concat_tables(item_matches).sort_by("text")
            item_ids = group_into_lists(
                matches["item_id"].combine_chunks(),
                matches["text"].to_numpy(),
                len(texts),
            )
        else:
            item_ids = pa.array([[]] * len(texts))
        return to_struct_array(
            n_words=words.counts,
            n_hit=np.bincount(text_idx, last_word - first_word + 1, len(texts)).astype(
                np.int64
            ),
            spans=group_into_lists(
                to_struct_array(start=start, end=end), text_idx, len(texts)
            ),
            item_ids=item_ids,
        )

    id_type = dict(benchmark.dtypes)["item_id"]
    schema = f"n_words bigint, n_hit bigint, spans array<struct<start:bigint, end:bigint>>, item_ids array<{id_type}>"
    hits = apply_vectorized(summarize_hits, col(text_col), schema, shard_bytes)
    return (
        docs.select(col(id_col).alias("id"), hits.alias("hits"))
        .select(col("id").alias(id_col), "hits.*")
        .withColumn("item_ids", sort_array(array_distinct(array_compact("item_ids"))))
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    length_col: str | None = None,
    window: int = 10,
    shard_bytes: int = _SHARD_BYTES,
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Remove every contaminated span from the texts, dropping the rows that lose all their words.

    Removing a span can join the surrounding words into a new match, so edited texts are rescanned until none is found.
    In edited rows, `length_col` is set to the new number of code points. Rows without a match are unchanged.
    """
    read_blocks = _make_block_reader(benchmark, broadcast_bytes)

    def clean_texts(texts: pa.Array) -> pa.Array:
        result = pa.nulls(len(texts), pa.large_binary())
        row_idx = np.arange(len(texts))
        while len(texts) and len((hits := _find_hits(texts, read_blocks, window)).text):
            edited_idx = np.unique(hits.text)
            texts = _remove_spans(texts, hits).take(edited_idx)
            row_idx = row_idx[edited_idx]
            result = pc.replace_with_mask(
                result, pa.array(np.bincount(row_idx, minlength=len(result)) > 0), texts
            )
        return to_struct_array(
            text=result,
            emptied=pc.and_(
                result.is_valid(), TokenizedTexts(result, NOT_ALPHANUMERIC).counts == 0
            ),
        )

    edits = apply_vectorized(
        clean_texts, col(text_col), "text binary, emptied boolean", shard_bytes
    )
    cleaned_text = col("edit.text").cast("string")
    updated_cols = {text_col: cleaned_text, length_col: length(cleaned_text)}
    retained_df = docs.select(struct("*").alias("row"), edits.alias("edit")).filter(
        ~col("edit.emptied")
    )
    return retained_df.select(
        [
            coalesce(updated_cols.get(name, lit(None)), retained_df.row[name]).alias(
                name
            )
            for name in docs.columns
        ]
    )


def _make_block_reader(benchmark: DataFrame, broadcast_bytes: int) -> BlockReader:
    """Return a function that tasks call to read all items: from a broadcast if small, else from shared storage."""
    items_df = benchmark.select("item_id", "text").dropna(subset="text")
    (total_bytes,) = items_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()
    if (total_bytes or 0) <= broadcast_bytes:
        blocks = list(
            map(
                _Items.of,
                slice_by_bytes(items_df.toArrow().combine_chunks().to_batches()),
            )
        )
        blocks_bc = items_df.sparkSession.sparkContext.broadcast(blocks)
        return lambda: blocks_bc.value

    files = [unquote(file) for file in materialize(items_df).inputFiles()]

    def stream_blocks() -> Iterable[_Items]:
        for filesystem, path in map(storage.locate, files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from map(
                    _Items.of,
                    slice_by_bytes(
                        file.iter_batches(batch_size=4096, use_threads=False)
                    ),
                )

    return stream_blocks


def _find_hits(texts: pa.Array, read_blocks: BlockReader, window: int) -> _Hits:
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + _BOUNDARY + 1, words.bounds[1:], _BOUNDARY
        )
    )
    text_starts = sizes_to_offsets(words.counts + 1)

    coverage_delta = np.zeros(text_starts[-1] + 1, np.int32)
    item_matches = []
    for block in read_blocks():
        vocab_idx = lookup_indices(block.vocabulary, encoded.dictionary)
        symbols = np.where(vocab_idx < 0, 0, vocab_idx + _BOUNDARY + 1)[block.codes]
        item_idx, starts, lengths = _find_candidate_phrases(
            index, symbols, block.bounds, window
        )
        first_rows, counts = index.search(symbols, starts, lengths)
        if not counts.any():
            continue

        # Deduplicate the matches so that a phrase shared by many items is located only once.
        matches = np.column_stack((first_rows, counts, lengths))[counts > 0]
        unique_phrases, match_to_phrase = np.unique(
            matches, axis=0, return_inverse=True
        )
        phrase_idx, offsets = list_element_indices(unique_phrases[:, 1])
        positions = index.locate(unique_phrases[phrase_idx, 0] + offsets)
        np.add.at(coverage_delta, positions, 1)
        np.add.at(coverage_delta, positions + unique_phrases[phrase_idx, 2], -1)

        phrase_texts = _drop_duplicate_rows(
            pa.table(
                {
                    "phrase": phrase_idx,
                    "text": np.searchsorted(text_starts, positions, "right") - 1,
                }
            )
        )
        phrase_items = _drop_duplicate_rows(
            pa.table({"phrase": match_to_phrase.ravel(), "item": item_idx[counts > 0]})
        )
        pairs = _drop_duplicate_rows(
            phrase_texts.join(phrase_items, "phrase", use_threads=False).select(
                ["text", "item"]
            )
        )
        item_matches.append(
            pa.table({"text": pairs["text"], "item_id": block.ids.take(pairs["item"])})
        )

    span_bounds = np.flatnonzero(np.diff(np.cumsum(coverage_delta) > 0, prepend=False))
    text_idx = np.searchsorted(text_starts, span_bounds[::2], "right") - 1
    return _Hits(
        words,
        text_idx,
        span_bounds[::2] - text_idx,
        span_bounds[1::2] - 1 - text_idx,
        item_matches,
    )


def _find_candidate_phrases(
    index: FMIndex, symbols: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start offset and length of each candidate phrase.

    Candidates are the windows whose anchor occurs in the index, plus all non-empty items shorter than `window`.
    Anchors are spaced so that every window fully contains exactly one.
    """
    anchor_length = -(-window // 2)
    stride = window - anchor_length + 1
    anchors = np.arange(0, len(symbols) - anchor_length + 1, stride)
    _, counts = index.search(symbols, anchors, np.full(len(anchors), anchor_length))
    starts = (anchors[counts > 0, None] - np.arange(stride)).ravel()
    item_idx = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = (starts >= 0) & (starts + window <= bounds[item_idx + 1])

    item_lengths = np.diff(bounds)
    short_items = np.flatnonzero((item_lengths > 0) & (item_lengths < window))
    item_idx = np.append(item_idx[in_bounds], short_items)
    return (
        item_idx,
        np.append(starts[in_bounds], bounds[short_items]),
        np.minimum(item_lengths[item_idx], window),
    )


def _drop_duplicate_rows(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _remove_spans(texts: pa.Array, hits: _Hits) -> pa.Array:
    data, bounds = get_string_buffers(texts)
    starts = hits.words.starts[hits.first]
    sizes = hits.words.ends[hits.last] - starts
    span_idx, offsets = list_element_indices(sizes)
    removed_bytes = np.bincount(hits.text, sizes, len(texts)).astype(np.int64)
    return to_binary_array(
        np.delete(data, starts[span_idx] + offsets),
        bounds - sizes_to_offsets(removed_bytes),
    )
