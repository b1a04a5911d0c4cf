"""Score whole documents with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, A to Z is lowercased, and an end token is appended. A null or empty text consists
of the end token only. Tokens are identified by 64-bit keys.

The network has a dedicated symbol for each of the most frequent tokens. All other words are bucketed by prefix into
spelling groups, with one symbol per group. Within its group, a word's probability comes from its add-one smoothed
corpus count, with one count reserved for unseen words. This gives every corpus token its own probability while
keeping the network small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from wardlens.llm import gru
from wardlens.llm.arrays import (
    to_binary_array,
    to_struct_array,
    sizes_to_offsets,
    group_into_lists,
    lookup_indices,
    lookup_sorted_indices,
    get_string_buffers,
)
from wardlens.llm.storage import load_arrays, save_arrays
from wardlens.llm.tasks import map_batches, slice_by_bytes, apply_vectorized
from wardlens.llm.words import TokenizedTexts
from wardlens.operators.joins import lookup_join
from wardlens.sources.scratch import materialize

_END_KEY = 0
_NUM_SPELLING_GROUPS = 256
# Counting and scoring use larger slices than other operators, to pre-aggregate repeated tokens and fill the GRU lanes.
_SLICE_BYTES = 2**23

# One epoch in four stages, each given as (document hash buckets out of 16, learning rate).
_LEARNING_RATE_SCHEDULE = (
    (range(0, 1), 0.05),
    (range(1, 4), 0.04),
    (range(4, 9), 0.02),
    (range(9, 16), 0.008),
)
_TOKENS_PER_TRAINER = 2**20
_MAX_TRAINERS = 2**14


@dataclass(frozen=True)
class Vocabulary:
    """The size-bounded subset of the token counts that is broadcast to every task.

    `symbols` holds the network symbol for each of `own_keys`, followed by one for each spelling group. `frequencies`
    holds each symbol's add-one smoothed count. `common_keys` is sorted.
    """

    total: int
    distinct: int
    common_keys: np.ndarray
    common_counts: np.ndarray
    own_keys: np.ndarray
    symbols: np.ndarray
    frequencies: np.ndarray

    def encode(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and a mask of the tokens that fall back to their spelling group's symbol."""
        indices = lookup_indices(keys, self.own_keys)
        return (
            self.symbols[
                np.where(
                    indices < 0,
                    len(self.own_keys) + keys % _NUM_SPELLING_GROUPS,
                    indices,
                )
            ],
            indices < 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` is a materialized table with the `count` of every distinct training `token`."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: gru.Network

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.counts.write.parquet(f"{path}/counts")
        class_bounds, prior, weights = self.network
        save_arrays(f"{path}/vocabulary.npz", **vars(self.vocabulary))
        save_arrays(
            f"{path}/network.npz",
            class_bounds=class_bounds,
            prior=prior,
            **weights._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = load_arrays(f"{path}/network.npz")
        network = gru.Network(
            arrays.pop("class_bounds"), arrays.pop("prior"), gru.Weights(**arrays)
        )
        vocabulary = Vocabulary(**load_arrays(f"{path}/vocabulary.npz"))
        return cls(spark.read.parquet(f"{path}/counts"), vocabulary, network)


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 16,
    own_symbols: int = 2048,
    classes: int = 32,
    common_tokens: int = 2**21,
) -> LanguageModel:
    """Count every token in `docs` and train the network for one epoch.

    Documents are hash-partitioned across trainers that each train a replica, and the replicas are averaged after each
    stage of the epoch, so the model doesn't depend on the input partitioning. A token is common, and its count is
    broadcast, if its relative frequency is at least 1 / `common_tokens`, which caps their number at `common_tokens`.
    Duplicate rows are counted each time. With empty input, the end token and all spelling groups are equally likely.
    """
    partial_counts = map_batches(
        docs.select(text_col), _count_tokens, "token bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(counts, own_symbols, common_tokens)
    network = gru.Network.untrained(vocabulary.frequencies, width, classes)

    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        keys, doc_lengths = compute_token_keys(texts)
        symbols, _ = vocabulary_bc.value.encode(keys)
        return to_binary_array(
            symbols, sizes_to_offsets(doc_lengths) * symbols.itemsize
        )

    doc_hash = xxhash64(id_col, text_col)
    stage_col = lit(
        [
            stage
            for stage, (buckets, _) in enumerate(_LEARNING_RATE_SCHEDULE)
            for _ in buckets
        ]
    )[pmod(doc_hash, lit(16))]
    symbols = apply_vectorized(encode, col(text_col), "binary")
    encoded_df = materialize(
        docs.select(
            doc_hash.alias("draw"), symbols.alias("symbols"), stage_col.alias("part")
        ),
        by="part",
    )
    for stage, (buckets, learning_rate) in enumerate(_LEARNING_RATE_SCHEDULE):
        num_trainers = min(
            _MAX_TRAINERS,
            1 + vocabulary.total * len(buckets) // 16 // _TOKENS_PER_TRAINER,
        )
        stage_df = encoded_df.filter(col("part") == stage).repartitionById(
            num_trainers, F.hash("draw")
        )
        network = _train_and_average(
            network,
            stage_df.sortWithinPartitions("draw"),
            vocabulary.symbols.dtype,
            learning_rate,
        )
    return LanguageModel(counts, vocabulary, network)


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for every input row, regardless of its id.

    `score` is the model's log10 probability of the full text, without truncation. `base_score` is the same under an
    add-one smoothed unigram baseline. `n_known` counts the tokens that were seen in training.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    scores = apply_vectorized(
        lambda texts: _score_without_rare_counts(texts, *model_bc.value),
        col(text_col),
        "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>",
        _SLICE_BYTES,
    )
    partial_scores = materialize(
        docs.select(col(id_col).alias("id"), scores.alias("scores")).select(
            "id", "scores.*", monotonically_increasing_id().alias("row")
        )
    )
    rare_token_stats = (
        lookup_join(
            partial_scores.select("row", explode("rare").alias("token")),
            model.counts,
            "token",
            "row",
            "inner",
        )
        .groupBy("row")
        .agg(count("*").alias("found"), F.sum(log10(col("count") + 1)).alias("gain"))
    )
    correction = coalesce("gain", lit(0.0))
    return partial_scores.join(rare_token_stats, "row", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
        (col("base_score") + correction).alias("base_score"),
        (col("score") + correction).alias("score"),
        F.pow(10.0, -(col("score") + correction) / col("n_tokens")).alias("perplexity"),
    )


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of every token and the token count of each text. A key's lowest byte is its spelling group."""
    words = TokenizedTexts(texts)
    second_byte = np.where(
        words.ends - words.starts > 1, words.data[words.starts + 1], 0
    )
    keys = (
        words.fingerprints() << 8
        | words.data[words.starts] * np.uint8(29) + second_byte
    )
    return np.insert(keys.view(np.int64), words.bounds[1:], _END_KEY), words.counts + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in slice_by_bytes((batch[0] for batch in batches), _SLICE_BYTES):
        yield pa.record_batch(
            list(np.unique(compute_token_keys(texts)[0], return_counts=True)),
            ["token", "count"],
        )


def _build_vocabulary(
    counts: DataFrame, own_symbols: int, common_tokens: int
) -> Vocabulary:
    group_rows = (
        counts.groupBy(pmod("token", lit(_NUM_SPELLING_GROUPS)))
        .agg(F.sum("count"), count("*"))
        .collect()
    )
    group_stats = np.zeros((_NUM_SPELLING_GROUPS, 2), np.int64)
    for group, *stats in group_rows:
        group_stats[group] = stats
    total, distinct = map(int, group_stats.sum(axis=0))

    is_common = (col("count") >= total / common_tokens) | (col("token") == _END_KEY)
    keys, common_counts = (
        column.to_numpy()
        for column in counts.filter(is_common).toArrow().sort_by("token").columns
    )
    ranking = np.argsort(-common_counts, kind="stable")
    top_idx = ranking[keys[ranking] != _END_KEY][:own_symbols]
    own_keys = np.append(_END_KEY, keys[top_idx])
    own_counts = np.append(
        common_counts[keys == _END_KEY].sum(), common_counts[top_idx]
    )

    group_counts = group_stats.sum(axis=1)
    np.subtract.at(
        group_counts, own_keys % _NUM_SPELLING_GROUPS, own_counts + (own_counts > 0)
    )
    frequencies = np.append(own_counts, group_counts) + 1
    order = np.append(gru.END_SYMBOL, 1 + np.argsort(-frequencies[1:], kind="stable"))
    symbols = np.argsort(order).astype(np.min_scalar_type(len(order)))
    return Vocabulary(
        total, distinct, keys, common_counts, own_keys, symbols, frequencies[order]
    )


def _train_and_average(
    network: gru.Network, encoded_df: DataFrame, dtype: np.dtype, learning_rate: float
) -> gru.Network:
    """Train a replica of `network` on each partition and average their parameters, weighted by token count."""
    network_bc = encoded_df.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = gru.Trainer(network_bc.value, learning_rate)
        num_tokens = 0
        for batch in batches:
            symbols = get_string_buffers(batch["symbols"])[0].view(dtype)
            trainer.learn(symbols)
            num_tokens += len(symbols)
        weighted_params = num_tokens * np.concatenate(
            [[1.0], *(param.ravel() for param in trainer.network.weights)]
        )
        yield pa.record_batch({"weighted": [weighted_params.tobytes()]})

    replicas_rdd = map_batches(encoded_df, train_partition, "weighted binary").rdd
    sums = replicas_rdd.treeAggregate(
        np.zeros(1), lambda acc, row: acc + np.frombuffer(row.weighted), np.add, depth=3
    )
    if not sums[0]:
        return network
    mean_params = np.split(
        (sums[1:] / sums[0]).astype(np.float32),
        np.cumsum([param.size for param in network.weights]),
    )
    return network._replace(
        weights=gru.Weights(
            *(new.reshape(old.shape) for new, old in zip(mean_params, network.weights))
        )
    )


def _score_without_rare_counts(
    texts: pa.Array, vocabulary: Vocabulary, network: gru.Network
) -> pa.Array:
    """Score texts with rare (non-common) tokens treated as unseen, and list those tokens in `rare`.

    The caller adds log10(count + 1) for each rare token that it finds in the full counts table.
    """
    keys, doc_lengths = compute_token_keys(texts)
    symbols, in_group = vocabulary.encode(keys)
    text_idx = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    token_counts = np.append(vocabulary.common_counts, 0)[
        lookup_sorted_indices(keys, vocabulary.common_keys)
    ]
    log_counts = np.log10(token_counts + 1)
    is_rare = token_counts == 0
    within_group_log_probs = np.bincount(
        text_idx, in_group * (log_counts - np.log10(vocabulary.frequencies)[symbols])
    )
    return to_struct_array(
        n_tokens=doc_lengths,
        n_known=doc_lengths
        - np.bincount(text_idx[is_rare], minlength=len(doc_lengths)),
        base_score=np.bincount(text_idx, log_counts)
        - doc_lengths * math.log10(vocabulary.total + vocabulary.distinct + 1),
        score=network.log_likelihoods(symbols, doc_lengths) / math.log(10)
        + within_group_log_probs,
        rare=group_into_lists(keys[is_rare], text_idx[is_rare], len(doc_lengths)),
    )
