"""Toxicity scoring with two Kneser-Ney language models, one for toxic text and one for ordinary text.

Text is lowercased and split on ASCII punctuation and whitespace. Long words are split into a stem and a suffix token,
so unseen forms of a known stem still match. Both models are interpolated bigram models over continuation counts: an
n-gram is counted once per distinct preceding token. Duplicates and repetition therefore have almost no effect.

Independently trained models would differ by chance on every rare n-gram, and that noise would mask the signal from a
few insults. The models therefore share their counts, and an n-gram gets its own class split only when the training
examples provide strong evidence for it. All other n-grams inherit the split of their backoff distribution.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    lower,
    octet_length,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    list_element_indices,
    mix64,
    lookup_sorted_indices,
)
from wardlens.llm.storage import load_arrays, save_arrays
from wardlens.llm.tasks import map_batches, slice_by_bytes, apply_vectorized
from wardlens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from wardlens.operators.joins import union_all
from wardlens.sources.scratch import materialize

_STEM_BYTES = 6
_START_TOKEN = 0
# The bigram discount reduces a count of 1 to zero, so singleton bigrams can be pruned.
_UNIGRAM_DISCOUNT, _BIGRAM_DISCOUNT = 0.75, 1.0
# An n-gram gets its own class split given this much evidence (in nats) that its odds differ by at least this ratio.
_MIN_EVIDENCE, _MIN_ODDS_RATIO = 3.0, 4.0


@dataclass(frozen=True)
class KneserNey:
    """Parameters of both language models. In each value array, row 0 is the ordinary class and row 1 the toxic class.

    `unigram` and `backoff` align with the sorted `tokens`, and `bigram` with the sorted `pairs`. The last column holds
    the values for unseen keys.
    """

    tokens: np.ndarray
    unigram: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    bigram: np.ndarray

    def probabilities(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return P(token | previous) for each class."""
        context_idx, token_idx = (
            lookup_sorted_indices(keys, self.tokens) for keys in (previous, token)
        )
        pair_idx = lookup_sorted_indices(_bigram_keys(previous, token), self.pairs)
        return self.bigram.take(pair_idx, 1) + self.backoff.take(
            context_idx, 1
        ) * self.unigram.take(token_idx, 1)

    def mean_log_likelihoods(self, texts: pa.Array) -> pa.Array:
        tokens, sizes = _tokenize(texts)
        log_probs = np.log(self.probabilities(_previous_tokens(tokens, sizes), tokens))
        text_idx = np.repeat(np.arange(len(sizes)), sizes)
        ordinary, toxic = (
            np.bincount(text_idx, values, len(sizes)) / np.maximum(sizes, 1)
            for values in log_probs
        )
        return to_struct_array(
            toxic_log_likelihood=toxic, ordinary_log_likelihood=ordinary
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated classifier whose toxic log-odds are `intercept` plus `slope` times the mean log-likelihood ratio."""

    models: KneserNey
    slope: float = 0.0
    intercept: float = -math.inf

    def save(self, path: str) -> None:
        save_arrays(
            path, slope=self.slope, intercept=self.intercept, **vars(self.models)
        )

    @classmethod
    def load(cls, path: str) -> "ToxicityModel":
        arrays = load_arrays(path)
        slope = arrays.pop("slope")
        intercept = arrays.pop("intercept")
        return cls(KneserNey(**arrays), slope, intercept)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 8000,
    max_bytes: int = 2**25,
) -> ToxicityModel:
    """Train on documents labeled 0 or 1, using at most `max_examples` documents and `max_bytes` of text per class.

    Examples are sampled by id hash, and the sample limits also bound the model size. Null ids and other labels are
    ignored, ids are deduplicated, and an id with both labels is treated as toxic. With no toxic examples, every score
    is 0. With only toxic examples, every text gets the same high score.
    """
    examples = _sample_examples(
        docs, labels, id_col, text_col, label_col, max_examples, max_bytes
    )
    trigrams = map_batches(
        examples,
        _extract_trigrams,
        "earlier int, previous bigint, token bigint, label int",
    )
    bigrams = materialize(
        trigrams.distinct()
        .groupBy("previous", "token")
        .agg(count("*").alias("seen"), F.sum("label").alias("toxic"))
    )
    model = ToxicityModel(_estimate_kneser_ney(bigrams))
    scored = examples.select(
        _log_likelihoods(col("text"), model).alias("fit"), "label", "weight"
    )
    slope, intercept = _fit_platt_scaling(
        *_collect_sorted_arrays(
            scored.select(_log_likelihood_ratio(col("fit")), "label", "weight")
        )
    )
    return replace(model, slope=slope, intercept=intercept)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the `score` and both mean per-token log-likelihoods for every input row, even with a null or duplicate id.

    The score is the probability that the text is toxic. Null, empty and wordless texts get 0 for all three values.
    """
    scored = docs.select(
        col(id_col).alias("id"), _log_likelihoods(col(text_col), model).alias("fit")
    )
    return scored.select(
        col("id").alias(id_col),
        _toxic_probability(col("fit"), model).alias("score"),
        "fit.*",
    )


def filter_non_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = docs.select(
        struct("*").alias("row"), _log_likelihoods(col(text_col), model).alias("fit")
    )
    return scored.filter(_toxic_probability(col("fit"), model) < threshold).select(
        "row.*"
    )


def _log_likelihoods(text: Column, model: ToxicityModel) -> Column:
    bc_models = SparkSession.active().sparkContext.broadcast(model.models)
    return_type = "toxic_log_likelihood double, ordinary_log_likelihood double"
    return apply_vectorized(
        lambda texts: bc_models.value.mean_log_likelihoods(texts),
        lower(text),
        return_type,
    )


def _log_likelihood_ratio(log_likelihoods: Column) -> Column:
    return (
        log_likelihoods["toxic_log_likelihood"]
        - log_likelihoods["ordinary_log_likelihood"]
    )


def _toxic_probability(log_likelihoods: Column, model: ToxicityModel) -> Column:
    odds_against = exp(
        -model.intercept - model.slope * _log_likelihood_ratio(log_likelihoods)
    )
    return when(log_likelihoods["ordinary_log_likelihood"] == 0, 0.0).otherwise(
        1 / (1 + odds_against)
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Return a stratified sample with lowercased `text`, `label`, and a `weight` that restores the class balance."""
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    labeled = materialize(doc_labels.join(texts.select("id").distinct(), "id"))
    sort_keys = [xxhash64("id"), "id"]
    sampled_ids = union_all(
        [
            labeled.filter(col("label") == label)
            .orderBy(*sort_keys)
            .limit(max_examples)
            for label in (0, 1)
        ]
    )
    sampled_docs = materialize(
        texts.join(broadcast(sampled_ids), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )

    class_window = Window.partitionBy("label")
    within_budget = (
        sampled_docs.select(
            "id", "label", coalesce(octet_length("text"), lit(0)).alias("bytes")
        )
        .filter(col("bytes") <= max_bytes)
        .withColumn("so_far", F.sum("bytes").over(class_window.orderBy(*sort_keys)))
        .filter(col("so_far") <= max_bytes)
        .join(labeled.groupBy("label").count(), "label")
        .select("id", (col("count") / count("*").over(class_window)).alias("weight"))
    )
    examples = sampled_docs.join(broadcast(materialize(within_budget)), "id")
    return examples.select(lower("text").alias("text"), "label", "weight")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every stem and suffix token, and the token count of each text."""
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    lengths = words.ends - words.starts
    tokens_per_word = 1 + (lengths > _STEM_BYTES)
    word_idx, is_suffix = list_element_indices(tokens_per_word)
    token_lengths = np.where(
        is_suffix,
        lengths[word_idx] - _STEM_BYTES,
        np.minimum(lengths[word_idx], _STEM_BYTES),
    )
    hashes = (
        words.hash_ranges(
            words.starts[word_idx] + is_suffix * _STEM_BYTES, token_lengths
        ).view(np.int64)
        ^ is_suffix
    )
    return hashes, np.diff(sizes_to_offsets(tokens_per_word)[words.bounds])


def _previous_tokens(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each token's predecessor, or `_START_TOKEN` at the start of a text."""
    previous = np.append(_START_TOKEN, tokens)
    previous[sizes_to_offsets(sizes)] = _START_TOKEN
    return previous[:-1]


def _bigram_keys(previous: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix64(previous).view(np.int64) ^ token


def _extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches):
        token, sizes = _tokenize(batch["text"])
        previous = _previous_tokens(token, sizes)
        earlier = _previous_tokens(previous, sizes).astype(np.int32)
        label = np.repeat(batch["label"].to_numpy(), sizes)
        yield pa.record_batch(
            {"earlier": earlier, "previous": previous, "token": token, "label": label}
        )


def _estimate_kneser_ney(bigrams: DataFrame) -> KneserNey:
    """Estimate smoothed probabilities from bigram counts. For each class, they sum to 1 in every context."""
    as_target = bigrams.selectExpr(
        "token", "seen", "toxic", "1 AS before", "0 AS after"
    )
    as_context = bigrams.selectExpr("previous", "0", "0", "0", "1")
    token_stats = (
        as_target.union(as_context)
        .groupBy("token")
        .sum("seen", "toxic", "before", "after")
    )
    tokens, counts, toxic_counts, num_predecessors, num_successors = (
        _collect_sorted_arrays(token_stats)
    )
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    token_share = _estimate_toxic_share(
        toxic_counts, counts, np.full(len(tokens), base_rate)
    )
    class_counts = _split_counts_by_class(
        np.maximum(num_predecessors - _UNIGRAM_DISCOUNT, 0), token_share, base_rate
    )
    backoff_mass = _UNIGRAM_DISCOUNT * max(np.count_nonzero(num_predecessors), 1)
    unigram = (
        np.pad(class_counts, ((0, 0), (0, 1))) + backoff_mass / (len(tokens) + 1)
    ) / (class_counts.sum(axis=1, keepdims=True) + backoff_mass)

    previous, token, counts, toxic_counts = _collect_sorted_arrays(
        bigrams.filter(col("seen") > _BIGRAM_DISCOUNT)
    )
    context_idx, token_idx = (
        lookup_sorted_indices(keys, tokens) for keys in (previous, token)
    )
    class_counts = _split_counts_by_class(
        counts - _BIGRAM_DISCOUNT,
        _estimate_toxic_share(toxic_counts, counts, token_share[token_idx]),
        base_rate,
    )
    backoff_mass = _BIGRAM_DISCOUNT * np.maximum(np.append(num_successors, 0), 1)
    totals = (
        np.stack(
            [
                np.bincount(context_idx, values, len(backoff_mass))
                for values in class_counts
            ]
        )
        + backoff_mass
    )
    pairs = _bigram_keys(previous, token)
    order = np.argsort(pairs)
    bigram = np.pad((class_counts / totals[:, context_idx])[:, order], ((0, 0), (0, 1)))
    unigram, backoff, bigram = (
        np.ascontiguousarray(array, np.float32)
        for array in (unigram, backoff_mass / totals, bigram)
    )
    return KneserNey(tokens, unigram, backoff, pairs[order], bigram)


def _estimate_toxic_share(
    toxic_counts: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return each n-gram's smoothed toxic share if it differs significantly from `prior`, and `prior` otherwise."""
    share = (toxic_counts + 0.1 * prior) / (counts + 0.1)
    cutoff_odds = (
        prior
        / (1 - prior)
        * np.where(share > prior, _MIN_ODDS_RATIO, 1 / _MIN_ODDS_RATIO)
    )
    cutoff = cutoff_odds / (1 + cutoff_odds)
    evidence = toxic_counts * np.log(share / cutoff) + (counts - toxic_counts) * np.log(
        (1 - share) / (1 - cutoff)
    )
    return np.where(
        ((share > cutoff) == (share > prior)) & (evidence >= _MIN_EVIDENCE),
        share,
        prior,
    )


def _split_counts_by_class(
    counts: np.ndarray, toxic_share: np.ndarray, base_rate: float
) -> np.ndarray:
    """Split the counts between the two classes, rescaling each class to the size of the full sample."""
    return counts * np.stack(
        ((1 - toxic_share) / (1 - base_rate), toxic_share / base_rate)
    )


def _fit_platt_scaling(
    log_ratio: np.ndarray, label: np.ndarray, weight: np.ndarray
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept. Smoothed targets keep both finite for separable classes."""
    num_toxic = int(label.sum())
    if not num_toxic:
        return 0.0, -math.inf
    target = np.where(
        label, (num_toxic + 1) / (num_toxic + 2), 1 / (len(label) - num_toxic + 2)
    )
    features = np.column_stack((log_ratio, np.ones(len(log_ratio))))

    def log_loss(params: np.ndarray) -> float:
        return weight @ (
            np.logaddexp(0, features @ params) - target * (features @ params)
        )

    params, improvement = np.zeros(2), math.inf
    while improvement > 1e-9:
        predicted = 0.5 + 0.5 * np.tanh(0.5 * features @ params)
        hessian = features.T * (weight * predicted * (1 - predicted)) @ features
        newton_step = np.linalg.lstsq(
            hessian, features.T @ (weight * (target - predicted))
        )[0]
        next_params = min(
            (params + newton_step / 2**halvings for halvings in range(30)), key=log_loss
        )
        params, improvement = next_params, log_loss(params) - log_loss(next_params)
    return float(params[0]), float(params[1])


def _collect_sorted_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect the columns as NumPy arrays sorted by the first column. `df` must be bounded by the sample size."""
    table = df.toArrow()
    return [
        column.to_numpy()
        for column in table.take(np.argsort(table[0].to_numpy(), kind="stable")).columns
    ]
