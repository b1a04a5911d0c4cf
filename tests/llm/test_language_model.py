import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from wardlens.llm import gru, language_model, queries


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture
def network():
    """Return a small GRU network with random double-precision weights."""
    untrained = gru.Network.untrained(
        np.array([5.0, 90, 40, 20, 9, 4, 2, 1, 1]), width=4, classes=3
    )
    rng = np.random.default_rng(0)
    return untrained._replace(
        weights=gru.Weights(
            *(rng.normal(0, 0.7, param.shape) for param in untrained.weights)
        )
    )


def reference_log_likelihood(network, symbols):
    """Compute one document's log-likelihood step by step with the standard GRU equations."""
    embedding, w_input, w_hidden, w_output = network.weights
    bounds = network.class_bounds
    n_classes = len(network.class_bounds) - 1
    state = np.zeros(4)
    previous = gru.END_SYMBOL
    total = 0.0
    for symbol in symbols:
        x = embedding[previous]
        update_gate = 1 / (1 + np.exp(-(x @ w_input[0] + state @ w_hidden[0] + 2)))
        reset_gate = 1 / (1 + np.exp(-(x @ w_input[1] + state @ w_hidden[1])))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            x @ w_input[2] + reset_gate * (state @ w_hidden[2])
        )
        mass = network.prior * np.exp(w_output @ state)
        class_id = np.searchsorted(bounds, symbol, "right") - 1
        prob_in_class = (
            mass[n_classes:][symbol]
            / mass[n_classes:][bounds[class_id] : bounds[class_id + 1]].sum()
        )
        previous = symbol
        total = total + math.log(
            mass[class_id] / mass[:n_classes].sum() * prob_in_class
        )
    return total


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, window
):
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, 9, size), gru.END_SYMBOL]
        for size in (0, 150, 3, 0, 40, 41, 1, 70)
    ]
    scores = network.log_likelihoods(
        np.concatenate(docs).astype(np.uint16), np.array(list(map(len, docs))), window
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in docs], rel=1e-5
    )


def test_factored_softmax_sums_to_one(network):
    assert sum(
        math.exp(reference_log_likelihood(network, [symbol])) for symbol in range(9)
    ) == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    docs = [[3, 1, 8, gru.END_SYMBOL], [2, 2, 7, 5, 1, gru.END_SYMBOL]]
    targets = np.concatenate(docs)[:, None]
    gradients, _ = network.gradients(
        np.roll(targets, 1), targets, network.blank_state(1)
    )
    for param, gradient in zip(network.weights, gradients):
        for index in np.ndindex(param.shape):
            losses = []
            for delta in (1e-5, -2e-5, 1e-5):
                param[index] += delta
                losses.append(
                    -sum(reference_log_likelihood(network, doc) for doc in docs)
                    / len(targets)
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-5
            )


def test_counts_and_base_scores_are_exact_with_broadcast_or_join(spark, as_if_large):
    train_rows = EDGE_CASE_ROWS
    test_rows = [
        *EDGE_CASE_ROWS,
        (20, "never seen before, THE " + generate_text(9, 40)),
    ]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    denominator = counts.total() + len(counts) + 1

    def train_and_score(docs, **options):
        model = language_model.train(docs, own_symbols=5, **options)
        assert model.vocabulary.total == counts.total()
        return sorted(
            language_model.score(documents(spark, test_rows), model).collect(),
            key=lambda row: str(row[:4]),
        )

    broadcast_rows = train_and_score(documents(spark, train_rows))
    joined_rows = train_and_score(
        documents(spark, train_rows).repartition(3), common_tokens=50
    )
    expected = Counter()
    for doc_id, text in test_rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        expected[
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 4),
        ] += 1
    assert (
        Counter((*row[:3], round(row.base_score, 4)) for row in broadcast_rows)
        == expected
    )
    assert (
        Counter((*row[:3], round(row.base_score, 4)) for row in joined_rows) == expected
    )
    assert [row.score for row in joined_rows] == pytest.approx(
        [row.score for row in broadcast_rows], rel=1e-5
    )
    assert all(-math.inf < row.score < 0 for row in broadcast_rows)


@pytest.fixture(scope="module")
def small_model(spark):
    return language_model.train(
        documents(spark, [(1, generate_text(5, 400))]), own_symbols=3
    )


def test_save_and_load_preserves_scores(spark, small_model, tmp_path):
    small_model.save(str(tmp_path))
    docs = documents(spark, [(1, generate_text(6, 50))])
    loaded_model = language_model.LanguageModel.load(spark, str(tmp_path))
    assert (
        language_model.score(docs, loaded_model).collect()
        == language_model.score(docs, small_model).collect()
    )


def test_learns_word_order(spark):
    train_df = documents(
        spark, [(doc_id, "one two three four five " * 20) for doc_id in range(400)]
    )
    test_df = documents(
        spark,
        [(1, "one two three four five " * 4), (2, "five three one four two " * 4)],
    )
    in_order, shuffled = sorted(
        language_model.score(test_df, language_model.train(train_df)).collect()
    )
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert in_order.perplexity < 2 and shuffled.score < shuffled.base_score


def test_spelling_group_frequency_sums_smoothed_word_counts(small_model):
    vocabulary = small_model.vocabulary
    keys, counts = np.unique(
        language_model.compute_token_keys(pa.array([generate_text(5, 400)]))[0],
        return_counts=True,
    )
    symbols, in_group = vocabulary.encode(keys)
    for symbol in set(symbols[in_group]):
        assert (counts[symbols == symbol] + 1).sum() + 1 == vocabulary.frequencies[
            symbol
        ]


def test_handles_empty_input(spark):
    model = language_model.train(documents(spark, []))
    assert language_model.score(documents(spark, []), model).isEmpty()
    (row,) = language_model.score(documents(spark, [(1, "two words")]), model).collect()
    assert row[1:5] == (3, 0, 0.0, pytest.approx(3 * math.log10(1 / 257)))


def test_beats_unigram_baseline_on_held_out_documents(spark, small_export):
    rows = [
        row
        for row in queries.language_model_scores(spark, small_export).collect()
        if row.held_out
    ]
    assert (
        sum(row.score - row.base_score for row in rows)
        / sum(row.n_tokens for row in rows)
        > 0.2
    )
