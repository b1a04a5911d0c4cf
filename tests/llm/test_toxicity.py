import numpy as np
import pytest

from tests.comparison import bag, create_df
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    rude,
    with_conflicting_columns,
)
from wardlens.llm import queries, toxicity


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id bigint, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on examples where a third are duplicates of one toxic text, plus edge-case rows and labels."""
    texts = [
        *map(rude, range(30)),
        *[rude(30, 300)] * 100,
        *(generate_text(seed, 100) for seed in range(130, 300)),
    ]
    label_rows = [(100 + i, int(i < 130)) for i in range(300)]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (8, 0),
        (8, 0),
        (100, 0),
        (999, 1),
    ]
    return toxicity.train(
        documents(spark, [*enumerate(texts, 100), *EDGE_CASE_ROWS]),
        labels(spark, label_rows + edge_case_labels),
    )


def test_classifies_unseen_texts(spark, model):
    without_toxic_words = " ".join(
        word for word in rude(30, 300).split() if word not in TOXIC_WORDS
    )
    toxic_texts = [
        *(rude(seed) for seed in range(500, 520)),
        "You BLARGHEST!",
        f"{generate_text(1, 5000)} {'grok snarf ' * 100}",
    ]
    clean_texts = [
        *(generate_text(seed, 100) for seed in range(520, 560)),
        without_toxic_words,
    ]
    rows = sorted(
        toxicity.score(
            documents(spark, list(enumerate(toxic_texts + clean_texts))), model
        ).collect()
    )
    assert [row.score >= 0.3 for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


def test_probabilities_sum_to_one_for_both_models(model):
    unseen_token = 12345
    next_tokens = np.append(model.models.tokens, unseen_token)
    lowest_backoff_tokens = model.models.tokens[
        np.argsort(model.models.backoff[1, :-1])[:20]
    ]
    for context in (*lowest_backoff_tokens, *next_tokens[-5:]):
        totals = model.models.probabilities(
            np.full(len(next_tokens), context), next_tokens
        ).sum(axis=1)
        assert totals == pytest.approx([1, 1], abs=1e-4)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(f"{tmp_path}/model.npz")
    docs_df = documents(spark, [(1, rude(700))])
    loaded_model = toxicity.ToxicityModel.load(f"{tmp_path}/model.npz")
    assert (
        toxicity.score(docs_df, loaded_model).collect()
        == toxicity.score(docs_df, model).collect()
    )


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    rows = toxicity.score(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 for row in rows
    )
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert bag(
        toxicity.filter_non_toxic(
            documents(spark, [*EDGE_CASE_ROWS, (9, rude(600))]), model
        )
    ) == bag(docs_df)
    assert toxicity.score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "marks, expected", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 0.75)]
)
def test_missing_training_class_gives_constant_score(spark, marks, expected):
    docs_df = documents(
        spark, [(1, rude(1)), (2, generate_text(2, 50)), (3, generate_text(3, 50))]
    )
    rows = toxicity.score(
        docs_df, toxicity.train(docs_df, labels(spark, marks))
    ).collect()
    assert [row.score for row in rows] == pytest.approx([expected] * 3, abs=1e-3)


@pytest.mark.parametrize("bound", [{"max_examples": 3}, {"max_bytes": 13}])
def test_training_sample_is_capped_per_class(spark, bound):
    docs_df = documents(spark, [(doc_id, f"w{doc_id}") for doc_id in range(100, 140)])
    model = toxicity.train(
        docs_df,
        labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100, 140)]),
        **bound,
    )
    assert len(model.models.tokens) == 2 * 3 + 1


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.75), ("sf0.1", 0.9)])
def test_held_out_f1_score_meets_minimum(spark, data_root, scale, least):
    corpus_dir = str(data_root / scale)
    scored_df = queries.toxicity_scores(spark, corpus_dir).join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    (f1_score,) = (
        scored_df.filter("held_out")
        .selectExpr("2 * sum(predicted * toxic) / sum(predicted + toxic)")
        .first()
    )
    assert f1_score >= least
