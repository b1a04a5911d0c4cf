import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import bag
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from wardlens.llm.bag_minhash import Bags, compute_signatures
from wardlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)


def brute_force_classes(rows):
    """Return each row's document ID, duplicate class ID and class size, computed by all-pairs comparison."""
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    bags = [
        Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for words in doc_words
    ]
    sizes, labels = [shingles.total() for shingles in bags], list(range(len(rows)))
    for a, b in combinations(sorted(labels, key=sizes.__getitem__), 2):
        if labels[a] != labels[b] and 9 * (bags[a] & bags[b]).total() >= 4 * (
            sizes[a] + sizes[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {
        label: [
            doc_id for (doc_id, _), row_label in zip(rows, labels) if row_label == label
        ]
        for label in labels
    }
    return [
        (doc_id, min(set(members[label]) - {None}, default=None), len(members[label]))
        for (doc_id, _), label in zip(rows, labels)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [f"new{rng.randrange(10**6)}"]]
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "left, right",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1], [3]),
        ([5, 6, 7], [7, 6, 5]),
        ([1000, 1, 0], [770, 9, 40]),
        ([2] * 300 + [0] * 50, [1] * 100 + [3] * 250),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(left, right):
    def make_signatures(weights):
        elements = np.random.default_rng(0).integers(
            0, 2**63, (200, len(weights)), np.uint64
        )
        nonzero = np.flatnonzero(weights)
        bounds = np.arange(201) * len(nonzero)
        sizes = np.full(200, sum(weights))
        return compute_signatures(
            Bags(
                elements[:, nonzero].ravel(),
                np.tile(np.take(weights, nonzero), 200),
                bounds,
                sizes,
            ),
            128,
        )

    jaccard = sum(map(min, left, right)) / sum(map(max, left, right))
    estimates = (make_signatures(left) == make_signatures(right)).mean(axis=1)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.012)
    assert estimates.var() == pytest.approx(jaccard * (1 - jaccard) / 128, rel=0.35)


def test_signatures_are_independent_of_batching():
    texts = [*(text for _, text in EDGE_CASE_ROWS), *map(str, range(600))]
    batched = compute_signatures(Bags.of_shingles(pa.array(texts), 5), 64)
    unbatched = [
        compute_signatures(Bags.of_shingles(pa.array([text], pa.string()), 5), 64)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()
    assert SimilarityConfig().miss_probability < 1e-4


def test_clusters_chains_and_shared_passages_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    base_text = generate_text(10, 120)
    omitted_base_text = generate_text(11, 100)
    passage = generate_text(12, 80)
    chain = [generate_text(13, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        *[base_text] * 100,
        *(apply_random_edits(base_text, rng.randint(1, 6), rng) for _ in range(70)),
        *(apply_random_edits(omitted_base_text, 3, rng) for _ in range(70)),
        *(f"{generate_text(100 + n, rng.randint(4, 30))} {passage}" for n in range(50)),
        *chain,
        *(" ".join(generate_text(14, 60).split()[:size]) for size in (44, 54, 35)),
        *("a b c d e " * repeats for repeats in (10, 12, 30)),
        *(generate_text(200 + n, 50) for n in range(20)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert bag(assign_duplicate_classes(documents(spark, rows))) == Counter(
        brute_force_classes(rows)
    )


def test_deduplicates_edge_cases_to_one_row_per_class(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, LONG_TEXT.upper() + " more"),
        (31, generate_text(3, 60)),
        *[(None, generate_text(40, 9))] * 2,
    ]
    docs = documents(spark, rows)
    expected = brute_force_classes(rows)
    assert bag(assign_duplicate_classes(docs)) == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df.select("doc_id", "text")) == Counter(
        {row for row, assignment in zip(rows, expected) if row[0] == assignment[1]}
    )


def test_handles_empty_input(spark):
    assert assign_duplicate_classes(documents(spark, [])).isEmpty()
