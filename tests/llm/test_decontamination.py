import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import bag, create_df, plan_text
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from wardlens.llm.decontamination import find_contamination, remove_contamination
from wardlens.llm.fm_index import FMIndex, build_suffix_array

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


def find_words(text):
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def brute_force_contamination(text, items, window=10):
    word_matches = find_words(text)
    words = [word[0] for word in word_matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [word[0] for word in find_words(item_text)]
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    starts, ends = (
        sorted(i for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = tuple(
        (word_matches[first].start(), word_matches[last].end())
        for first, last in zip(starts, ends)
    )
    return len(words), len(hit_positions), spans, tuple(sorted(item_ids - {None}))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3) | st.just(70), max_size=200),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(text, pattern):
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(np.array(text, int))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 500, "broadcast_bytes": 0}],
    ids=["broadcast", "streamed"],
)
def test_contamination_matches_brute_force(spark, options):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(6, 14))) for item_id in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "one"),
        (22, "la la"),
        (22, "la la"),
        (23, "LA-la"),
    ]
    items.append((24, LONG_TEXT[-150:]))
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, random_text(rng.randint(0, 80))) for i in range(60)),
    ]
    hits_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    assert "Exchange" not in plan_text(hits_df)
    assert Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in hits_df.collect()
    ) == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


@pytest.mark.parametrize("window", [1, 2, 7, 10, 13])
def test_ngrams_match_at_any_offset_but_not_across_items(spark, window):
    words = [f"w{i}" for i in range(90)]
    bounds = [0, 31, 31, 34, 34 + window, 90]
    items = [
        (item_id, " ".join(words[start:stop]))
        for item_id, (start, stop) in enumerate(zip(bounds, bounds[1:]))
    ]
    rows = list(
        enumerate(
            " ".join(words[i : i + size])
            for i in range(90)
            for size in (window - 1, window)
        )
    )
    docs = documents(spark, rows).coalesce(1)
    hits_df = find_contamination(
        docs, benchmark(spark, items), window=window, shard_bytes=1
    )
    assert {row.doc_id: row.n_hit for row in hits_df.collect()} == {
        doc_id: brute_force_contamination(text, items, window)[1]
        for doc_id, text in rows
    }


def test_removes_contaminated_spans_until_none_remain(spark):
    cases = {
        "Près d'ici: RED fox, blue hen! Fin": "Près d'ici: ! Fin",
        "so red blue hen fox ends": "so  ends",
        "it ends in red": "it ends in red",
        "fox comes first": "fox comes first",
    }
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (30, "Red fox."), *((31, text) for text in cases)]
    ).coalesce(1)
    cleaned_df = remove_contamination(
        docs, benchmark(spark, [(1, "red fox"), (2, "blue hen")]), length_col="n_chars"
    )
    assert cleaned_df.dtypes == docs.dtypes
    expected = [
        (31, new, len(new) if new != old else None) for old, new in cases.items()
    ]
    assert bag(cleaned_df.select("doc_id", "text", "n_chars")) == Counter(
        [(*row, None) for row in EDGE_CASE_ROWS] + expected
    )


def test_handles_empty_input(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert find_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    ).collect() == [(1, 1, 0, [], [])]


def test_benchmark_without_words_matches_nothing(spark):
    hits_df = find_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [(1, ""), (2, "?")])
    )
    assert hits_df.collect() == [(1, 1, 0, [], [])]
