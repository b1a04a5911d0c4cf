from collections import Counter

from tests.comparison import bag, plan_text
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from wardlens.llm import quality, queries

# Synthetic low-quality texts, keyed by the quality rule that each one fails.
WORDS = generate_text(1, 120).split()
FAILING_TEXT_BY_MEASURE = {
    "n_words": " ".join(WORDS[:9]),
    "repeat_ratio": " ".join(WORDS + WORDS[:20]),
    "word_length": " ".join(word * 5 for word in WORDS[:40]),
    "symbol_ratio": " ".join(word + "#" * (i % 5 == 0) for i, word in enumerate(WORDS)),
    "lettered_ratio": " ".join(f"{word} {i}" for i, word in enumerate(WORDS)),
    "shouted_ratio": " ".join(WORDS).upper(),
    "stop_word_ratio": " ".join(f"{word}x" for word in WORDS),
    "stutter_ratio": " ".join(f"{word} {word}" for word in WORDS[:8]),
    "dup_line_ratio": "\nmenu\nhome\n".join(
        " ".join(WORDS[i : i + 10]) for i in range(0, 120, 10)
    ),
    "bullet_line_ratio": "".join(
        f"• {' '.join(WORDS[i : i + 10])}\n" for i in range(0, 120, 10)
    ),
    "ellipsis_line_ratio": "".join(
        f"{' '.join(WORDS[i : i + 10])}...\n" for i in range(0, 120, 10)
    ),
}


def test_each_rule_flags_only_its_failing_text(spark):
    assessed_df = quality.assess_quality(
        documents(
            spark,
            list(enumerate([*FAILING_TEXT_BY_MEASURE.values(), generate_text(1, 120)])),
        )
    ).orderBy("doc_id")
    assert [(row.failed, row.kept) for row in assessed_df.collect()] == [
        *(([rule], False) for rule in FAILING_TEXT_BY_MEASURE),
        ([], True),
    ]


def test_computes_expected_text_counts(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b c d e y A b c d e": (17, 17, 0, 0, 10),
        "é😀\n \n \né😀\né😀\r\n<#>": (4, 9, 3, 1, 0),
    }
    rows = (
        quality.assess_quality(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:6] for row in rows] == list(cases.values())


def test_thresholds_are_inclusive_and_configurable(spark):
    filler = [f"w{i}" for i in range(40)]
    docs_df = documents(
        spark,
        [
            (size, " ".join(["a b c d e", *filler[:size], "a b c d e"]))
            for size in (39, 40)
        ],
    )
    assert [
        row.doc_id
        for row in quality.filter_by_quality(
            docs_df, thresholds=quality.BASE_THRESHOLDS
        ).collect()
    ] == [40]
    custom_thresholds = [quality.Threshold("n_words", most=49)]
    assert [
        row.doc_id
        for row in quality.filter_by_quality(
            docs_df, thresholds=custom_thresholds
        ).collect()
    ] == [39]
    assert quality.filter_by_quality(docs_df, thresholds=[]).count() == 2


def test_filter_handles_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert bag(filtered_df.select("doc_id")) == Counter(
        [(6,), (8,), (8,), (8,), (None,), (-(2**63),)]
    )
    assert quality.assess_quality(documents(spark, [])).isEmpty()


def test_plan_is_a_projection_that_splits_each_text_once(spark, tiny_export):
    plan = plan_text(
        quality.assess_quality(queries.read_table(spark, tiny_export, "documents"))
    )
    assert not [
        operator
        for operator in ("Exchange", "Python", "Generate", "Join")
        if operator in plan
    ]
    assert (
        plan.count("split(") == 1
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_verdicts_match_quality_labels(spark, small_export):
    verdicts_df = queries.quality_verdicts(spark, small_export).filter("n_words >= 10")
    labelled_rows = verdicts_df.join(
        queries.read_table(spark, small_export, "labels"), "doc_id"
    ).collect()
    assert all(row.kept or row.base_failed for row in labelled_rows if row.quality)
    low_quality_kept_flags = [row.kept for row in labelled_rows if not row.quality]
    assert sum(low_quality_kept_flags) / len(low_quality_kept_flags) < 0.05
