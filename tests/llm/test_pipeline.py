from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import create_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, rude
from wardlens.llm import queries
from wardlens.sources.scratch import materialize

BENCHMARK_PASSAGE = generate_text(900, 30)


def write_corpus(spark, corpus_dir, doc_rows, label_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", label_rows).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    toxic_ids = range(100, 125)
    clean_ids = range(125, 250)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, rude(doc_id)) for doc_id in toxic_ids),
        *((doc_id, generate_text(doc_id, 100)) for doc_id in clean_ids),
        (300, generate_text(200, 100)),
        (301, generate_text(201, 100) + " again"),
        (302, f"{generate_text(302, 50)} {BENCHMARK_PASSAGE} {generate_text(303, 50)}"),
        (303, BENCHMARK_PASSAGE),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n in toxic_ids)) for n in range(103, 240)],
        [(1, BENCHMARK_PASSAGE)],
    )
    dropped_ids_by_stage = {
        "quality_rules": [1, 2, 3, 4, 5, 7, None, 2**63 - 1],
        "toxicity": toxic_ids,
        "near_duplicates": [8, 300, 301],
        "decontamination": [303],
    }

    docs_df, expected_ids = queries.read_table(spark, corpus_dir, "documents"), Counter(
        doc_id for doc_id, _ in rows
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        expected_ids -= Counter(dropped_ids_by_stage[name])
        assert docs_df.dtypes == input_df.dtypes
        assert Counter(row.doc_id for row in docs_df.collect()) == expected_ids, name

    encoded_rows = tokenize(spark, docs_df, corpus_dir).collect()
    decoded_texts = (
        queries.load_codec()
        .decode(pa.array([row.token_ids for row in encoded_rows]))
        .to_pylist()
    )
    assert Counter(zip((row.doc_id for row in encoded_rows), decoded_texts)) == Counter(
        row[:2] for row in docs_df.collect()
    )
    assert f"{generate_text(302, 50)}  {generate_text(303, 50)}" in decoded_texts


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "none kept"])
def test_empty_corpus_returns_empty_result(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    rows = [
        (1, generate_text(1, 60)),
        (2, generate_text(2, 60)),
        (3, "too short"),
        (4, BENCHMARK_PASSAGE),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path / "corpus", rows, [], [(1, BENCHMARK_PASSAGE)]
    )
    work_dir = str(tmp_path / "work")
    (
        (quality_name, drop_low_quality),
        _,
        _,
        (decontamination_name, decontaminate),
        encoding_stage,
    ) = corpus_pipeline.STAGES

    def fail_while_writing(spark, docs_df, corpus_dir):
        return docs_df.filter(
            "assert_true(doc_id < 2, 'the cluster went away') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(quality_name, drop_low_quality), (decontamination_name, fail_while_writing)],
    )
    with pytest.raises(Exception, match="the cluster went away"):
        corpus_pipeline.run(spark, corpus_dir, work_dir)
    assert corpus_pipeline.stage_counts(spark, corpus_dir, work_dir).collect() == [
        (quality_name, 4, 3)
    ]

    retry_stages = [
        (quality_name, fail_while_writing),
        (decontamination_name, decontaminate),
        encoding_stage,
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", retry_stages)
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir, work_dir).collect()
    ) == [1, 2]
    assert [
        row[1:]
        for row in corpus_pipeline.stage_counts(spark, corpus_dir, work_dir).collect()
    ] == [(4, 3), (3, 2), (2, 2)]
    with pytest.raises(ValueError, match="were made from"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "other", rows, [], []), work_dir
        )
