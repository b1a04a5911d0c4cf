"""End-to-end tests for each CLI command. All texts, URLs and archives are synthetic."""

from itertools import count

import pyarrow as pa
import pytest

from tests.comparison import create_df
from tests.llm.corpora import generate_text, rude
from wardlens.llm import queries, web_archives
from wardlens.llm.cli import main

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def paths(tmp_path):
    return (str(tmp_path / str(i)) for i in count())


@pytest.fixture
def table(spark, paths):
    def write_table(schema, rows):
        create_df(spark, schema, rows).coalesce(1).write.parquet(path := next(paths))
        return path

    return write_table


@pytest.fixture
def command(spark, paths):
    def run_command(*args):
        main([*args, output_path := next(paths)])
        return output_path

    return run_command


def test_filter_commands_can_be_chained(spark, table, command):
    training_path = table(
        DOCUMENTS_SCHEMA,
        [(n, rude(n) if n < 25 else generate_text(n, 100)) for n in range(150)],
    )
    labels_path = table(
        "doc_id bigint, toxic int", [(n, int(n < 25)) for n in range(150)]
    )
    clean_text = generate_text(500, 100)
    passage = generate_text(501, 30)
    docs_path = command(
        "drop-low-quality",
        table(
            DOCUMENTS_SCHEMA,
            enumerate([clean_text, None, rude(502), clean_text + " more", passage]),
        ),
    )
    docs_path = command(
        "drop-toxic", docs_path, command("train-toxicity", training_path, labels_path)
    )
    docs_path = command("drop-duplicates", docs_path)
    docs_path = command(
        "decontaminate", docs_path, table("item_id bigint, text string", [(1, passage)])
    )
    (row,) = spark.read.parquet(command("tokenize", docs_path)).collect()
    assert (
        row.doc_id,
        queries.load_codec().decode(pa.array([row.token_ids]))[0].as_py(),
    ) == (0, clean_text)


def test_saved_language_model_gives_in_domain_text_lower_perplexity(
    spark, table, command
):
    model_path = command(
        "train-language-model",
        table(DOCUMENTS_SCHEMA, [(n, generate_text(n, 100, 50)) for n in range(40)]),
    )
    scores_path = command(
        "score",
        table(DOCUMENTS_SCHEMA, [(1, generate_text(99, 50, 50)), (2, "qq zx " * 25)]),
        model_path,
    )
    assert [
        row.doc_id
        for row in spark.read.parquet(scores_path).orderBy("perplexity").collect()
    ] == [1, 2]


def test_reports_url_verdicts_and_licenses(spark, table, command):
    pages_path = table(
        "page_id bigint, url string",
        [(1, "http://a.example/x"), (2, "http://b.example/x")],
    )
    rules_path = table(
        "host string, path string, verdict string", [("a.example", "/", "block")]
    )
    verdicts_path = command("judge-urls", pages_path, rules_path)
    assert dict(
        spark.read.parquet(verdicts_path).select("page_id", "verdict").collect()
    ) == {1: "block", 2: "allow"}
    licenses_path = command(
        "scan-licenses",
        table(DOCUMENTS_SCHEMA, [(1, "Released under the MIT License.")]),
    )
    assert spark.read.parquet(licenses_path).first().licenses == ["MIT"]


def test_shards_contain_each_document_exactly_once(spark, table, command, paths):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(30)]
    sharded_rows = spark.read.parquet(
        command("shard", "--shards", "3", table(DOCUMENTS_SCHEMA, rows), next(paths))
    ).collect()
    assert sorted(row[:2] for row in sharded_rows) == rows and {
        row.shard for row in sharded_rows
    } == {0, 1, 2}


def test_converts_arc_to_warc(spark, command, tmp_path):
    (tmp_path / "old.arc").write_bytes(
        b"filedesc://old.arc 0.0.0.0 20010101000000 text/plain 8\n1 0 Test\n"
    )
    warc_files = web_archives.list_archives(
        spark, command("convert-archives", str(tmp_path)), "*.warc.gz"
    )
    assert web_archives.read_warc(warc_files).select(
        "record_type", "payload"
    ).collect() == [("warcinfo", b"1 0 Test")]


def test_fails_fast_when_output_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        main(["train-toxicity", "unread", "unread", str(tmp_path)])
