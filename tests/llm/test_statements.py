"""Corpus queries with reference SQL must return exactly the same results as that SQL does in DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS
from wardlens.llm import queries, statements

SQL_BY_QUERY = {
    queries.url_verdicts: statements.URL_VERDICTS,
    queries.quality_verdicts: statements.QUALITY_VERDICTS,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (["doc_id", "text"], EDGE_CASE_ROWS),
        "benchmark": (
            ["item_id", "text"],
            [(9, "la la"), (10, "LA"), (11, None), (12, LONG_TEXT[500:700])],
        ),
        "pages": (
            ["page_id", "url"],
            [(1, None), (1, None), (None, "a://B.net/es/?x"), (2, "com/")],
        ),
    }
    for name, (columns, rows) in tables.items():
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), columns),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["tiny_export", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, SQL_BY_QUERY[query])
