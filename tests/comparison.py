"""Helpers for comparing Spark results with DuckDB results and with each other."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.catalog import with_clean_views

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def create_database(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each table in an export."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def bag(rows: DataFrame) -> Counter:
    return Counter(map(tuple, rows.collect()))


def assert_matches_sql(rows: DataFrame, export_dir: str, sql: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same column names, types and rows, ignoring row order."""
    with create_database(export_dir) as connection:
        relation = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = Counter(relation.fetchall())
    assert rows.dtypes == expected_dtypes, f"{rows.dtypes} should be {expected_dtypes}"
    actual = bag(rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}; absent: {missing[:3]}"


def fetch_rows(export_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against an export's raw tables and clean views, and return its rows."""
    with create_database(export_dir) as connection:
        return connection.sql(with_clean_views(query)).fetchall()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that Spark has size statistics for it."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def plan_text(rows: DataFrame) -> str:
    """Return the query plan as printed by `explain("formatted")`."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
