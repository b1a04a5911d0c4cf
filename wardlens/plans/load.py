"""Load raw data into the warehouse without transforming it."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from wardlens.operators.constraints import validate
from wardlens.operators.joins import lookup_join, union_all
from wardlens.operators.summaries import aggregate_per_column
from wardlens.session import map_concurrently
from wardlens.sources.export import ParquetExport
from wardlens.sources.quoted_lines import LOADED, REPEATED_KEY, parse_lines
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import (
    INCIDENT_LINES,
    RAW_INCIDENTS,
    RAW_TABLES,
    Table,
    TableReader,
)
from wardlens.sources.warehouse import Warehouse

LOADED_INCIDENTS = replace(RAW_INCIDENTS, name="f_incident_from_lines")
QUARANTINED_LINES = INCIDENT_LINES.extended(
    "verdict string", name="incident_lines_quarantine"
)


def write_raw_tables(export: ParquetExport, warehouse: Warehouse) -> None:
    """Overwrite the six raw tables. Nothing is written unless all pass schema and primary key validation."""
    export.verify(*RAW_TABLES)
    map_concurrently(
        warehouse.spark, lambda table: validate(table, export.read(table)), RAW_TABLES
    )
    map_concurrently(
        warehouse.spark,
        lambda table: warehouse.replace(table, export.read(table)),
        RAW_TABLES,
    )


def profile_columns(raw: TableReader) -> DataFrame:
    """Count the rows, nulls and empty strings in every column of the raw tables."""

    def profile_table(table: Table) -> DataFrame:
        string_columns = [
            column for column, dtype in table.types.items() if dtype == "string"
        ]
        counts = aggregate_per_column(
            raw.read(table),
            table.columns,
            row_count=lambda column: count("*"),
            null_count=lambda column: count_if(isnull(column)),
            empty_count=lambda column: count_if(
                col(column) == "" if column in string_columns else lit(False)
            ),
        )
        return counts.select(lit(table.name).alias("table_name"), "*")

    return union_all([profile_table(table) for table in RAW_TABLES])


def ingest_incident_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load incidents from lines of quoted text, and quarantine invalid and duplicate lines.

    Valid lines are deduplicated by incident id, keeping the first. Returns each line's verdict and loaded values.
    """
    parsed = materialize(parse_lines(lines, RAW_INCIDENTS)).withColumn(
        "usable_id", when(col("fault").isNull(), col("record.incident_id"))
    )
    duplicate_keys = materialize(
        parsed.groupBy("usable_id")
        .agg(F.min("line_id").alias("first_line"), count("usable_id").alias("lines"))
        .filter(col("lines") > 1)
    )
    verdict = coalesce(
        "fault", when(col("line_id") > col("first_line"), REPEATED_KEY), lit(LOADED)
    )
    classified = lookup_join(parsed, duplicate_keys, "usable_id", "line_id").withColumn(
        "verdict", verdict
    )
    is_loaded = col("verdict") == LOADED

    outputs = [
        (LOADED_INCIDENTS, classified.filter(is_loaded).select("record.*")),
        (QUARANTINED_LINES, classified.filter(~is_loaded)),
    ]
    map_concurrently(
        warehouse.spark, lambda output: warehouse.replace(*output), outputs
    )
    return classified.withColumn("record", when(is_loaded, col("record"))).select(
        "line_id", "verdict", "record.*"
    )
