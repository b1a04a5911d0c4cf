"""Reader for the Parquet export of the incident reporting system."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import map_concurrently
from wardlens.sources.tables import Table


class SchemaMismatch(ValueError):
    """Raised when declared columns are missing or have the wrong type. `faults` maps "table.column" to its error."""

    def __init__(self, mismatches: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{column} {message}" for column, message in mismatches.items())
        )
        self.faults = dict(mismatches)


class ParquetExport:
    """An export folder that stores each raw table as `NAME.parquet`, a file or a directory of files with one schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._verified: set[str] = set()

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Validate the table's schema, then read its declared columns in schema order."""
        self.verify(table)
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def verify(self, *tables: Table) -> None:
        """Validate the files against the declared schemas, since Spark would read a missing column as all nulls.

        Column order and extra columns are ignored. Jobs that write output validate all their tables here up front.
        """
        unverified_tables = [
            table for table in tables if table.name not in self._verified
        ]
        results = map_concurrently(
            self.spark,
            lambda table: find_schema_mismatches(self.spark, self.path(table), table),
            unverified_tables,
        )
        if any(results):
            raise SchemaMismatch(
                {
                    column: message
                    for mismatches in results
                    for column, message in mismatches.items()
                }
            )
        self._verified.update(table.name for table in unverified_tables)


def find_schema_mismatches(
    spark: SparkSession, path: str, table: Table
) -> dict[str, str]:
    """Return an error message for each declared column that is missing or has the wrong type at `path`."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    return {
        f"{table.name}.{column}": f"should be {expected_type} but is {actual_types.get(column, 'absent')}"
        for column, expected_type in table.types.items()
        if actual_types.get(column) != expected_type
    }
