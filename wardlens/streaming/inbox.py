"""File-source streams over Parquet inbox directories, and helpers to replay exported tables through them."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from wardlens.operators.skew import repartition_if_small
from wardlens.sources.export import (
    ParquetExport,
    SchemaMismatch,
    find_schema_mismatches,
)
from wardlens.sources.files import FileSystemClient
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.tables import Table


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, batch_bytes: int = 2**38
) -> DataFrame:
    """Stream `table` from Parquet files anywhere under `folder`, in micro-batches of up to about `batch_bytes`."""
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def catch_up(writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def validate_latest_file_schema(spark: SparkSession, folder: str, table: Table) -> None:
    """Raise `SchemaMismatch` if the most recently modified file in `folder` does not match the table's schema."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    for (path,) in files_df.orderBy(desc("modificationTime")).select("path").take(1):
        if mismatches := find_schema_mismatches(spark, path, table):
            raise SchemaMismatch(mismatches)


def replay(
    export: ParquetExport,
    tables: Sequence[Table],
    job: Callable[..., DataStreamWriter],
    columns: Collection[str] = (),
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from full table exports. `job` receives one stream per table.

    Rows are hash-partitioned into `num_batches` batches in no particular order. The job starts and stops once per
    batch, as it would under a scheduler. If `columns` is given, only those columns are copied.
    """
    spark = export.spark
    batch_assignment = pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_batches)
    )
    with scratch_scope(spark) as root:
        fs = FileSystemClient(spark, root)
        for table in tables:
            selected_columns = [
                column for column in table.columns if column in columns or not columns
            ]
            staged_df = repartition_if_small(
                export.read(table).select(
                    *selected_columns, batch_assignment.alias("turn")
                ),
                selected_columns[0],
            )
            staged_df.write.parquet(f"{root}/dealt/{table.name}", partitionBy="turn")
            fs.make_folder(f"{root}/inbox/{table.name}")

        writer = job(
            *(
                read_file_stream(spark, f"{root}/inbox/{table.name}", table)
                for table in tables
            )
        )
        for batch_index in range(num_batches):
            for table in tables:
                batch_path = f"{root}/dealt/{table.name}/turn={batch_index}"
                if fs.exists(batch_path):
                    fs.move(
                        batch_path, f"{root}/inbox/{table.name}/delivery-{batch_index}"
                    )
            catch_up(writer)
