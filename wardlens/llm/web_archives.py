"""Convert legacy ARC web archives to WARC with payload deduplication, and read WARC files.

Archives are passed as a DataFrame with a `path` column; null and duplicate paths are dropped. Tasks stream each file
record by record, so archives can be of any size, and only digests and ids are shuffled.
"""

import gzip
import hashlib
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.archive_formats import (
    CorruptArchiveError,
    Record,
    read_arc_records,
    warc_records,
)
from wardlens.llm.storage import create_file
from wardlens.llm.tasks import SLICE_BYTES, map_batches
from wardlens.operators.joins import lookup_join
from wardlens.operators.skew import get_shuffle_partitions
from wardlens.sources.files import FileSystemClient
from wardlens.sources.scratch import materialize

_WARC_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_RECORD_SCHEMA = (
    f"path string, number bigint, {', '.join(f'{column} string' for column in _WARC_HEADER_FIELDS)}, "
    "http_headers string, payload_bytes bigint, payload binary"
)
_MANIFEST_SCHEMA = (
    "source string, path string, records bigint, revisits bigint, fault string"
)
_ROW_BYTES = 512


def list_archives(
    spark: SparkSession, directory: str, pattern: str = "*.arc*"
) -> DataFrame:
    """Recursively list the `path` of each file under `directory` whose name matches the glob `pattern`."""
    return spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def convert_arc_to_warc(
    archives: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_payload_bytes: int = 0,
    level: int = 1,
) -> DataFrame:
    """Convert each ARC file to a WARC file in the new directory `output_dir`, gzipping records separately at `level`.

    Responses with identical payloads of at least `min_payload_bytes` (including empty payloads) are deduplicated: the
    first by `precedence` stays a response and the rest become revisit records. `precedence` is an expression over the
    `read_warc` columns and defaults to the date. Nulls sort last, and ties are broken by path and record number. For a
    corrupt file, all recoverable records are converted and `fault` describes what could not be read.

    Returns the manifest, written last to `output_dir/_manifest`, with each file's `source`, `path`, `records`,
    `revisits` and `fault`. Output file names and contents are deterministic, so task retries are idempotent.
    """
    spark = archives.sparkSession
    if FileSystemClient(spark, output_dir).exists(output_dir):
        raise FileExistsError(output_dir)
    sources = materialize(_distinct_paths(archives))
    responses = _parse_archives(
        sources, _read_arc_until_corrupt, with_payloads=False
    ).where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_payload_bytes)
    )
    rank = col("date") if precedence is None else precedence
    sort_key = struct(
        rank.isNull().alias("last"),
        rank.alias("rank"),
        "path",
        "number",
        "record_id",
        "uri",
        "date",
    )
    captures = materialize(
        responses.select(
            "payload_digest", "path", "number", "record_id", sort_key.alias("entry")
        )
    )
    digest_groups = captures.groupBy("payload_digest").agg(
        F.min("entry").alias("first"), count("*").alias("captures")
    )
    revisits = (
        lookup_join(
            captures.drop("entry"),
            digest_groups.where("captures > 1"),
            "payload_digest",
            "record_id",
            "inner",
        )
        .where(col("record_id") != col("first.record_id"))
        .select(
            "path",
            "number",
            array("first.record_id", "first.uri", "first.date").alias("original"),
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for source, file_rows in groupby(rows, lambda row: row["path"]):
            yield pa.RecordBatch.from_pylist(
                [_convert_file(source, file_rows, output_dir, level)], schema
            )

    partitioned = _repartition_paths(
        revisits.unionByName(sources, allowMissingColumns=True)
    )
    manifest = map_batches(
        partitioned.sortWithinPartitions("path", asc_nulls_last("number")),
        convert_partition,
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{output_dir}/_manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/_manifest")


def read_warc(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Return one row per record: file `path`, record `number`, main WARC headers, `http_headers` and `payload`.

    Revisit records have no payload of their own; see `resolve_revisits`. A corrupt file raises an error.
    """
    return _parse_archives(archives, warc_records, with_payloads)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of the response each revisit refers to (null for other records)."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit)
        .select("record_id", struct(*columns))
        .toDF("refers_to", "original")
    )
    base_records = records.drop("original")
    resolved = lookup_join(
        base_records.where(is_revisit), originals, "refers_to", "record_id"
    )
    return base_records.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def _distinct_paths(archives: DataFrame) -> DataFrame:
    # Repartition first: after `distinct`, Spark would drop the repartition as redundant and coalesce small partitions.
    return _repartition_paths(archives.select("path").dropna()).distinct()


def _repartition_paths(df: DataFrame) -> DataFrame:
    """Repartition by path with a fixed partition count, since the rows are small but expensive to process."""
    return df.repartition(get_shuffle_partitions(df), "path")


def _parse_archives(
    archives: DataFrame, reader: Callable[[str], Iterator[Record]], with_payloads: bool
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record_number, (fields, http_headers, payload) in enumerate(
                reader(path)
            ):
                row = {
                    column: fields.get(name)
                    for column, name in _WARC_HEADER_FIELDS.items()
                }
                row.update(
                    path=path,
                    number=record_number,
                    http_headers=http_headers.decode("latin-1"),
                )
                rows.append(
                    row
                    | {
                        "payload_bytes": len(payload),
                        "payload": payload if with_payloads else None,
                    }
                )
                buffered_bytes += (
                    _ROW_BYTES + len(http_headers) + with_payloads * len(payload)
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(_distinct_paths(archives), parse_partition, _RECORD_SCHEMA)


def _read_arc_until_corrupt(path: str) -> Iterator[Record]:
    with suppress(CorruptArchiveError):
        yield from read_arc_records(path)


def _convert_file(
    source: str, revisits: Iterator[dict], output_dir: str, level: int
) -> dict:
    """Convert one ARC file to WARC and return its manifest entry.

    `revisits` must be sorted by record number and end with a sentinel row whose `number` is null.
    """
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", source.rpartition("/")[2])
    path = (
        f"{output_dir}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    )
    manifest_entry = {"source": source, "path": path, "records": 0, "revisits": 0}
    next_revisit = next(revisits)
    with create_file(path) as file:
        try:
            for record_number, record in enumerate(read_arc_records(source)):
                if record_number == next_revisit["number"]:
                    record, next_revisit = record.as_revisit_of(
                        *next_revisit["original"]
                    ), next(revisits)
                    manifest_entry["revisits"] += 1
                file.write(gzip.compress(record.to_bytes(), level, mtime=0))
                manifest_entry["records"] += 1
        except CorruptArchiveError as error:
            manifest_entry["fault"] = str(error)
    return manifest_entry
