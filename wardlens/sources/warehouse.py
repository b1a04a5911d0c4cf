"""Table storage based on versioned Parquet directories.

Each write creates a new directory (a "part"), which is visible to readers only once it is marked as published:

    ROOT/v2_incident/00000001-full/                  full snapshot; supersedes all earlier parts
    ROOT/v2_incident/00000002-changes-incident_id/   upserts and deletes by key
    ROOT/v2_incident/00000003-folded/                full snapshot produced by compaction
    ROOT/live_incident/00000001-rows-batch0/         appended rows
    ROOT/live_incident/00000021_13_1-rows-batch18/   parts from version 13 onward, compacted into 1 bucket

As a result, a failed write leaves the previous version readable, a job can read the table it overwrites, and small
changes need only small writes. This module never deletes data; `superseded` lists what a retention job may remove.
Each table supports one writer at a time, and either appends or merges, but not both.
"""

import logging
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from wardlens.operators.joins import split_by_bloom_filter
from wardlens.operators.skew import fits_broadcast
from wardlens.sources.files import FileSystemClient
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.tables import Table

logger = logging.getLogger(__name__)

RowFilter = Callable[[DataFrame], DataFrame]

_PUBLISHED = "_PUBLISHED"
_FULL = "full"
_FOLDED = "folded"
_ROWS = "rows"
_CHANGES = "changes"
_FULL_SNAPSHOT_KINDS = (_FULL, _FOLDED)

# Number of parts written by appends and merges at which incremental compaction becomes worthwhile.
TIDY_AFTER = 8
_BUCKET_BYTES = 2**26
_MIN_BUCKETS, _MAX_BUCKETS = 16, 2**14


class TableNotFound(LookupError):
    """Raised when a table has no published version."""


class _Part(NamedTuple):
    path: str
    number: int
    kind: str
    label: str | None
    since: int
    buckets: int

    @classmethod
    def at(cls, path: str) -> "_Part":
        prefix, kind, *label = path.rpartition("/")[2].split("-", 2)
        version, *compaction_info = map(int, prefix.split("_"))
        return cls(
            path,
            version,
            kind,
            label[0] if label else None,
            *(compaction_info or (version, 1)),
        )


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


class Warehouse:
    """Table store at `root`, which defaults to a new, empty location in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._files = FileSystemClient(spark, self.root)

    def table_names(self) -> list[str]:
        """Return the names of all tables with a published version."""
        markers = self._files.matching_descending(f"{self.root}/*/*/{_PUBLISHED}")
        return sorted({marker.split("/")[-3] for marker in markers})

    def describe(self, name: str) -> Table:
        """Infer a table's schema and merge key from its latest published part."""
        latest_part = next(self._published_parts(name), None)
        if latest_part is None:
            raise TableNotFound(f"{name} is not stored in {self.root}")
        key = (
            tuple(latest_part.label.split("-")) if latest_part.kind == _CHANGES else ()
        )
        return Table.like(
            name,
            self.spark.read.parquet(latest_part.path).drop(
                "_removed", "_part", "_bucket"
            ),
            key,
        )

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view of the same name."""
        for name in self.table_names():
            self.read(self.describe(name)).createOrReplaceTempView(name)

    def read(self, table: Table) -> DataFrame:
        """Read the current version of the table. Later writes don't affect the returned DataFrame."""
        parts = self._current_parts(table.name)
        if not parts:
            raise TableNotFound(f"{table.name} is not stored in {self.root}")
        return self._combine(table, parts)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        return self._combine(table, self._current_parts(table.name))

    def read_subset(
        self,
        table: Table,
        row_filter: RowFilter = _no_filter,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows that pass `row_filter`, which runs before the changelog join and must test rows independently.

        If given, `near` must have the table's `bucket_by` columns. Buckets matching none of its values are pruned.
        """
        return self._combine(table, self._current_parts(table.name), row_filter, near)

    def read_as_replaced(self, table: Table) -> DataFrame:
        """Read the snapshot written by the latest `replace`, ignoring later appends and merges."""
        for part in self._published_parts(table.name):
            if part.kind == _FULL:
                return self._combine(table, [part])
        raise TableNotFound(f"{table.name} was never stored whole in {self.root}")

    def location(self, name: str) -> str | None:
        """Return the latest published path. After `replace` or `compact`, it holds the full table as plain Parquet."""
        return next((part.path for part in self._published_parts(name)), None)

    def save(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a new directory path and publish its output, such as a fitted model."""
        part = self._next_part(name, _FULL)
        write_fn(part.path)
        self._publish(part)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the written data. Nothing is published if `check` raises on it."""
        part = self._next_part(table.name, _FULL)
        table.conform(rows).write.parquet(part.path)
        written_df = self._combine(table, [part])
        if check:
            check(written_df)
        self._publish(part)
        return written_df

    def clear(self, table: Table) -> None:
        """Truncate the table if it exists."""
        if self.location(table.name):
            self.replace(table, self.read(table).limit(0))

    def append(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append `rows` and return them. The write is skipped if a current part already has the same `label`."""
        if label and any(
            part.label == label for part in self._current_parts(table.name)
        ):
            return table.conform(rows)
        part = self._next_part(table.name, _ROWS, label)
        table.conform(rows).write.parquet(part.path)
        self._publish(part)
        return self._combine(table, [part])

    def merge(
        self, table: Table, rows: DataFrame, remove_if: str | None = None
    ) -> None:
        """Atomically upsert `rows`, which must be unique by key. The boolean column `remove_if` flags deletes."""
        part = self._next_part(table.name, _CHANGES, "-".join(table.key))
        is_deleted = col(remove_if) if remove_if else lit(False)
        changes_df = rows.withColumns(
            {"_removed": is_deleted, "_part": lit(part.number)}
        )
        _changelog_table(table).conform(changes_df).write.parquet(part.path)
        self._publish(part)

    def compact(self, table: Table, min_writes: int = 1) -> None:
        """Compact the table into one snapshot that needs no join to read, once it has `min_writes` appends or merges."""
        parts = self._current_parts(table.name)
        if (
            sum(
                part.kind not in _FULL_SNAPSHOT_KINDS or part.buckets > 1
                for part in parts
            )
            >= min_writes
        ):
            # Keep the latest label, since a restarted stream may replay that batch.
            compacted_part = self._next_part(table.name, _FOLDED, parts[0].label)
            self._combine(table, parts).write.parquet(compacted_part.path)
            self._publish(compacted_part)

    def tidy(self, table: Table, condense: RowFilter = _no_filter) -> None:
        """Compact recent writes into one bucketed part once there are `TIDY_AFTER` of them or they fill a bucket.

        Compaction is size-tiered: an older part is included only if it isn't much larger than the data selected so far.
        A large base is left untouched, and both part count and write amplification grow logarithmically with table size.
        `condense` receives the rows being compacted and may drop any that are made redundant by others among them.
        """
        parts = self._current_parts(table.name)
        recent_parts = list(takewhile(lambda part: part.since == part.number, parts))
        fills_bucket = (
            table.bucket_by
            and sum(self._files.size(part.path) for part in recent_parts)
            >= _BUCKET_BYTES
        )
        if len(recent_parts) < TIDY_AFTER and not fills_bucket:
            return
        selected_parts, total_bytes = [], 0
        for part in parts:
            part_bytes = self._files.size(part.path)
            must_compact = part in recent_parts and (
                table.bucket_by or part.kind not in _FULL_SNAPSHOT_KINDS
            )
            if selected_parts and not must_compact and part_bytes > 2 * total_bytes:
                break
            selected_parts.append(part)
            total_bytes += part_bytes

        kind = _FOLDED if selected_parts == parts else selected_parts[0].kind
        df = self._combine(table, selected_parts, as_changes=kind == _CHANGES)
        target_buckets = max(
            _MIN_BUCKETS, 2 ** (total_bytes // _BUCKET_BYTES).bit_length()
        )
        num_buckets = (
            min(target_buckets, _MAX_BUCKETS)
            if table.bucket_by and not df.isEmpty()
            else 1
        )
        df = condense(df).select(df.columns)
        compacted_part = self._next_part(
            table.name,
            kind,
            selected_parts[0].label,
            f"_{selected_parts[-1].since}_{num_buckets}",
        )
        if num_buckets > 1:
            bucketed_df = df.withColumn("_bucket", _bucket(table, num_buckets)).hint(
                "rebalance", "_bucket"
            )
            bucketed_df.write.parquet(compacted_part.path, partitionBy="_bucket")
        else:
            df.hint("rebalance").write.parquet(compacted_part.path)
        self._publish(compacted_part)

    def superseded(self, table: Table) -> list[str]:
        """Return the paths of parts superseded by a later snapshot or compaction."""
        parts = self._current_parts(table.name)
        all_parts = map(
            _Part.at, self._files.matching_descending(f"{self.root}/{table.name}/*")
        )
        return [
            part.path
            for part in all_parts
            if parts and part.number < parts[0].number and part not in parts
        ]

    def _combine(
        self,
        table: Table,
        parts: list[_Part],
        row_filter: RowFilter = _no_filter,
        near: DataFrame | None = None,
        as_changes: bool = False,
    ) -> DataFrame:
        """Read `parts`, dropping rows that were later updated or deleted. With `as_changes`, keep the tombstones."""
        paths_by_part = self._folders(table, parts, near)
        paths = [path for part in parts for path in paths_by_part[part]]
        change_paths = [
            path
            for part in parts
            if part.kind == _CHANGES
            for path in paths_by_part[part]
        ]
        if not change_paths and not as_changes:
            return row_filter(
                self.spark.read.schema(table.schema).parquet(
                    *paths, recursiveFileLookup=True
                )
            )
        reader = self.spark.read.schema(_changelog_table(table).schema).option(
            "recursiveFileLookup", True
        )
        df = row_filter(
            reader.parquet(*paths).filter(
                "true" if as_changes else "_removed IS NOT TRUE"
            )
        )
        if len(parts) > 1:
            df = _drop_superseded(
                df,
                reader.parquet(*change_paths),
                table.key,
                stored=row_filter is _no_filter,
            )
        return df.select((_changelog_table(table) if as_changes else table).columns)

    def _folders(
        self, table: Table, parts: list[_Part], near: DataFrame | None
    ) -> dict[_Part, list[str]]:
        """Return the paths to read for each part after bucket pruning.

        Bucket counts are powers of two, so bucket IDs for smaller counts can be derived from those for the largest.
        """
        paths_by_part = {part: [part.path] for part in parts}
        max_buckets = max((part.buckets for part in parts), default=1)
        if near is not None and max_buckets > 1:
            bucket_ids = [
                bucket
                for (bucket,) in near.select(_bucket(table, max_buckets))
                .distinct()
                .collect()
            ]
            for part in parts:
                bucket_paths = {
                    f"{part.path}/_bucket={bucket % part.buckets}"
                    for bucket in bucket_ids
                }
                if len(bucket_paths) < part.buckets:
                    paths_by_part[part] = sorted(
                        bucket_paths.intersection(
                            self._files.matching_descending(f"{part.path}/*")
                        )
                    )
        return paths_by_part

    def _current_parts(self, name: str) -> list[_Part]:
        """Return published parts back to the latest snapshot, newest first, skipping those superseded by compaction."""
        parts = []
        for part in self._written_parts(name):
            if (not parts or part.number < parts[-1].since) and self._is_published(
                part
            ):
                parts.append(part)
                if part.kind in _FULL_SNAPSHOT_KINDS:
                    break
        return parts

    def _published_parts(self, name: str) -> Iterator[_Part]:
        return filter(self._is_published, self._written_parts(name))

    def _written_parts(self, name: str) -> Iterator[_Part]:
        return map(_Part.at, self._files.matching_descending(f"{self.root}/{name}/*"))

    def _is_published(self, part: _Part) -> bool:
        return self._files.exists(f"{part.path}/{_PUBLISHED}")

    def _next_part(
        self,
        name: str,
        kind: str,
        label: str | None = None,
        compaction_suffix: str = "",
    ) -> _Part:
        version = next((part.number + 1 for part in self._written_parts(name)), 1)
        dir_name = "-".join(
            filter(None, (f"{version:08d}{compaction_suffix}", kind, label))
        )
        return _Part.at(f"{self.root}/{name}/{dir_name}")

    def _publish(self, part: _Part) -> None:
        self._files.touch(f"{part.path}/{_PUBLISHED}")
        logger.info("Published %s", part.path)


def _drop_superseded(
    rows: DataFrame, changes_df: DataFrame, key: tuple[str, ...], stored: bool
) -> DataFrame:
    """Drop rows that have a later change for the same key.

    For large `stored` inputs, a Bloom filter lets most unchanged rows bypass the shuffle.
    """
    join_conditions = [f"old.{column} <=> new.{column}" for column in key] + [
        "coalesce(old._part, 0) < new._part"
    ]

    def anti_join_changes(df: DataFrame) -> DataFrame:
        return df.alias("old").join(
            changes_df.alias("new"), expr(" AND ".join(join_conditions)), "left_anti"
        )

    if not stored or len(key) != 1 or fits_broadcast(changes_df.select(*key, "_part")):
        return anti_join_changes(rows)
    unchanged_df, candidates_df = split_by_bloom_filter(rows, changes_df, *key)
    return unchanged_df.unionByName(anti_join_changes(candidates_df))


def _bucket(table: Table, num_buckets: int) -> Column:
    return pmod(xxhash64(*table.bucket_by), lit(num_buckets))


def _changelog_table(table: Table) -> Table:
    return table.extended("_removed boolean, _part int")
