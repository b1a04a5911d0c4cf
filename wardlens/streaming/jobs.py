"""Streaming job definitions with their inputs and outputs, runnable as a backfill or incrementally from an inbox."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardlens.cleaning.snapshot import Snapshot
from wardlens.plans.feeds import TRACKED_RAW_INCIDENTS
from wardlens.session import clone_session
from wardlens.sources.export import ParquetExport
from wardlens.sources.tables import (
    ACTION_FEED,
    INCIDENT_FEED,
    LOCATIONS,
    RAW_INCIDENTS,
    Table,
)
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming import feeds, inbox, reports


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that maintains the output `table`.

    `writer` is called with one stream per table in `inputs`, the warehouse, and the static tables loaded by `fixed`.
    `reads` lists the input columns the job uses; leave it empty for all columns.
    """

    writer: Callable[..., DataStreamWriter]
    inputs: Sequence[Table]
    table: Table
    fixed: Sequence[Callable[[Snapshot], DataFrame]] = ()
    reads: Sequence[str] = ()
    state_partitions: int | None = None

    def backfill(self, data: Snapshot, warehouse: Warehouse) -> DataFrame:
        """Replay the exported input tables and return the output table. The job must not have run in `warehouse` yet."""
        source = ParquetExport(self._session(data.spark), data.folder)
        source.verify(*self.inputs)
        inbox.replay(
            source,
            self.inputs,
            lambda *streams: self._writer(streams, data, warehouse),
            self.reads,
        )
        return warehouse.read_or_empty(self.table)

    def catch_up(self, inbox_dir: str, data: Snapshot, warehouse: Warehouse) -> None:
        """Process the files added to `inbox_dir/TABLE` since the last run, for each input table."""
        spark = self._session(data.spark)
        for table in self.inputs:
            inbox.validate_latest_file_schema(spark, f"{inbox_dir}/{table.name}", table)
        streams = [
            inbox.read_file_stream(spark, f"{inbox_dir}/{table.name}", table)
            for table in self.inputs
        ]
        inbox.catch_up(self._writer(streams, data, warehouse))

    def _writer(
        self, streams: Sequence[DataFrame], data: Snapshot, warehouse: Warehouse
    ) -> DataStreamWriter:
        return self.writer(
            *streams, warehouse, *(loader(data) for loader in self.fixed)
        )

    def _session(self, spark: SparkSession) -> SparkSession:
        """Return a session that uses `state_partitions` shuffle partitions, if set.

        Spark creates one state store per shuffle partition, which is far too many for a job with little state.
        """
        if self.state_partitions:
            return clone_session(
                spark, {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            )
        return spark


def _read_locations(data: Snapshot) -> DataFrame:
    return data.read(LOCATIONS)


_DIMENSION_LOADERS = (Snapshot.patients, _read_locations)
_LOCATION_EVENT_COLUMNS = (
    "incident_id",
    "event_ts",
    "category",
    "location_id",
    "location_raw",
)
_MESSAGE_COLUMNS = ("message_id", "changed_at", "withdrawn")

CLEANING = StreamingJob(
    reports.clean_reports, [RAW_INCIDENTS], reports.LIVE_INCIDENTS, _DIMENSION_LOADERS
)
DAILY_COUNTS = StreamingJob(
    reports.count_reports,
    [RAW_INCIDENTS],
    reports.LIVE_COUNTS,
    reads=("event_ts", "category", "severity"),
    state_partitions=4,
)
DUPLICATE_FLAGS = StreamingJob(
    reports.mark_duplicates,
    [RAW_INCIDENTS],
    reports.LIVE_DUPLICATE_FLAGS,
    _DIMENSION_LOADERS,
    reads=(*_LOCATION_EVENT_COLUMNS, "patient_id", "patient_key_raw"),
)
BURSTS = StreamingJob(
    reports.detect_bursts,
    [RAW_INCIDENTS],
    reports.LIVE_BURSTS,
    [_read_locations],
    reads=_LOCATION_EVENT_COLUMNS,
)
RAW_MERGE = StreamingJob(
    feeds.merge_raw_incidents, [INCIDENT_FEED], TRACKED_RAW_INCIDENTS
)
FEED_QUALITY = StreamingJob(
    feeds.monitor_quality,
    [INCIDENT_FEED],
    feeds.FEED_QUALITY,
    reads=(*_MESSAGE_COLUMNS, "received_at", "incident_id", "event_ts", "category"),
)
SEVERE_FOLLOWUP = StreamingJob(
    feeds.watch_severe_incidents,
    [INCIDENT_FEED, ACTION_FEED],
    feeds.WATCH_LIST,
    reads=(*_MESSAGE_COLUMNS, "incident_id", "severity"),
)
STATUS_CHANGES = StreamingJob(
    feeds.track_status_changes,
    [ACTION_FEED],
    feeds.STATUS_CHANGES,
    [Snapshot.actions],
    reads=(*_MESSAGE_COLUMNS, "action_id", "status", "completed_on"),
)

JOBS_BY_NAME = {
    "cleaning": CLEANING,
    "daily-counts": DAILY_COUNTS,
    "duplicate-marks": DUPLICATE_FLAGS,
    "bursts": BURSTS,
    "raw-merge": RAW_MERGE,
    "feed-quality": FEED_QUALITY,
    "severe-followup": SEVERE_FOLLOWUP,
    "status-changes": STATUS_CHANGES,
}
