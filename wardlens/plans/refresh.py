"""Full refresh: rebuild every clean table, report and audit from an export in resumable stages.

Each stage reads the output of earlier stages, is idempotent, and is logged only after all of its tables are
published. Orphan references are reported without failing the run; a primary key or domain violation fails it.
Actions depend only on the raw tables, so they are cleaned concurrently with patients and incidents.
"""

import logging
import threading
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from wardlens.operators.joins import union_all
from wardlens.plans import build, publish
from wardlens.plans.feeds import ACTION_CHANGES, INCIDENT_CHANGES
from wardlens.plans.integrity import write_orphan_references
from wardlens.plans.load import write_raw_tables
from wardlens.session import map_concurrently
from wardlens.sources.export import ParquetExport
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.tables import (
    ACTIONS,
    INCIDENTS,
    PATIENTS,
    PREPARED_PATIENTS,
    RAW_INCIDENTS,
    RAW_TABLES,
    Table,
)
from wardlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("raw", "patients", "incidents", "actions", "duplicates", "reports")

# Each run logs one row with a null stage when it starts, then one row per completed stage.
REFRESH_LOG = Table("refresh_log", "run int, stage string, source string, as_of date")


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date | None = None,
    stop_after: str | None = None,
) -> Warehouse:
    """Rebuild the warehouse at `target` from the export at `source`, optionally stopping after stage `stop_after`."""
    if stop_after not in (None, *STAGES):
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}"
        )
    run = _RefreshRun(
        ParquetExport(spark, source),
        Warehouse(spark, target),
        as_of or date.today(),
        number=1,
    )
    run.export.verify(*RAW_TABLES)
    run.warehouse.replace(REFRESH_LOG, run.log_entry(None))
    return run.complete(finished=(), stop_after=stop_after)


def resume(spark: SparkSession, source: str, target: str) -> Warehouse:
    """Resume the latest refresh in `target` with its original `as_of` date, skipping completed stages."""
    export = ParquetExport(spark, source)
    warehouse = Warehouse(spark, target)
    log_entries = warehouse.read(REFRESH_LOG).collect()
    last_run = max(log_entries, key=lambda entry: entry.run)
    if last_run.source != export.folder:
        raise ValueError(
            f"the refresh in {target} was started from {last_run.source}, not from {export.folder}"
        )
    run = _RefreshRun(export, warehouse, last_run.as_of, number=last_run.run + 1)
    warehouse.append(REFRESH_LOG, run.log_entry(None))
    return run.complete(finished={entry.stage for entry in log_entries})


def summarize_stages(warehouse: Warehouse) -> DataFrame:
    """Return the run number and output count for each stage of a completed refresh.

    The count is the number of report and audit tables for the reports stage, and a row count for the others.
    """
    incidents = warehouse.read(INCIDENTS)
    report_names = [
        name
        for name in warehouse.table_names()
        if name.startswith(("report_", "audit_"))
    ]
    stage_outputs = {
        "raw": union_all(
            [
                warehouse.read(table).select(col(table.id).alias("id"))
                for table in RAW_TABLES
            ]
        ),
        "patients": warehouse.read(PREPARED_PATIENTS),
        "incidents": incidents,
        "actions": warehouse.read(ACTIONS),
        "duplicates": incidents.filter("suspected_duplicate"),
    }
    counts = {
        stage: df.agg(F.count("*")).scalar() for stage, df in stage_outputs.items()
    } | {"reports": len(report_names)}
    item_count = coalesce(
        *(when(col("stage") == stage, count) for stage, count in counts.items())
    )
    finished = warehouse.read(REFRESH_LOG).dropna(subset="stage")
    return finished.select(
        "stage", col("run").alias("finished_in_run"), item_count.alias("item_count")
    )


class _RefreshRun:
    """A single refresh attempt that runs the pending stages and logs their completion."""

    def __init__(
        self, export: ParquetExport, warehouse: Warehouse, as_of: date, number: int
    ):
        self.export = export
        self.warehouse = warehouse
        self.as_of = as_of
        self.number = number

    def complete(
        self, finished: Collection[str], stop_after: str | None = None
    ) -> Warehouse:
        steps: tuple[Callable[[], None], ...] = (
            self._load_raw,
            self._prepare_patients,
            self._clean_incidents,
            self._clean_actions,
            self._mark_duplicates,
            self._publish,
        )
        requested_stages = (
            STAGES[: STAGES.index(stop_after) + 1] if stop_after else STAGES
        )
        pending_steps = {
            stage: step
            for stage, step in zip(requested_stages, steps)
            if stage not in finished
        }
        log_lock = threading.Lock()

        def run_sequentially(stages: Sequence[str]) -> None:
            for stage in filter(pending_steps.get, stages):
                logger.info("Run %d starts the stage %s", self.number, stage)
                with scratch_scope(self.warehouse.spark):
                    pending_steps[stage]()
                with log_lock:
                    self.warehouse.append(REFRESH_LOG, self.log_entry(stage))

        run_sequentially(["raw"])
        map_concurrently(
            self.warehouse.spark,
            run_sequentially,
            [["patients", "incidents"], ["actions"]],
        )
        run_sequentially(["duplicates", "reports"])
        return self.warehouse

    def log_entry(self, stage: str | None) -> DataFrame:
        values = [self.number, stage, self.export.folder, self.as_of]
        return self.warehouse.spark.sql("SELECT ?, ?, ?, ?", args=values).toDF(
            *REFRESH_LOG.columns
        )

    def _load_raw(self) -> None:
        write_raw_tables(self.export, self.warehouse)
        for feed in (INCIDENT_CHANGES, ACTION_CHANGES):
            feed.start_over(self.warehouse)

    def _prepare_patients(self) -> None:
        build.write_patients(self.warehouse, self.warehouse.read(PATIENTS))
        self._report_dangling(PREPARED_PATIENTS)

    def _clean_incidents(self) -> None:
        build.write_incidents(
            self.warehouse,
            raw=self.warehouse,
            patients=self.warehouse.read(PREPARED_PATIENTS),
        )
        self._report_dangling(INCIDENTS)

    def _clean_actions(self) -> None:
        build.write_actions(self.warehouse, raw=self.warehouse, as_of=self.as_of)
        # Check against the raw incidents: the clean table may not be written yet, and will have the same ids.
        self._report_dangling(ACTIONS, incident_id=self.warehouse.read(RAW_INCIDENTS))

    def _mark_duplicates(self) -> None:
        build.write_duplicate_flags(self.warehouse)

    def _publish(self) -> None:
        publish.write_reports_and_audits(self.warehouse)

    def _report_dangling(self, table: Table, **parents: DataFrame) -> None:
        write_orphan_references(self.warehouse, table, tables=self.warehouse, **parents)
