"""Duplicate analysis queries that run against an export directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.cleaning.snapshot import Snapshot
from wardlens.duplicates import actions, marks, persons, scores
from wardlens.sources.export import ParquetExport
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import PATIENTS, PERSONS, RAW_ACTIONS


def dup_score_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count each patient's report pairs by similarity score, to show the effect of the duplicate threshold."""
    return scores.count_pairs_by_score(_load_match_columns(spark, export_dir))


def dup_full_match_pairs(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the report pairs that match on all criteria and should be reviewed first."""
    return scores.find_full_match_pairs(_load_match_columns(spark, export_dir))


def duplicate_chain_survivors(spark: SparkSession, export_dir: str) -> DataFrame:
    """Map each report to its surviving report after deduplication."""
    return marks.resolve_chain_survivors(_load_match_columns(spark, export_dir))


def duplicate_clusters(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cluster matching reports so that distinct events can be counted instead of reports."""
    return marks.cluster_reports(_load_match_columns(spark, export_dir))


def duplicate_actions(spark: SparkSession, export_dir: str) -> DataFrame:
    """List actions duplicated under a new id, which inflate the completion and overdue metrics."""
    return actions.find_duplicate_actions(
        ParquetExport(spark, export_dir).read(RAW_ACTIONS)
    )


def person_identity_clusters(spark: SparkSession, export_dir: str) -> DataFrame:
    """Assign a single master id to all records of the same person."""
    export = ParquetExport(spark, export_dir)
    return persons.build_identity_clusters(export.read(PERSONS), export.read(PATIENTS))


def _load_match_columns(spark: SparkSession, export_dir: str) -> DataFrame:
    return materialize(
        Snapshot(spark, export_dir).linked_incidents().select(*marks.MATCH_COLUMNS)
    )
