"""Check declared constraints, and enforce foreign keys for consumers that require referential integrity."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnull,
    lit,
    sort_array,
    substring_index,
)

from wardlens.operators.constraints import (
    find_orphan_ids,
    count_domain_violations,
    find_invalid_keys,
    require_no_violations,
)
from wardlens.operators.joins import union_all
from wardlens.session import map_concurrently
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import (
    ACTION_FEED,
    ACTIONS,
    INCIDENT_FEED,
    INCIDENTS,
    PREPARED_PATIENTS,
    RAW_ACTIONS,
    RAW_INCIDENTS,
    RAW_TABLES,
    Table,
    TableReader,
)
from wardlens.sources.warehouse import Warehouse


def find_key_violations(raw: TableReader) -> DataFrame:
    """Find null and duplicate primary keys in each raw table, and those that appending the feeds would introduce."""
    feeds = {RAW_INCIDENTS.name: INCIDENT_FEED, RAW_ACTIONS.name: ACTION_FEED}
    violations = []
    for table in RAW_TABLES:
        keys = raw.read(table).select(table.id, lit(True).alias("exported"))
        checks = {table.name: col("exported")}
        if table.name in feeds:
            keys = keys.union(raw.read(feeds[table.name]).select(table.id, lit(False)))
            checks[f"{_get_entity_name(table.id)}_append"] = lit(True)
        violations.append(find_invalid_keys(keys, table.id, checks))
    return union_all(violations)


def find_orphan_references(
    table: Table, df: DataFrame, tables: TableReader, **parents: DataFrame
) -> DataFrame:
    """Find foreign keys in `df` that have no matching parent row.

    Parent tables are read from `tables` unless passed in `parents`, keyed by foreign key column.
    """
    violations = []
    for column, parent in table.parents.items():
        parent_ids = (
            parents[column] if column in parents else tables.read(parent)
        ).select(parent.id)
        violations.append(
            _prepend_label(
                "column_name", column, find_orphan_ids(df, table.id, column, parent_ids)
            )
        )
    return union_all(violations)


def write_orphan_references(
    warehouse: Warehouse, table: Table, tables: TableReader, **parents: DataFrame
) -> None:
    """Write a stored table's orphan references to `<name>_dangling`."""
    orphans = find_orphan_references(table, warehouse.read(table), tables, **parents)
    warehouse.replace(Table.like(f"{table.name}_dangling", orphans), orphans)


def find_reference_violations(
    raw: TableReader, patients: DataFrame, incidents: DataFrame, actions: DataFrame
) -> DataFrame:
    """Find orphan references in the clean tables, and clean rows with no matching raw row."""
    violations = []
    for table, df in (
        (PREPARED_PATIENTS, patients),
        (INCIDENTS, incidents),
        (ACTIONS, actions),
    ):
        check_name = concat(
            lit(f"{_get_entity_name(table.id)}_"),
            substring_index("column_name", "_id", 1),
        )
        orphans = find_orphan_references(table, df, raw, incident_id=incidents)
        violations.append(
            orphans.select(check_name.alias("check_name"), "row_id", "missing_id")
        )
    for table, df in ((RAW_INCIDENTS, incidents), (RAW_ACTIONS, actions)):
        missing_from_raw = find_orphan_ids(
            df, table.id, table.id, raw.read(table).select(table.id)
        )
        violations.append(
            _prepend_label(
                "check_name", f"{_get_entity_name(table.id)}_raw", missing_from_raw
            )
        )
    return union_all(violations)


def find_domain_violations(
    raw: TableReader, incidents: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count values outside the allowed domain in the clean tables and in the raw columns of the same name."""
    counts = []
    for table, df, raw_table in (
        (INCIDENTS, incidents, RAW_INCIDENTS),
        (ACTIONS, actions, RAW_ACTIONS),
    ):
        raw_domains = {
            column: values
            for column, values in table.allowed.items()
            if column in raw_table.columns
        }
        counts.append(
            _prepend_label(
                "table_name", table.name, count_domain_violations(df, table.allowed)
            )
        )
        counts.append(
            _prepend_label(
                "table_name",
                raw_table.name,
                count_domain_violations(raw.read(raw_table), raw_domains),
            )
        )
    return union_all(counts)


def check_warehouse(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Count the stored rows that violate each primary key, foreign key and domain constraint.

    A row violates its primary key if the key is null or duplicated. With `strict`, any violation raises an error.
    The check is read-only and does not recompute any table.
    """
    clean_tables = [
        replace(table, parents={**table.parents, table.id: raw_table})
        for table, raw_table in ((INCIDENTS, RAW_INCIDENTS), (ACTIONS, RAW_ACTIONS))
    ]
    table_counts = map_concurrently(
        warehouse.spark,
        lambda table: materialize(_count_table_violations(warehouse, table)),
        [*RAW_TABLES, *clean_tables],
    )
    counts = union_all(table_counts)
    if strict:
        require_no_violations(
            counts.filter(col("violation_count") > 0), "stored tables"
        )
    return counts


def enforce_references(
    warehouse: Warehouse,
    raw: TableReader,
    patients: DataFrame,
    incidents: DataFrame,
    actions: DataFrame,
) -> DataFrame:
    """Split each clean table into `<name>_accepted`, which has no orphan references, and `<name>_quarantine`.

    Only accepted rows count as parents, so rejections cascade from patients to incidents to actions.
    Returns the validation result for every stored row.
    """
    accepted, results = {}, []
    for table, df in (
        (PREPARED_PATIENTS, patients),
        (INCIDENTS, incidents),
        (ACTIONS, actions),
    ):
        accepted[table.id], quarantined = _quarantine_orphans(
            warehouse, table, materialize(table.conform(df)), raw, accepted
        )
        results.append(
            quarantined.unionByName(
                accepted[table.id], allowMissingColumns=True
            ).select(
                lit(_get_entity_name(table.id)).alias("record_type"),
                col(table.id).alias("row_id"),
                isnull("broken_columns").alias("accepted"),
                "broken_columns",
            )
        )
    return union_all(results)


def _count_table_violations(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.read(table)

    def summarize_check(
        column: str, check_type: str, violations: DataFrame, count_expr: Column
    ) -> DataFrame:
        labels = lit(column).alias("column_name"), lit(check_type).alias("check_type")
        return violations.select(
            *labels, coalesce(count_expr, lit(0)).alias("violation_count")
        )

    invalid_keys = find_invalid_keys(df, table.id, {table.name: lit(True)})
    counts = [
        summarize_check(table.id, "primary_key", invalid_keys, F.sum("row_count"))
    ]
    for column, parent in table.parents.items():
        orphans = find_orphan_ids(
            df, table.id, column, warehouse.read(parent).select(parent.id)
        )
        counts.append(summarize_check(column, "foreign_key", orphans, count("*")))
    if table.allowed:
        counts.append(
            _prepend_label(
                "check_type",
                "domain",
                count_domain_violations(df, table.allowed).drop("checked_count"),
            )
        )
    row_count = df.agg(count("*")).scalar().alias("row_count")
    summary = union_all(counts).select(
        "column_name", "check_type", row_count, "violation_count"
    )
    return _prepend_label("table_name", table.name, summary)


def _quarantine_orphans(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    raw: TableReader,
    parents: dict[str, DataFrame],
) -> list[DataFrame]:
    """Write and return the accepted and quarantined rows. Only key columns are joined to the parent tables."""
    violations = materialize(
        find_orphan_references(table, df, raw, **parents)
        .groupBy(col("row_id").alias(table.id))
        .agg(
            array_join(sort_array(collect_set("column_name")), ",").alias(
                "broken_columns"
            )
        )
    )
    outputs = [
        (
            replace(table, name=f"{table.name}_accepted"),
            df.join(violations, table.id, "left_anti"),
        ),
        (
            table.extended("broken_columns string", name=f"{table.name}_quarantine"),
            df.join(violations, table.id),
        ),
    ]
    return map_concurrently(
        warehouse.spark, lambda output: warehouse.replace(*output), outputs
    )


def _get_entity_name(id_column: str) -> str:
    return id_column.removesuffix("_id")


def _prepend_label(column: str, label: str, df: DataFrame) -> DataFrame:
    return df.select(lit(label).alias(column), "*")
