"""Primary key, foreign key and allowed-value checks. Parquet does not enforce constraints, so jobs validate them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    when,
)

from wardlens.operators.joins import lookup_join
from wardlens.operators.skew import fits_broadcast
from wardlens.operators.summaries import conditional_counts, aggregate_per_column
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table

_MAX_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows violate a declared constraint."""


def find_invalid_keys(
    rows: DataFrame, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Return each null or duplicate `key_value` and its `row_count`, per `check_name`.

    Each check applies to the rows that match its condition. All checks share a single shuffle.
    """
    max_row_count = when(isnull("key_value"), 0).otherwise(1)
    return (
        rows.groupBy(col(key).alias("key_value"))
        .agg(*conditional_counts(checks))
        .unpivot("key_value", list(checks), "check_name", "row_count")
        .filter(col("row_count") > max_row_count)
        .select("check_name", "key_value", "row_count")
    )


def find_orphan_ids(
    rows: DataFrame, id_col: str, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Return `row_id` and `missing_id` for rows whose non-null `foreign_key` is not in the single-column `parent_ids`.

    If the parent is too large to broadcast, only the distinct ids are shuffled, and the few missing ones are then
    joined back to their rows.
    """
    child_keys = rows.select(
        col(id_col).alias("row_id"), col(foreign_key).alias("missing_id")
    ).dropna(subset="missing_id")
    parent_keys = parent_ids.toDF("missing_id")
    if fits_broadcast(parent_keys):
        return child_keys.join(
            broadcast(parent_keys), "missing_id", "left_anti"
        ).select(child_keys.columns)
    missing_keys = materialize(
        child_keys.select("missing_id")
        .distinct()
        .join(parent_keys, "missing_id", "left_anti")
    )
    return lookup_join(
        child_keys, missing_keys, "missing_id", "row_id", "left_semi"
    ).select(child_keys.columns)


def count_domain_violations(
    rows: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the non-null values and the values outside `allowed_values` per `column_name`, in a single pass."""
    return aggregate_per_column(
        rows,
        allowed_values,
        checked_count=count,
        violation_count=lambda column: count_if(
            ~col(column).isin(*allowed_values[column])
        ),
    )


def require_no_violations(violations: DataFrame, message_prefix: str) -> None:
    """Raise `ConstraintViolation` with a few example rows if `violations` is not empty."""
    # Without the sort, `take` would run a series of jobs over more and more partitions when there are no violations.
    examples = violations.orderBy(*violations.columns).take(_MAX_EXAMPLES)
    if examples:
        raise ConstraintViolation(
            f"{message_prefix}: {[example.asDict() for example in examples]}"
        )


def validate(table: Table, rows: DataFrame) -> None:
    """Raise `ConstraintViolation` if the rows have null or duplicate primary keys, or disallowed values."""
    violations = find_invalid_keys(rows, table.id, {table.name: lit(True)}).select(
        format_string(f"{table.id} %s is on %d rows", "key_value", "row_count").alias(
            "problem"
        )
    )
    if table.allowed:
        domain_violations = count_domain_violations(rows, table.allowed).filter(
            col("violation_count") > 0
        )
        message = format_string(
            "%s has %d unlisted values", "column_name", "violation_count"
        )
        violations = violations.union(domain_violations.select(message))
    require_no_violations(violations, table.name)
