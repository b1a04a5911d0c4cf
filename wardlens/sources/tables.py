"""Schemas, keys and constraints for the raw tables, change feeds and cleaned tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlens import rules


@dataclass(frozen=True)
class Table:
    """A flat table definition. `allowed` lists each column's accepted values; `parents` maps foreign keys to tables.

    `bucket_by` lists the bucketing columns used for point lookups. Their values must never change for a given row.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, Table] = field(default_factory=dict)
    bucket_by: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, key: tuple[str, ...] = ()) -> Table:
        """Create a table definition from the schema of `df`."""
        return cls(
            name, ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes), key
        )

    @property
    def types(self) -> dict[str, str]:
        return dict(column_ddl.split() for column_ddl in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (column,) = self.key
        return column

    def extended(self, columns_ddl: str, name: str | None = None) -> Table:
        """Return a copy with columns appended to the schema. The new columns read as null for existing rows."""
        return replace(
            self, name=name or self.name, schema=f"{self.schema}, {columns_ddl}"
        )

    def without(self, columns: Collection[str], name: str) -> Table:
        """Return a renamed copy with `columns` dropped from the schema."""
        pruned_schema = ", ".join(
            f"{column} {dtype}"
            for column, dtype in self.types.items()
            if column not in columns
        )
        return replace(self, name=name, schema=pruned_schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the schema, adding missing columns that have a default."""
        existing_columns = df.columns
        missing_defaults = {
            column: lit(value)
            for column, value in self.defaults.items()
            if column not in existing_columns
        }
        filled_df = df.withColumns(missing_defaults) if missing_defaults else df
        return filled_df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.types.items()
            )
        )


class TableReader(Protocol):
    """Interface for table sources, such as an export folder or a warehouse."""

    def read(self, table: Table) -> DataFrame: ...


PERSONS = Table(
    "core_person",
    "person_id bigint, full_name string, dob string, phone string, address string",
    key=("person_id",),
)
PATIENTS = Table(
    "core_patient",
    "patient_id bigint, person_id bigint, mrn_raw string, mrn_norm string, "
    "insurer_raw string, insurance_model string, ward_class string",
    key=("patient_id",),
    parents={"person_id": PERSONS},
)
STAFF = Table(
    "core_staff",
    "staff_id bigint, staff_key string, full_name string, role string, department string",
    key=("staff_id",),
)
LOCATIONS = Table(
    "core_location",
    "location_id bigint, location_code string, location_type string, description string",
    key=("location_id",),
)
RAW_INCIDENTS = Table(
    "f_incident",
    "incident_id bigint, reported_ts string, event_ts string, patient_id bigint, patient_key_raw string, "
    "location_id bigint, location_raw string, staff_id bigint, reported_by_raw string, "
    "category string, severity string, description string",
    key=("incident_id",),
)
RAW_ACTIONS = Table(
    "f_action_item",
    "action_id bigint, incident_id bigint, assigned_staff_id bigint, assigned_to_raw string, "
    "due_date string, completed_on string, status string, note string",
    key=("action_id",),
)
RAW_TABLES = (PERSONS, PATIENTS, STAFF, LOCATIONS, RAW_INCIDENTS, RAW_ACTIONS)

INCIDENT_LINES = Table(
    "incident_lines",
    "line_id bigint, file_name string, line_text string",
    key=("line_id",),
)

_ENVELOPE_SCHEMA = "message_id bigint, received_at timestamp_ntz, changed_at timestamp_ntz, withdrawn boolean"
INCIDENT_FEED = Table("incident_feed", f"{_ENVELOPE_SCHEMA}, {RAW_INCIDENTS.schema}")
ACTION_FEED = Table("action_feed", f"{_ENVELOPE_SCHEMA}, {RAW_ACTIONS.schema}")

_PARSE_FLAGS = (rules.MISSING, rules.UNPARSABLE)
_VOCABULARY_FLAGS = (rules.MISSING, rules.NON_STANDARD)

PREPARED_PATIENTS = PATIENTS.extended("mrn_v2 string", name="v2_patient")
INCIDENTS = Table(
    "v2_incident",
    "incident_id bigint, event_ts timestamp_ntz, event_ts_flag string, reported_ts timestamp_ntz, "
    "reported_ts_flag string, delay_days int, patient_id bigint, location_id bigint, staff_id bigint, "
    "category string, category_flag string, severity string, severity_flag string, category_reclassified string, "
    "suspected_duplicate boolean, duplicate_of_incident_id bigint",
    key=("incident_id",),
    defaults={"suspected_duplicate": False, "duplicate_of_incident_id": None},
    allowed={
        "event_ts_flag": _PARSE_FLAGS,
        "reported_ts_flag": _PARSE_FLAGS,
        "category": rules.CATEGORIES.standard,
        "category_flag": _VOCABULARY_FLAGS,
        "severity": rules.SEVERITIES.standard,
        "severity_flag": _VOCABULARY_FLAGS,
    },
    parents={"patient_id": PATIENTS, "location_id": LOCATIONS, "staff_id": STAFF},
)
ACTIONS = Table(
    "v2_action",
    "action_id bigint, incident_id bigint, staff_id bigint, due_date date, due_date_flag string, "
    "completed_date date, completed_date_flag string, status string, overdue_status string, orphan_flag boolean",
    key=("action_id",),
    allowed={
        "due_date_flag": _PARSE_FLAGS,
        "completed_date_flag": _PARSE_FLAGS,
        "status": rules.STATUSES,
        "overdue_status": rules.DEADLINE_CLASSES,
    },
    parents={"incident_id": INCIDENTS, "staff_id": STAFF},
)
REPAIR_LOG = Table(
    "v2_incident_repairs",
    "incident_id bigint, column_name string, old_value string, new_value string",
    key=("incident_id", "column_name"),
)
DUPLICATE_COLUMNS = ("suspected_duplicate", "duplicate_of_incident_id")
