"""Suggest fixes for values the strict rules cannot resolve. Results are for manual review; no table is modified."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lit,
    struct,
    to_date,
    translate,
)

from wardlens import rules
from wardlens.cleaning.incidents import get_unmatched_location_incidents
from wardlens.functions.text import (
    code_key,
    folded,
    is_blank,
    contains_any_phrase,
    nearest_word,
    standard_value,
    vocabulary_flag,
)
from wardlens.functions.times import parse_date, parse_time, rough_hour
from wardlens.operators.joins import lookup_join, union_all
from wardlens.operators.pairs import join_within_one_edit
from wardlens.sources.scratch import materialize


def match_staff_by_badge(
    raw_incidents: DataFrame, raw_actions: DataFrame, staff: DataFrame
) -> DataFrame:
    """Match raw incidents and actions that have no staff id to staff by badge code."""

    def select_unassigned(
        df: DataFrame, record_type: str, id_col: str, staff_id_col: str, badge_col: str
    ) -> DataFrame:
        return df.filter(col(staff_id_col).isNull()).select(
            lit(record_type).alias("record_type"),
            col(id_col).alias("row_id"),
            code_key(col(badge_col)).alias("badge"),
        )

    unassigned = select_unassigned(
        raw_incidents, "incident", "incident_id", "staff_id", "reported_by_raw"
    ).unionByName(
        select_unassigned(
            raw_actions, "action", "action_id", "assigned_staff_id", "assigned_to_raw"
        )
    )
    staff_by_badge = staff.groupBy(code_key(col("staff_key")).alias("badge")).agg(
        count("*").alias("holders"),
        F.min(struct("staff_id", "department")).alias("first"),
    )
    return lookup_join(unassigned, staff_by_badge, "badge", "row_id").select(
        "record_type",
        "row_id",
        coalesce("holders", lit(0)).alias("candidate_count"),
        "first.*",
    )


def fuzzy_match_locations(raw_incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Match incidents that have no location to the closest location code within an edit distance of one.

    Spellings are deduplicated before the fuzzy join, so each is matched only once.
    """
    unmatched = materialize(
        get_unmatched_location_incidents(raw_incidents, locations).select(
            "incident_id", code_key(col("location_raw")).alias("text")
        )
    )
    location_codes = locations.groupBy(
        code_key(col("location_code")).alias("word")
    ).agg(count("*").alias("places"), F.min("location_id").alias("location_id"))
    best_matches = materialize(
        join_within_one_edit(unmatched.select("text").distinct(), location_codes)
        .groupBy("text", "edits")
        .agg(F.sum("places").alias("places"), F.min("location_id").alias("location_id"))
        .groupBy("text")
        .agg(F.min(struct("edits", "places", "location_id")).alias("best"))
    )
    return lookup_join(unmatched, best_matches, "text", "incident_id").select(
        "incident_id",
        coalesce("best.places", lit(0)).alias("candidate_count"),
        "best.location_id",
        col("best.edits").alias("edit_distance"),
    )


def infer_vague_event_times(raw_incidents: DataFrame) -> DataFrame:
    """Estimate the date and hour of vague free-text event times, relative to the report timestamp."""
    raw_event_ts = col("event_ts")
    reported_date = to_date(parse_time(col("reported_ts")))
    return raw_incidents.filter(
        contains_any_phrase(raw_event_ts, *rules.VAGUE_TIME_WORDS)
        & parse_time(raw_event_ts).isNull()
    ).select(
        "incident_id",
        date_sub(
            reported_date, contains_any_phrase(raw_event_ts, "yesterday").cast("int")
        ).alias("estimated_date"),
        rough_hour(raw_event_ts).alias("estimated_hour"),
    )


def find_unmapped_spellings(raw_incidents: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find raw categories and severities that no rule maps, and suggest the nearest standard value for each."""

    def summarize_unmapped(field: str, vocabulary: rules.Vocabulary) -> DataFrame:
        text = col(field)
        is_unmapped = standard_value(text, vocabulary).isNull() & (
            vocabulary_flag(text, vocabulary) == rules.NON_STANDARD
        )
        return (
            raw_incidents.filter(is_unmapped)
            .groupBy(lit(field).alias("field_name"), folded(text).alias("spelling"))
            .agg(
                count("*").alias("incident_count"),
                F.min("incident_id").alias("first_incident_id"),
            )
            .withColumn(
                "nearest", nearest_word(col("spelling"), vocabulary.standard, max_edits)
            )
            .withColumns(
                {
                    "suggestion": col("nearest.word"),
                    "edit_distance": col("nearest.edits"),
                }
            )
            .drop("nearest")
        )

    return union_all(
        [
            summarize_unmapped("category", rules.CATEGORIES),
            summarize_unmapped("severity", rules.SEVERITIES),
        ]
    )


def count_unparsed_formats(
    raw_incidents: DataFrame, raw_actions: DataFrame
) -> DataFrame:
    """Count non-blank timestamps and dates that fail to parse, grouped by format with every digit masked as 9.

    Many of these timestamps have no quality flag, so they do not appear in any audit.
    """

    def count_formats(
        df: DataFrame,
        id_col: str,
        fields: list[str],
        parse: Callable[[Column], Column],
        placeholders: Sequence[str],
    ) -> DataFrame:
        text = col("text")
        return (
            df.unpivot(id_col, fields, "field_name", "text")
            .filter(~is_blank(text, placeholders) & parse(text).isNull())
            .groupBy(
                "field_name", translate(text, "012345678", "9" * 9).alias("layout")
            )
            .agg(count("*").alias("row_count"), F.min(id_col).alias("first_row_id"))
        )

    time_formats = count_formats(
        raw_incidents,
        "incident_id",
        ["event_ts", "reported_ts"],
        parse_time,
        rules.TIME_PLACEHOLDERS,
    )
    date_formats = count_formats(
        raw_actions,
        "action_id",
        ["due_date", "completed_on"],
        parse_date,
        rules.DATE_PLACEHOLDERS,
    )
    return time_formats.unionByName(date_formats)
