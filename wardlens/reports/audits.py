"""Data-quality audits. Each table is aggregated in one pass into a single row of counts that the audits share."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, greatest, grouping_id, lit

from wardlens import rules
from wardlens.functions.ratios import percentage
from wardlens.functions.text import contains_any_phrase
from wardlens.functions.times import month_start
from wardlens.operators.joins import lookup_join
from wardlens.operators.summaries import conditional_counts, shares
from wardlens.reports.departments import aggregate_by_department
from wardlens.sources.scratch import materialize

INCIDENT_INDICATORS = (
    "missing_patient",
    "unknown_location",
    "non_standard_category",
    "non_standard_severity",
    "category_mismatch",
    "severity_mismatch",
    "chronology",
)
ACTION_INDICATORS = ("orphan_actions", "incomplete_actions")


def incident_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each incident check. Conditions that evaluate to null are not counted."""
    return {
        "no_event_time": col("event_ts").isNull(),
        "missing_patient": col("patient_id").isNull(),
        "unknown_location": col("location_id").isNull(),
        "unknown_category": col("category_flag") == rules.MISSING,
        "unknown_severity": col("severity_flag") == rules.MISSING,
        "non_standard_category": col("category_flag") == rules.NON_STANDARD,
        "non_standard_severity": col("severity_flag") == rules.NON_STANDARD,
        "category_mismatch": col("category") != col("category_reclassified"),
        "severity_mismatch": col("severity").isin(*rules.SEVERE) & col("says_no_harm"),
        "chronology": col("reported_ts") < col("event_ts"),
    }


def with_no_harm_flag(incidents: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `says_no_harm` from `reports`, since stored incidents have no description. Only severe ones are joined."""
    is_severe = col("severity").isin(*rules.SEVERE).eqNullSafe(True)
    no_harm_reports = reports.filter(
        contains_any_phrase(col("description"), rules.NO_HARM_PHRASE)
    ).select("incident_id", lit(True).alias("says_no_harm"))
    severe_incidents = incidents.filter(is_severe).join(
        no_harm_reports, "incident_id", "left"
    )
    return severe_incidents.unionByName(
        incidents.filter(~is_severe), allowMissingColumns=True
    )


def incident_tallies(incidents: DataFrame) -> DataFrame:
    """Return a single row with the incident `total` and the failure count for each check."""
    return incidents.agg(
        F.count("*").alias("total"), *conditional_counts(incident_quality_checks())
    )


def action_tallies(
    actions: DataFrame, indicators: tuple[str, ...] = ACTION_INDICATORS
) -> DataFrame:
    """Return a single row with the action `total` and the failure count for each of `indicators`."""
    checks = {
        "orphan_actions": col("orphan_flag"),
        "incomplete_actions": col("status") == rules.UNKNOWN,
    }
    return actions.agg(
        F.count("*").alias("total"),
        *conditional_counts({name: checks[name] for name in indicators}),
    )


def missing_patient(tallies: DataFrame) -> DataFrame:
    """Return the rate of incidents with a null patient id. Orphan references do not count as missing."""
    return _rate(tallies, "missing_patient").toDF(
        "total_incidents", "missing_patient_ids", "missing_pct"
    )


def unknown_location(tallies: DataFrame) -> DataFrame:
    """Return the rate of incidents with a null location id. Orphan references do not count as unknown."""
    return _rate(tallies, "unknown_location").toDF(
        "total_incidents", "unknown_location", "unknown_pct"
    )


def entry_quality(tallies: DataFrame, field: str) -> DataFrame:
    """Summarise entry quality for `field`, "category" or "severity". Consumers depend on the spelling "stardard"."""
    total = col("total")
    unknown = col(f"unknown_{field}")
    non_standard = col(f"non_standard_{field}")
    return tallies.select(
        total.alias("total_incidents"),
        unknown,
        (total - unknown - non_standard).alias(f"stardard_{field}"),
        non_standard,
        percentage(non_standard, total).alias("non_standard_pct"),
    )


def category_mismatch(tallies: DataFrame) -> DataFrame:
    """Return the share of all incidents whose reported and suggested categories differ."""
    mismatch_rate = _contradiction_rate(tallies, "category_mismatch")
    return mismatch_rate.toDF(
        "category_mismatch_count", "total_incident", "mismatch_pct"
    )


def severity_mismatch(tallies: DataFrame) -> DataFrame:
    """Return the share of all incidents that are rated severe but described as causing no harm."""
    mismatch_rate = _contradiction_rate(tallies, "severity_mismatch")
    return mismatch_rate.toDF(
        "severity_mismatch_count", "total_incidents", "mismatch_pct"
    )


def chronology(tallies: DataFrame) -> DataFrame:
    """Return the rate of incidents reported before their event time, compared at second precision."""
    return _contradiction_rate(tallies, "chronology").toDF(
        "illogical_incident", "total_incident", "illogical_incident_pct"
    )


def orphan_actions(tallies: DataFrame) -> DataFrame:
    """Return the rate of actions whose incident id is null or matches no incident."""
    return _rate(tallies, "orphan_actions").toDF(
        "total_actions", "orphan_count", "orphan_pct"
    )


def incomplete_actions(tallies: DataFrame) -> DataFrame:
    """Return the rate of actions with unknown status. Pending actions do not count as incomplete."""
    return _rate(tallies, "incomplete_actions").toDF(
        "total_actions", "incomplete_count", "incomplete_pct"
    )


def status_share(actions: DataFrame) -> DataFrame:
    """Return the count and percentage of actions by status, largest group first."""
    return shares(actions, "status", "action", "action_pct", decimals=2)


def quality_scorecard(
    incident_counts: DataFrame, action_counts: DataFrame
) -> DataFrame:
    """Unpivot the incident and action check counts into one row per indicator."""

    def unpivot_indicators(
        tallies: DataFrame, indicators: tuple[str, ...]
    ) -> DataFrame:
        return tallies.unpivot("total", list(indicators), "indicator", "flagged_count")

    flagged = col("flagged_count")
    total = col("total")
    unpivoted = unpivot_indicators(incident_counts, INCIDENT_INDICATORS).unionByName(
        unpivot_indicators(action_counts, ACTION_INDICATORS)
    )
    return unpivoted.select(
        "indicator",
        flagged,
        total.alias("total_count"),
        percentage(flagged, total).alias("flagged_pct"),
    )


def review_list(incidents: DataFrame, staff: DataFrame) -> DataFrame:
    """Return incidents that fail a consistency check, with the department that can correct them."""
    checks = incident_quality_checks()
    consistency_checks = {
        "category_mismatch": checks["category_mismatch"],
        "severity_mismatch": checks["severity_mismatch"],
        "reported_before_event": checks["chronology"],
    }
    with_flags = incidents.withColumns(
        {
            name: condition.eqNullSafe(True)
            for name, condition in consistency_checks.items()
        }
    )
    inconsistent = materialize(
        with_flags.select("incident_id", "staff_id", *consistency_checks)
    ).filter(greatest(*consistency_checks))
    with_department = lookup_join(
        inconsistent, staff.select("staff_id", "department"), "staff_id", "incident_id"
    )
    return with_department.select("incident_id", "department", *consistency_checks)


def category_confusion(incidents: DataFrame) -> DataFrame:
    """Return a confusion matrix of reported categories for each category suggested by the description."""
    has_both_categories = (
        col("category").isNotNull() & col("category_reclassified").isNotNull()
    )
    count = col("incident_count")
    suggested_total = F.sum(count).over(Window.partitionBy("category_reclassified"))
    return (
        incidents.groupBy("category_reclassified", "category")
        .agg(count_if(has_both_categories).alias("incident_count"))
        .filter(count > 0)
        .withColumn("percentage", percentage(count, suggested_total))
    )


def monthly_trend(incidents: DataFrame, staff: DataFrame) -> DataFrame:
    """Count data-entry issues per department and report month, with subtotals labelled by `grain`."""
    checks = incident_quality_checks()
    check_names = (
        "no_event_time",
        "missing_patient",
        "unknown_location",
        "non_standard_category",
        "non_standard_severity",
    )
    measures = {
        "incident_count": F.count("*"),
        **{name: count_if(checks[name]) for name in check_names},
        "reported_before_event": count_if(checks["chronology"]),
    }
    with_month = incidents.withColumn("report_month", month_start(col("reported_ts")))
    grain = get(
        lit(["department_month", "department", "month", "all"]),
        grouping_id().cast("int"),
    )
    return (
        aggregate_by_department(with_month, staff, ["report_month"], measures)
        .cube("department", "report_month")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", "department", "report_month", *measures)
    )


def _rate(tallies: DataFrame, check_name: str) -> DataFrame:
    return tallies.select(
        "total", check_name, percentage(col(check_name), col("total")).alias("pct")
    )


def _contradiction_rate(tallies: DataFrame, check_name: str) -> DataFrame:
    return _rate(tallies, check_name).select(check_name, "total", "pct")
