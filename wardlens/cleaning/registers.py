"""Standardize the master data columns that have become inconsistent because no report depends on them.

Phones and addresses are standardized with fixed rules. Insurers, insurance models, ward classes and location types
have no reference lists, so their standard values are derived from the data by picking the most frequent spelling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from wardlens.functions.contacts import (
    dialling_prefix,
    standard_address,
    standardize_phone,
)
from wardlens.functions.text import extract_digits, is_blank, null_if_empty
from wardlens.operators.joins import lookup_join, union_all
from wardlens.operators.pairs import join_within_one_edit
from wardlens.rules import LEGAL_FORMS, MASTER_DATA_PLACEHOLDERS
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import LOCATIONS, PATIENTS, PERSONS, Table

# A label is treated as a typo only if the correction is this many times as frequent and long enough to be distinctive.
_TYPO_FREQUENCY_RATIO = 4
_TYPO_MIN_LENGTH = 5


def standardize_registers(
    persons: DataFrame, patients: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per master data record and field, with its `raw_value`, `standard_value` and `outcome`.

    The outcome is "standard", "rewritten", "missing" or "unrecognised"; the last two have no standard value.
    """
    labels = _unpivot_fields(
        PATIENTS, patients, ["insurer_raw", "insurance_model", "ward_class"]
    ).unionByName(_unpivot_fields(LOCATIONS, locations, ["location_type"]))
    standardized_labels = lookup_join(
        labels,
        materialize(build_spelling_map(labels)),
        ["field", "raw_value"],
        "row_id",
    )
    raw = col("raw_value")
    standard = col("standard_value")
    outcome = (
        when(standard == raw, "standard")
        .when(standard.isNotNull(), "rewritten")
        .when(_is_missing(raw), "missing")
        .otherwise("unrecognised")
    )
    return (
        _standardize_contacts(persons)
        .unionByName(standardized_labels)
        .withColumn("outcome", outcome)
    )


def build_spelling_map(labels: DataFrame) -> DataFrame:
    """Map each `field` and `raw_value` to its `standard_value`.

    Spellings that differ only in case, separators or legal form normalize to the same label. A label maps to a much
    more frequent one within one edit. A label ending in a period maps to the most frequent label it abbreviates.
    """
    spellings = materialize(
        labels.groupBy("field", "raw_value")
        .count()
        .withColumn("label", _normalize_label(col("raw_value")))
    ).dropna()
    label_counts = spellings.groupBy("field", col("label").alias("word")).agg(
        F.sum("count").alias("uses"),
        max_by("raw_value", struct("count", "raw_value")).alias("standard_value"),
    )
    text, word = col("text"), col("word")

    typos = join_within_one_edit(
        label_counts.selectExpr("field", "word AS text", "uses AS own_uses"),
        label_counts,
        on=["field"],
    ).filter(
        (col("uses") >= _TYPO_FREQUENCY_RATIO * col("own_uses"))
        & (length(word) >= _TYPO_MIN_LENGTH)
        & (extract_digits(text) == extract_digits(word))
    )
    abbreviation_lengths = (
        label_counts.filter(word.endswith("."))
        .agg(collect_set(length(word) - 1))
        .scalar()
    )
    abbreviations = (
        label_counts.filter(~word.endswith("."))
        .withColumn("sizes", abbreviation_lengths)
        .withColumn("size", explode("sizes"))
        .filter(col("size").between(2, length(word)))
        .withColumn("text", concat(left(word, "size"), lit(".")))
    )
    candidate_dfs = [
        label_counts.withColumns({"text": word, "is_repair": lit(False)}),
        *(
            corrections.withColumn("is_repair", lit(True))
            for corrections in (typos, abbreviations)
        ),
    ]
    best_matches = (
        union_all(
            [
                df.select("field", "text", "is_repair", "uses", "standard_value")
                for df in candidate_dfs
            ]
        )
        .groupBy("field", text.alias("label"))
        .agg(F.max(struct("is_repair", "uses", "standard_value")).alias("best"))
    )
    return spellings.join(best_matches, ["field", "label"]).select(
        "field", "raw_value", "best.standard_value"
    )


def _standardize_contacts(persons: DataFrame) -> DataFrame:
    """Standardize phones and addresses. Numbers without a country code default to the most frequent one."""
    prefix_counts = persons.groupBy(
        dialling_prefix(col("phone")).alias("prefix")
    ).count()
    default_country_code = (
        prefix_counts.filter(col("prefix") != "0")
        .agg(max_by("prefix", struct("count", "prefix")))
        .scalar()
    )
    raw = col("raw_value")
    standard = when(
        col("field") == "phone", standardize_phone(raw, default_country_code)
    ).otherwise(standard_address(raw))
    return _unpivot_fields(PERSONS, persons, ["phone", "address"]).withColumn(
        "standard_value", standard
    )


def _unpivot_fields(table: Table, df: DataFrame, fields: list[str]) -> DataFrame:
    id_columns = [lit(table.name).alias("register"), col(table.id).alias("row_id")]
    return df.unpivot(id_columns, fields, "field", "raw_value")


def _is_missing(text: Column) -> Column:
    return is_blank(lower(text), MASTER_DATA_PLACEHOLDERS)


def _normalize_label(text: Column) -> Column:
    normalized = trim(regexp_replace(lower(text), r"[\s_-]+", " "))
    without_legal_form = regexp_replace(
        normalized, rf",? (?:{'|'.join(LEGAL_FORMS)})\.?\z", ""
    )
    return when(~_is_missing(text), null_if_empty(without_legal_form))
