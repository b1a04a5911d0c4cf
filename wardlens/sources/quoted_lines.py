"""Parser for comma-separated text rows in which each field is single-quoted or an unquoted NULL.

Spark's CSV reader can't be used because it reads a quoted 'NULL' as null and accepts unescaped quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from wardlens.sources.tables import Table

MALFORMED = "malformed"
BAD_ID = "bad_id"
REPEATED_KEY = "repeated_key"
LOADED = "loaded"

# Possessive quantifiers prevent backtracking, so a field of any length is matched without recursion.
_FIELD_PATTERN = r"(?:NULL|'(?:[^']++|'')*+')"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse `line_text` into a `record` struct with the schema of `table`, setting `fault` for invalid lines."""
    line_pattern = (
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(table.columns) - 1}}}\z"
    )
    fields = when(
        col("line_text").rlike(line_pattern),
        regexp_extract_all("line_text", lit(_FIELD_PATTERN), 0),
    )
    raw_values = {
        column: col("_texts")[position] for position, column in enumerate(table.columns)
    }
    raw_ids = [
        raw_values[column] for column, dtype in table.types.items() if dtype == "bigint"
    ]
    has_invalid_id = exists(
        array(*raw_ids),
        lambda raw_id: raw_id.isNotNull() & _parse_integer(raw_id).isNull(),
    )
    record = struct(
        *(
            raw_values[column].try_cast(dtype).alias(column)
            for column, dtype in table.types.items()
        )
    )
    error_code = when(isnull("_texts"), MALFORMED).when(
        raw_values[table.id].isNull() | has_invalid_id, BAD_ID
    )
    unquoted_df = lines_df.withColumn("_texts", transform(fields, _unquote))
    return unquoted_df.withColumns({"record": record, "fault": error_code}).drop(
        "_texts"
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field != "NULL", replace(content, lit("''"), lit("'")))


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
