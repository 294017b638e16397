"""Validate incoming rows and cast them to the detail table's schema.

Manual entries are split into valid and rejected, so an invalid entry does not block the others.
Values in an insert or update statement are validated against the same types, but an invalid value
fails the whole statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, NumericType, StructField

from reelreport.schemas import (
    DETAIL,
    ENTRY,
    RATINGS,
    TEXT,
    MAX_TEXT_LENGTHS,
    build_schema,
    get_column_types,
)

FIELD_ERROR_SCHEMA = build_schema(field=TEXT, raw_value=TEXT, reason=TEXT)
REJECTED_ENTRY_SCHEMA = build_schema(
    **get_column_types(ENTRY), faults=ArrayType(FIELD_ERROR_SCHEMA)
)

# Accepted number formats. Spark's casts are more lenient: they allow tabs, '1e3', non-ASCII digits.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++) *+\z"


def get_valid_entries(entries: DataFrame) -> DataFrame:
    """Return ``entry_id`` and the typed detail columns for entries whose fields are all valid."""
    cast_exprs = (f"{_cast_field_sql(field)} AS {field.name}" for field in DETAIL)
    return entries.filter(f"{_first_error_sql()} IS NULL").selectExpr(
        "entry_id", *cast_exprs
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return invalid entries unchanged, with their errors in ``faults`` in column order."""
    field_checks_sql = ", ".join(
        f"struct('{field.name}' AS field, {field.name} AS raw_value, {_field_error_sql(field)} AS reason)"
        for field in DETAIL
    )
    return entries.filter(f"{_first_error_sql()} IS NOT NULL").selectExpr(
        *ENTRY.names,
        f"filter(array({field_checks_sql}), verdict -> verdict.reason IS NOT NULL) AS faults",
    )


def refused_fields(rejected_df: DataFrame) -> DataFrame:
    """Explode ``get_rejected_entries`` to one row per error: entry, field, raw value and reason."""
    return rejected_df.select("entry_id", F.inline("faults"))


def cast_to_column_type(name: str, value: Column) -> Column:
    """Cast ``value`` to the type of detail column ``name``. Numbers round; invalid values raise."""
    data_type = DETAIL[name].dataType
    if isinstance(data_type, NumericType):
        scale = data_type.scale if isinstance(data_type, DecimalType) else 0
        cast_value = value.try_cast(DecimalType(38, scale)).try_cast(data_type)
    else:
        text = value.cast(TEXT)
        is_valid = (
            F.length(text) <= MAX_TEXT_LENGTHS[name]
            if name in MAX_TEXT_LENGTHS
            else text.isin(*RATINGS)
        )
        cast_value = F.when(is_valid, text)
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} cannot hold the value "), value.cast(TEXT))
    )
    return F.when(value.isNotNull(), F.coalesce(cast_value, cast_error))


def conform_rows(df: DataFrame) -> DataFrame:
    """Select the 13 detail columns by name and cast each to its declared type."""
    return df.select(
        *(cast_to_column_type(name, F.col(name)).alias(name) for name in DETAIL.names)
    )


def _cast_field_sql(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return f"try_cast(trim({field.name}) AS {field.dataType.simpleString()})"
    return field.name


def _field_error_sql(field: StructField) -> str:
    """Build SQL for a field's rejection reason, which is null if the value is valid or null."""
    name = field.name
    if name in MAX_TEXT_LENGTHS:
        return f"CASE WHEN char_length({name}) > {MAX_TEXT_LENGTHS[name]} THEN 'too_long' END"
    if name == "rating":
        return f"CASE WHEN rating NOT IN {RATINGS} THEN 'unknown_rating' END"
    pattern = (
        _DECIMAL_PATTERN
        if isinstance(field.dataType, DecimalType)
        else _INTEGER_PATTERN
    )
    return (
        f"CASE WHEN {name} NOT RLIKE r'{pattern}' THEN 'not_a_number'"
        f" WHEN {name} IS NOT NULL AND {_cast_field_sql(field)} IS NULL THEN 'out_of_range' END"
    )


def _first_error_sql() -> str:
    return f"coalesce({', '.join(_field_error_sql(field) for field in DETAIL)})"
