"""Schemas for the source tables, the two report tables and the edit inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
RATE = DecimalType(4, 2)
AMOUNT = DecimalType(5, 2)
MONEY_TOTAL = DecimalType(20, 2)
WHOLE_DAYS = DecimalType(10, 0)
PERCENTAGE = DecimalType(5, 2)

# Valid film ratings, from least to most restrictive.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")

# Maximum length, in characters, of the report's free-text columns.
MAX_TEXT_LENGTHS = {"title": 255, "genre_name": 25}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    """Return the name-to-type mapping of ``schema``, for use with ``build_schema``."""
    return {prefix + field.name: field.dataType for field in schema}


SOURCE_SCHEMAS = {
    "category": build_schema(category_id=BIGINT, name=TEXT),
    "film_category": build_schema(film_id=BIGINT, category_id=BIGINT),
    "film": build_schema(
        film_id=BIGINT,
        title=TEXT,
        description=TEXT,
        release_year=INT,
        length=SMALLINT,
        rating=TEXT,
        rental_rate=RATE,
        rental_duration=SMALLINT,
    ),
    "inventory": build_schema(inventory_id=BIGINT, film_id=BIGINT, store_id=BIGINT),
    "rental": build_schema(
        rental_id=BIGINT,
        inventory_id=BIGINT,
        customer_id=BIGINT,
        rental_date=TIMESTAMP_NTZ,
        return_date=TIMESTAMP_NTZ,
    ),
    "payment": build_schema(
        payment_id=BIGINT, rental_id=BIGINT, amount=AMOUNT, payment_date=TIMESTAMP_NTZ
    ),
}

# One row per rental, payment and genre link. There is no primary key; duplicates are allowed.
DETAIL = build_schema(
    rental_id=BIGINT,
    store_id=BIGINT,
    category_id=BIGINT,
    film_id=BIGINT,
    title=TEXT,
    genre_name=TEXT,
    release_year=INT,
    length=SMALLINT,
    rating=TEXT,
    rental_rate=RATE,
    amount_paid=AMOUNT,
    rental_duration=SMALLINT,
    days_rented=SMALLINT,
)
DETAIL_COLUMNS = tuple(DETAIL.names)

SUMMARY = build_schema(
    film_id=BIGINT,
    genre_name=TEXT,
    title=TEXT,
    rental_duration=SMALLINT,
    times_rented=BIGINT,
    times_returned_late=BIGINT,
    average_days_rented=WHOLE_DAYS,
    average_days_returned_late=WHOLE_DAYS,
    percentage_returned_late=PERCENTAGE,
)
SUMMARY_COLUMNS = tuple(SUMMARY.names)
SUMMARY_KEYS = SUMMARY_COLUMNS[:4]
SUMMARY_MEASURES = SUMMARY_COLUMNS[4:]

# CDC record for a detail row insert, update or delete, with full before and after images.
CHANGE = build_schema(
    change_id=BIGINT,
    changed_at=TIMESTAMP_NTZ,
    op=TEXT,
    **get_column_types(DETAIL, "old_"),
    **get_column_types(DETAIL, "new_"),
)

# A manually entered detail row, before validation.
ENTRY = build_schema(entry_id=BIGINT, **dict.fromkeys(DETAIL_COLUMNS, TEXT))

INPUT_SCHEMAS = {**SOURCE_SCHEMAS, "detail_change": CHANGE, "detail_entry": ENTRY}
