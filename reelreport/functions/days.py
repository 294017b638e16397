"""Rental duration expressions in wall-clock time, ignoring time zones and daylight saving."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelreport.functions.numbers import divide_rounded

SECONDS_PER_DAY = 86_400
SQL_FUNCTION_NAME = "rented_days_elapsed"

_DAY_TIME_INTERVAL = "interval day to second"
_OVERFLOW_MESSAGE = "days_rented does not fit a smallint"


def rental_interval() -> Column:
    """Return the interval between a rental's checkout and its return."""
    return F.col("return_date") - F.col("rental_date")


def due_at() -> Column:
    """Return the due timestamp: checkout time plus the film's rental duration in days."""
    return F.col("rental_date") + F.make_dt_interval("rental_duration")


def interval_to_seconds(interval: Column) -> Column:
    """Convert a day-time interval to seconds, truncating toward zero."""
    return interval.cast(_DAY_TIME_INTERVAL).cast("long")


def extract_interval_field(interval: Column, field: str) -> Column:
    """Extract the DAY, HOUR or MINUTE field of an interval. All fields have the interval's sign."""
    return F.extract(F.lit(field), interval.cast(_DAY_TIME_INTERVAL)).cast("int")


def interval_to_fractional_days(interval: Column) -> Column:
    """Convert an interval to fractional days without rounding."""
    return (
        interval.cast(_DAY_TIME_INTERVAL).cast("decimal(20,6)").cast("double")
        / SECONDS_PER_DAY
    )


def interval_to_rounded_days(interval: Column) -> Column:
    """Convert an interval to whole days as a bigint, rounding half away from zero."""
    return divide_rounded(interval_to_seconds(interval), SECONDS_PER_DAY)


def cast_days_rented(days: Column) -> Column:
    """Cast a day count to smallint, raising an error on overflow regardless of ANSI mode."""
    return F.when(
        days.isNotNull(),
        F.coalesce(days.try_cast("smallint"), F.raise_error(_OVERFLOW_MESSAGE)),
    )


def days_rented(interval: Column) -> Column:
    """Compute the report's ``days_rented`` value for an interval."""
    return cast_days_rented(interval_to_rounded_days(interval))


def register_days_rented(spark: SparkSession, namespace: str | None = None) -> None:
    """Create or replace ``rented_days_elapsed(interval)``, the SQL equivalent of ``days_rented``.

    It is a SQL UDF, so Spark inlines it into the calling query's generated code. With a catalog
    ``namespace`` it is visible to all sessions; otherwise it is temporary and session-scoped.
    """
    kind, prefix = (
        ("FUNCTION", f"{namespace}.") if namespace else ("TEMPORARY FUNCTION", "")
    )
    spark.sql(f"""
        CREATE OR REPLACE {kind} {prefix}{SQL_FUNCTION_NAME}(span {_DAY_TIME_INTERVAL})
        RETURNS SMALLINT
        RETURN CASE WHEN span IS NOT NULL THEN coalesce(
            try_cast(
                (span DIV INTERVAL '12' HOUR) - (span DIV INTERVAL '1' DAY) AS SMALLINT
            ),
            raise_error('{_OVERFLOW_MESSAGE}')
        ) END
    """)
