"""Lateness rules for detail rows.

The report defines lateness by payment: a row is late when the amount paid exceeds the rental rate.
This differs from exceeding the rental duration, since late fees can be waived and damage fees can
be charged on on-time returns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_overpaid() -> Column:
    """Return whether the amount paid exceeds the rental rate, or null if either is null."""
    return F.expr("amount_paid > rental_rate")


def exceeds_rental_duration() -> Column:
    """Return whether the days rented exceed the rental duration, or null if either is null."""
    return F.expr("days_rented > rental_duration")


def is_late() -> Column:
    """Return the report's non-null late flag. A row with a null amount or rate is not late."""
    return F.coalesce(is_overpaid(), F.lit(False))


def surcharge() -> Column:
    """Return the amount paid minus the rental rate."""
    return F.expr("amount_paid - rental_rate")


def days_overdue() -> Column:
    """Return the days rented minus the rental duration, as an int to avoid smallint overflow."""
    return F.expr("CAST(days_rented AS INT) - rental_duration")
