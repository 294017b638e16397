"""Pure Python reference model of the report, using exact fractions, to validate the Spark jobs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, namedtuple
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

from reelreport.schemas import DETAIL_COLUMNS

DetailRow = namedtuple("DetailRow", DETAIL_COLUMNS)


def round_half_away(value: Fraction) -> int:
    magnitude = math.floor(abs(value) + Fraction(1, 2))
    return magnitude if value >= 0 else -magnitude


def apply_changes(detail: Iterable[tuple], changes: Iterable[tuple]) -> Counter:
    """Apply CDC changes: add all after-images, then drop one match, if any, per before-image."""
    added = Counter(detail)
    removed = Counter()
    num_columns = len(DETAIL_COLUMNS)
    for _, _, op, *images in set(changes):
        if op in ("INSERT", "UPDATE"):
            added[tuple(images[num_columns:])] += 1
        if op in ("UPDATE", "DELETE"):
            removed[tuple(images[:num_columns])] += 1
    return added - removed


def summarize_detail(detail: Counter) -> Counter:
    groups = defaultdict(list)
    for row in map(DetailRow._make, detail.elements()):
        groups[row.film_id, row.genre_name, row.title, row.rental_duration].append(row)
    return Counter(key + _compute_measures(rows) for key, rows in groups.items())


def _compute_measures(rows: list[DetailRow]) -> tuple:
    def rounded_mean(values):
        return round_half_away(Fraction(sum(values), len(values))) if values else None

    priced_rows = [
        row for row in rows if None not in (row.amount_paid, row.rental_rate)
    ]
    late_rows = [row for row in priced_rows if row.amount_paid > row.rental_rate]
    late_with_duration = [
        row for row in late_rows if None not in (row.days_rented, row.rental_duration)
    ]
    rental_count = sum(row.film_id is not None for row in rows)
    return (
        rental_count,
        len(late_rows),
        rounded_mean([row.days_rented for row in rows if row.days_rented is not None]),
        rounded_mean(
            [row.days_rented - row.rental_duration for row in late_with_duration]
        )
        or 0,
        Decimal(
            round_half_away(Fraction(10_000 * len(late_rows), rental_count))
            if rental_count
            else 0
        )
        / 100,
    )
