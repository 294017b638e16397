"""Small test datasets and helpers. All films, rentals and data entry errors are synthetic."""

from __future__ import annotations

import csv
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StringType, StructType, TimestampNTZType

from reelreport import ReportWindow, Sources
from reelreport.queries.loading_sql import SUMMER_DETAIL
from reelreport.schemas import CHANGE, DETAIL, INPUT_SCHEMAS, SOURCE_SCHEMAS, SUMMARY
from reelreport.session import create_small_df

WINDOW = ReportWindow(date(2005, 5, 24), date(2005, 8, 23))
NULL_ROW = (None,) * len(DETAIL)

_PARSERS = {
    StringType: str,
    DecimalType: Decimal,
    TimestampNTZType: datetime.fromisoformat,
}


def parse_rows(schema: StructType, text: str) -> list[tuple]:
    """Parse CSV text into rows typed by the schema. Empty fields become null."""
    parsers = [_PARSERS.get(type(field.dataType), int) for field in schema]
    reader = csv.reader(line.strip() for line in text.strip().splitlines())
    return [
        tuple(p(v) if v else None for p, v in zip(parsers, row, strict=True))
        for row in reader
    ]


def parse_detail_row(text: str) -> tuple:
    return parse_rows(DETAIL, text)[0]


def parse_summary_rows(text: str) -> Counter:
    return Counter(parse_rows(SUMMARY, text))


def replace_fields(row: tuple, **overrides: object) -> tuple:
    return tuple(overrides.get(name, value) for name, value in zip(DETAIL.names, row))


def make_change_row(
    change_id: int, op: str, old=NULL_ROW, new=NULL_ROW, at=datetime(2005, 9, 1)
) -> tuple:
    return (change_id, at, op, *old, *new)


def create_change_feed(spark: SparkSession, *changes: tuple) -> DataFrame:
    return create_small_df(spark, changes, CHANGE)


def write_rows(path: Path, schema: StructType, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


# Sample data small enough to verify by hand. Rentals 1 and 4 fall exactly on the window boundaries,
# and 12 and 5 one second outside. Rental 2 lasts exactly 4.5 days, and 3 one second less. Beta has
# two genres and rental 8 has two payments; 7 is unreturned, 9 is unpaid and 10 has no genre.
SAMPLE_CSV = {
    "category": "1,Action\n5,Comedy\n7,Drama\n9,Foreign",
    "film_category": "1,1\n2,5\n2,7\n3,7\n5,1\n1000,5",
    "film": """
        1,Alpha,,2006,90,G,0.99,3
        2,Beta,,2006,120,PG-13,2.99,5
        3,Gamma,,2006,100,R,4.99,7
        4,Orphan,,2006,80,PG,0.99,3
        5,Idle,,2006,70,PG,0.99,3
        1000,Omega,,2006,50,NC-17,4.99,3
    """,
    "inventory": "10,1,1\n11,1,2\n20,2,1\n30,3,2\n40,4,1\n50,5,1\n60,1000,2",
    "rental": """
        1,10,1,2005-05-22 00:00:00,2005-05-24 00:00:00
        2,10,1,2005-06-01 00:00:00,2005-06-05 12:00:00
        3,11,2,2005-06-01 00:00:00,2005-06-05 11:59:59
        4,20,2,2005-08-20 00:00:00,2005-08-23 00:00:00
        5,20,3,2005-08-20 00:00:00,2005-08-23 00:00:01
        6,20,3,2005-07-01 00:00:00,2005-07-03 00:00:00
        7,30,4,2005-07-01 00:00:00,
        8,30,,2005-07-01 00:00:00,2005-07-07 00:00:00
        9,30,,2005-07-10 00:00:00,2005-07-12 00:00:00
        10,40,5,2005-07-01 00:00:00,2005-07-03 00:00:00
        11,60,5,2005-07-10 00:00:00,2005-07-15 00:00:00
        12,11,6,2005-05-20 00:00:00,2005-05-23 23:59:59
    """,
    "payment": """
        1,1,0.99,
        2,2,2.99,
        3,3,0.99,
        4,4,3.99,
        5,5,2.99,
        6,6,3.99,
        7,7,4.99,
        8,8,4.99,
        9,8,1.00,
        10,10,0.99,
        11,11,6.99,
        12,12,0.99,
    """,
}
SAMPLE_ROWS = {
    name: parse_rows(SOURCE_SCHEMAS[name], text) for name, text in SAMPLE_CSV.items()
}
SAMPLE_DETAIL = parse_rows(
    DETAIL,
    """
    1,1,1,1,Alpha,Action,2006,90,G,0.99,0.99,3,2
    2,1,1,1,Alpha,Action,2006,90,G,0.99,2.99,3,5
    3,2,1,1,Alpha,Action,2006,90,G,0.99,0.99,3,4
    4,1,5,2,Beta,Comedy,2006,120,PG-13,2.99,3.99,5,3
    4,1,7,2,Beta,Drama,2006,120,PG-13,2.99,3.99,5,3
    6,1,5,2,Beta,Comedy,2006,120,PG-13,2.99,3.99,5,2
    6,1,7,2,Beta,Drama,2006,120,PG-13,2.99,3.99,5,2
    8,2,7,3,Gamma,Drama,2006,100,R,4.99,4.99,7,6
    8,2,7,3,Gamma,Drama,2006,100,R,4.99,1.00,7,6
    11,2,5,1000,Omega,Comedy,2006,50,NC-17,4.99,6.99,3,5
    """,
)
SAMPLE_SUMMARY = parse_rows(
    SUMMARY,
    """
    1,Action,Alpha,3,3,1,4,2,33.33
    2,Comedy,Beta,5,2,2,3,-3,100.00
    2,Drama,Beta,5,2,2,3,-3,100.00
    3,Drama,Gamma,7,2,0,6,0,0.00
    1000,Comedy,Omega,3,1,1,5,2,100.00
    """,
)


def create_sample_sources(spark: SparkSession, **overrides: str) -> Sources:
    """Create the sample source tables, optionally overriding individual tables with CSV text."""
    csv_by_table = {**SAMPLE_CSV, **overrides}
    return Sources(
        **{
            name: create_small_df(spark, parse_rows(schema, csv_by_table[name]), schema)
            for name, schema in SOURCE_SCHEMAS.items()
        }
    )


def write_empty_tables(folder: Path) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, [])
    return str(folder)


_TITLES = [
    *("", " a", "a", "A", "a ", 'say "hi", ok', "c:\\", "a\r\nb"),
    *("\u00e9", "e\u0301", "\uffee", "😀"),
]
_FILM_IDS = [-(2**63), -1, 0, 1000, 2**40, 2**63 - 1, *range(1, 25)]
_BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(day) + timedelta(microseconds=offset)
    for day in (
        *(
            "2004-10-03",
            "2005-01-01",
            "2005-02-20",
            "2005-05-24",
            "2005-05-25",
            "2005-06-01",
        ),
        *(
            "2005-07-01",
            "2005-08-23",
            "2005-08-30",
            "2005-10-01",
            "2005-10-16",
            "2005-12-31",
        ),
    )
    for offset in (-1, 0, 0, 1)
]
_EDGE_CASE_INPUTS = [
    *("", " 7 ", "+7", "-0", "7.", ".5", "1e1", "7\n", "\t7", "٣"),
    *("99.995", "32768", "9" * 50, "g"),
]
