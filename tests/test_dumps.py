"""Tests for reading CSV dumps. All edge-case titles and malformed files are synthetic."""

from __future__ import annotations
from dataclasses import replace

import pytest

from reelreport.schemas import SOURCE_SCHEMAS
from reelreport.sources.dumps import read_dumps
from tests.tables import SAMPLE_CSV

TEXT_FRAGMENTS = ["", "\\N", "null", *' ,"\\\n\r\t\0#\ufeff\u2028😀']


def write_raw_export(folder, line_end="\n", **overrides):
    for name, schema in SOURCE_SCHEMAS.items():
        lines = [
            ",".join(schema.names),
            *map(str.strip, SAMPLE_CSV[name].strip().splitlines()),
            "",
        ]
        (folder / name).mkdir()
        text = overrides.get(name, line_end.join(lines))
        (folder / name / "part.csv").write_bytes(
            text if isinstance(text, bytes) else text.encode()
        )
    return str(folder)


def test_large_file_without_string_columns_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    lines = [
        "payment_id,rental_id,amount,payment_date",
        *(f"{i},1,0.99," for i in range(10_000)),
    ]
    payment = read_dumps(
        session, write_raw_export(tmp_path, payment="\n".join(lines))
    ).payment
    per_task_files = payment.inputFiles()
    assert len(per_task_files) > 3
    assert sorted(row.payment_id for row in payment.collect()) == list(range(10_000))


@pytest.mark.parametrize(
    "table, text",
    [
        ("inventory", "inventory_id,store_id,film_id\n1,2,3\n"),
        ("inventory", "inventory_id,film_id\n"),
        ("inventory", "1,2,3\n"),
        ("inventory", "inventory_id,film_id,store_id\n1,2\n"),
        ("inventory", "inventory_id,film_id,store_id\n1,2,3,4\n"),
        ("payment", "payment_id,rental_id,amount,payment_date\n1,1,0.99,yesterday\n"),
        ("payment", "payment_id,rental_id,amount,payment_date\n1,,1000.00,\n"),
        ("payment", 'payment_id,rental_id,amount,payment_date\n1,1,"1,50",\n'),
        ("category", 'category_id,name\n1,"half"quoted\n'),
        ("category", b"category_id,name\n1,\xc9pop\xe9es\n"),
    ],
)
def test_malformed_dump_fails_fast_even_in_unused_columns(spark, tmp_path, table, text):
    with pytest.raises(Exception, match="FAILED_READ_FILE|unreadable"):
        read_dumps(spark, write_raw_export(tmp_path, **{table: text}))
