"""Read and write CSV dumps of the source tables in the dialect used by database exports.

An empty field is null and a quoted empty field is an empty string. Quotes are escaped by doubling,
backslashes are literal, and a quoted field may span multiple lines.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField, StructType

from reelreport.schemas import SOURCE_SCHEMAS, TEXT, build_schema
from reelreport.session import run_concurrently
from reelreport.sources.scratch import materialize
from reelreport.sources.tables import Sources

# Files with string columns may contain multiline fields, so they are not splittable.
# Each file must be small enough for a single task.
ROWS_PER_FILE = 2_000_000

_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dumps(sources: Sources, folder: str) -> None:
    """Write a full CSV export of each source table under ``folder/<table>``."""

    def write_table(name: str) -> None:
        getattr(sources, name).select(SOURCE_SCHEMAS[name].names).write.options(
            **_CSV_OPTIONS,
            encoding="UTF-8",
            lineSep="\n",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(f"{folder}/{name}")

    run_concurrently(
        sources.rental.sparkSession,
        *(partial(write_table, name) for name in SOURCE_SCHEMAS),
    )


def read_dumps(spark: SparkSession, folder: str, line_end: str = "\n") -> Sources:
    """Read the dumps under ``folder``, failing fast on a header mismatch or malformed record.

    A lazy read would validate only the columns and rows that a query needs. Instead, each dump is
    fully parsed once and staged as Parquet, which downstream steps can also prune and split.
    """

    def stage_table(name: str, schema: StructType) -> DataFrame:
        return materialize(
            _read_csv_strict(spark, f"{folder}/{name}", schema, line_end), name
        )

    tables = run_concurrently(
        spark, *(partial(stage_table, *item) for item in SOURCE_SCHEMAS.items())
    )
    return Sources(**dict(zip(SOURCE_SCHEMAS, tables)))


def _read_csv_strict(
    spark: SparkSession, path: str, schema: StructType, line_end: str
) -> DataFrame:
    """Read CSV, working around three cases where Spark is lenient even in FAILFAST mode.

    - A quoted ``nullValue`` is read as null, so that option is set to a unique sentinel.
    - Commas are stripped from decimals (1,50 becomes 150), so they are read as strings and cast.
    - Invalid UTF-8 is silently replaced, so strings are read byte for byte and decoded afterwards.

    Only string columns can contain line breaks. Tables without them are read with ``multiLine``
    disabled, so large files can be split across tasks.
    """
    read_types = {
        f.name: TEXT if isinstance(f.dataType, DecimalType) else f.dataType
        for f in schema
    }
    reader = spark.read.schema(build_schema(**read_types)).options(
        **_CSV_OPTIONS,
        encoding=_BYTE_PRESERVING_ENCODING,
        lineSep=line_end,
        multiLine=any(field.dataType == TEXT for field in schema),
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path).selectExpr(
        *(f"{_strict_cast_sql(field)} AS {field.name}" for field in schema)
    )


def _strict_cast_sql(field: StructField) -> str:
    name = field.name
    if isinstance(field.dataType, DecimalType):
        value_sql = f"try_cast({name} AS {field.dataType.simpleString()})"
    elif field.dataType == TEXT:
        value_sql = (
            f"try_validate_utf8(string(encode({name}, '{_BYTE_PRESERVING_ENCODING}')))"
        )
    else:
        return name
    error_sql = f"raise_error('unreadable {name}: ' || {name})"
    return f"IF({name} IS NULL, NULL, coalesce({value_sql}, {error_sql}))"
