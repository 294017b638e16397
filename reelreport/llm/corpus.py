"""Helpers to key documents, materialize intermediate results and join annotations to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelreport.llm.batches import to_utf8_bytes
from reelreport.operators.ordering import add_row_numbers
from reelreport.sources.scratch import materialize

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to the shared folder, clean up its shuffle files and read it back.

    Every join on a potentially skewed key runs through this function, with neither side ending in
    an aggregate. That plan shape lets AQE broadcast a side that turns out to be small, and
    otherwise split the skewed partitions.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(df, label)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


class Corpus:
    """Documents with a unique numeric key, ``doc``, that increases with the document id.

    Unique, non-null integer ids are used directly. Otherwise a surrogate key is assigned in a
    materialized copy, with null ids last and ties broken by a hash of the string columns.
    """

    def __init__(self, df: DataFrame, id_column: str = "doc_id"):
        unique_column_name = "doc_number".ljust(max(map(len, df.columns)) + 1, "_")
        self._id = id_column
        self._key = unique_column_name
        self._ids_serve = _is_integer_key(df, id_column)
        if self._ids_serve:
            self._rows = df.withColumn(self._key, F.col(id_column).cast("long"))
        else:
            self._rows = _assign_doc_numbers(df, id_column).toDF(self._key, *df.columns)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the ``doc`` key and the given columns."""
        return self._rows.select(F.col(self._key).alias("doc"), *columns)

    def texts(self) -> DataFrame:
        """Select the ``doc`` key and ``text`` as UTF-8 bytes."""
        return self.select(to_utf8_bytes("text").alias("text"))

    def with_id_of(
        self, df: DataFrame, doc_column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` with the original id for the document key in ``doc_column``."""
        if self._ids_serve:
            id_type = self._rows.select(self._id).schema[0].dataType
            return df.withColumn(output_column, F.col(doc_column).cast(id_type))
        return df.join(
            self.select(self._id).toDF(doc_column, output_column), doc_column
        )

    def annotate(self, annotations_df: DataFrame) -> DataFrame:
        """Left join the documents to ``annotations_df``, which has at most one row per ``doc``."""
        annotations_df = annotations_df.withColumnRenamed("doc", self._key)
        replaced_columns = (
            name for name in annotations_df.columns if name != self._key
        )
        return (
            self._rows.drop(*replaced_columns)
            .join(annotations_df, self._key, "left")
            .drop(self._key)
        )


def attach_positions(texts_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Inner join each text to its rows in ``positions_df``, collected into a ``places`` array."""
    fields = (name for name in positions_df.columns if name != "doc")
    grouped_df = positions_df.groupBy("doc").agg(
        F.collect_list(F.struct(*fields)).alias("places")
    )
    return texts_df.join(grouped_df, "doc")


def merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(doc, start, end)`` ranges within each document."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_range_start = F.when(
        F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")
    )
    return (
        ranges_df.withColumn("opening", new_range_start)
        .select("doc", F.max("opening").over(window).alias("start"), "end")
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
    )


def annotate_spans(corpus: Corpus, ranges_df: DataFrame) -> DataFrame:
    """Add each document's sorted, merged ranges as ``spans`` and their length as ``n_removed``."""
    spans = F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    merged_df = (
        merge_ranges(ranges_df)
        .groupBy("doc")
        .agg(spans, F.expr("sum(end - start) AS n_removed"))
    )
    # Avoid a size-based broadcast: arrays take ten times their on-disk size in memory.
    return corpus.annotate(settle(merged_df, "spans").hint("shuffle_hash")).withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "n_removed": F.coalesce("n_removed", F.lit(0)),
        }
    )


def _is_integer_key(df: DataFrame, column: str) -> bool:
    ids_df = df.select(F.col(column).alias("id"))
    invalid_df = ids_df.groupBy("id").count().filter("count > 1 OR id IS NULL")
    return (
        isinstance(ids_df.schema["id"].dataType, IntegralType)
        and not invalid_df.count()
    )


def _assign_doc_numbers(df: DataFrame, id_column: str) -> DataFrame:
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    string_columns = (name for name, dtype in renamed_df.dtypes if dtype == "string")
    tie_breakers = {
        "content": F.xxhash64(F.lit(0), *string_columns),
        "arrival": F.monotonically_increasing_id(),
    }
    id_order = F.asc_nulls_last(renamed_df.columns[df.columns.index(id_column)])
    materialized_df = materialize(renamed_df.withColumns(tie_breakers), "documents")
    return add_row_numbers(materialized_df, [id_order, *tie_breakers]).drop(
        *tie_breakers
    )
