"""Helpers for running NumPy code on texts in Spark tasks, in bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from reelreport.llm.arrays import counts_to_offsets, is_run_start

# Process text in slices of about this size so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Spark's default 64 MB batches are held in memory several times, by the JVM and by each worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

ColumnBatch = Mapping[str, Sequence | np.ndarray]
Made = TypeVar("Made")


class Deferred(Generic[Made]):
    """A wrapper for a non-serializable object that each task builds lazily from broadcast data."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Made], data: object
    ):
        self._make = factory
        self._data = spark.sparkContext.broadcast(data)
        self._made = None

    def get(self) -> Made:
        if self._made is None:
            self._made = self._make(self._data.value)
        return self._made


class Slice:
    """A record batch slice with ``doc`` and ``text`` columns and an optional ``places`` list."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch
        self.docs: np.ndarray = batch["doc"].to_numpy()
        self.texts: list[bytes] = batch["text"].to_pylist()

    def numbers(self, column: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self._batch[column].to_numpy()

    def places(self) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Flatten ``places``, returning each element's row index and one array per struct field."""
        position_lists = self._batch["places"]
        positions = position_lists.flatten()
        row_indices = np.repeat(
            np.arange(len(position_lists)), position_lists.value_lengths().to_numpy()
        )
        fields = (field.to_numpy(zero_copy_only=False) for field in positions.flatten())
        return row_indices, dict(zip(positions.type.names, fields))


def to_utf8_bytes(column: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def map_text_slices(
    texts_df: DataFrame, func: Callable[[Slice], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``texts_df`` and return its columnar output as a DataFrame."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _slice_bounds(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    func(Slice(batch[start:end])), arrow_schema
                )

    return texts_df.mapInArrow(_prepare_udf(wrapper, func), schema)


def apply_text_udf(
    text: Column, func: Callable[[list[bytes]], ColumnBatch], schema: str
) -> Column:
    """Apply ``func`` to batches of texts and return its columnar output as a struct column."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def wrapper(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[start:end].to_pylist()) for start, end in _slice_bounds(texts)
        )
        batches = [
            pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(_prepare_udf(wrapper, func), schema)(text)


def apply_row_udf(
    func: Callable[..., Any], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each row's values, returning null where the first column is null."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def wrapper(*arrays: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*arrays))
        return pa.array(
            [None if row[0] is None else func(*row) for row in rows], arrow_type
        )

    return F.arrow_udf(_prepare_udf(wrapper, func), result_type)(*columns)


def iter_sorted_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Iterate over a partition's rows grouped by the first column, which must be sorted."""
    batch_columns = (
        [column.to_pylist() for column in batch.columns] for batch in batches
    )
    rows = chain.from_iterable(zip(*columns) for columns in batch_columns)
    return (list(group) for _, group in groupby(rows, itemgetter(0)))


def _prepare_udf(wrapper: Callable, func: Callable) -> Callable:
    """Name ``wrapper`` after ``func`` in query plans, and cap the Arrow batch size if unset."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    wrapper.__name__ = func.__name__
    return wrapper


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return pairwise(
        [
            *np.flatnonzero(is_run_start(byte_offsets // SLICE_BYTES)).tolist(),
            len(texts),
        ]
    )
