from __future__ import annotations

import random
from contextlib import contextmanager
from dataclasses import replace
from itertools import count
from threading import Semaphore

import pytest
from pyspark.errors import StreamingQueryException
from reelreport.session import create_small_df
from reelreport.sources.scratch import materialize
from reelreport.streaming import extract, hits
from reelreport.streaming.replay import read_parquet_stream
from reelreport.streaming.runner import StreamOptions
from tests import model
from tests.tables import (
    SAMPLE_DETAIL,
    write_rows,
)

ALPHA, OMEGA = SAMPLE_DETAIL[0], SAMPLE_DETAIL[-1]
CRASH_OPTIONS = StreamOptions(after_batch=lambda batch_id, published: 1 / 0)
COMPACTION_OPTIONS = StreamOptions(batches_per_compaction=1)


class StreamInputDir:
    """Input directory for a streaming file source that tests write rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.stream = read_parquet_stream(spark, str(folder), schema)
        self._schema = schema
        self._files = (folder / f"{n}.parquet" for n in count())

    def drop(self, *rows):
        path = next(self._files)
        hidden_path = path.with_name(f".{path.name}")
        write_rows(hidden_path, self._schema, rows)
        hidden_path.rename(path)


@pytest.fixture
def inbox(spark, tmp_path):
    folders = (tmp_path / f"inbox-{n}" for n in count())
    return lambda schema: StreamInputDir(spark, next(folders), schema)


@contextmanager
def running(start, **options):
    """Run a streaming query and yield a function that blocks until the next batch is published."""
    batch_published = Semaphore(0)
    query = start(
        StreamOptions(
            "50 milliseconds", lambda *_: batch_published.release(), **options
        )
    )

    def await_batch():
        assert batch_published.acquire(timeout=120), query.exception()

    try:
        yield await_batch
        query.processAllAvailable()
    finally:
        query.stop()


def await_crash(query):
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        query.awaitTermination()


def test_film_accumulating_across_batches_evicts_earlier_heavy_hitters(spark):
    def create_counters_df(*film_counts):
        rows = [(1, film_id, rentals, rentals) for film_id, rentals in film_counts]
        return create_small_df(
            spark, rows, "store_id long, film_id long, rentals long, seen long"
        )

    state = create_counters_df((1, 2), (2, 2))
    for _ in range(6):
        state = materialize(
            hits.merge_counters(state.union(create_counters_df((9, 1))), 2), "counters"
        )
    assert state.collect() == [(1, 9, 4, 10)]
