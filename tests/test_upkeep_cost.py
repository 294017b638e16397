"""Tests for the I/O cost of edits, compaction and retries after write conflicts."""

from __future__ import annotations

from collections import Counter

import pytest

from reelreport import Report
from reelreport.plans import edits, tables
from reelreport.queries.season import read_change_feed
from tests import model
from tests.tables import SAMPLE_DETAIL, WINDOW, replace_fields

ALPHA, OMEGA = SAMPLE_DETAIL[0], SAMPLE_DETAIL[-1]
UNMATCHED_ROW = replace_fields(ALPHA, film_id=77)


def test_small_change_batch_writes_summary_deltas_only_for_affected_films(
    spark, report, sample_sources, data_root
):
    changes = (
        read_change_feed(spark, f"{data_root}/sf0.01").orderBy("change_id").limit(20)
    )
    film_ids = {
        film_id
        for row in changes.collect()
        for film_id in (row.old_film_id, row.new_film_id)
    }
    before = report.refresh(sample_sources, WINDOW).snapshot
    after = report.apply_changes(changes)
    deltas = after.snapshot.read(tables.SUMMARY_DELTAS).collect()
    assert 0 < len(deltas) <= 40 and {row.film_id for row in deltas} <= film_ids
    assert after.snapshot.parts(tables.SUMMARY) == before.parts(tables.SUMMARY)
    assert after.drift().isEmpty()


def test_free_deletes_all_data_files_of_dropped_report(loaded):
    loaded.delete("film_id = 1")
    loaded.drop()
    assert loaded.free() and not loaded.store.folder.find("*/write-*")


def publish_with_conflict(report, concurrent_writer, step, *args):
    """Publish ``step`` with one conflict from ``concurrent_writer``; return write counts per table."""
    write_counts = Counter()
    original_write = report.store.write
    attempts = []

    def counting_write(table_name, *write_args):
        write_counts[table_name] += 1
        return original_write(table_name, *write_args)

    def run_step_with_conflict(snapshot):
        attempts.append(step(snapshot, *args))
        if len(attempts) == 1:
            concurrent_writer(Report(report.store.spark, report.store.folder.path))
        return attempts[-1]

    report.store.write = counting_write
    report.store.publish("slow", run_step_with_conflict)
    assert len(attempts) == 2
    return write_counts
