from __future__ import annotations

import shlex
from datetime import date

import pytest

from reelreport import ReportWindow
from reelreport.cli import analyses, main
from reelreport.schemas import CHANGE, ENTRY, SOURCE_SCHEMAS
from reelreport.streaming.alerts import build_rental_events
from tests.tables import (
    NULL_ROW,
    SAMPLE_DETAIL,
    SAMPLE_ROWS,
    replace_fields,
    make_change_row,
    create_change_feed,
    create_sample_sources,
    write_rows,
)


@pytest.fixture
def run(report, tmp_path, capsys):
    """Provide a function that runs a CLI command on the sample data and returns its stdout."""
    for name, rows in SAMPLE_ROWS.items():
        write_rows(tmp_path / f"shop/{name}.parquet", SOURCE_SCHEMAS[name], rows)
    path_args = {
        "report": f"--report {tmp_path}/report",
        "shop": f"--sources {tmp_path}/shop",
    }

    def run_command(command):
        main(shlex.split(command.format(tmp=tmp_path, **path_args)))
        return capsys.readouterr().out

    return run_command


def test_scheduled_jobs_default_to_current_date(run, report):
    run("rolling-refresh {report} {shop} --as-of 2005-08-23")
    assert report.read().window == ReportWindow(date(2005, 5, 25), date(2005, 8, 23))
    today = date.today()
    for job in ("advance", "rolling-refresh"):
        run(job + " {report} {shop}")
        assert today <= report.read().window.later_date <= date.today()


def test_edit_commands_update_report(run, report, tmp_path):
    write_rows(
        tmp_path / "feed/1.parquet",
        CHANGE,
        [make_change_row(1, "INSERT", new=SAMPLE_DETAIL[0])],
    )
    write_rows(
        tmp_path / "typed/1.parquet",
        ENTRY,
        [(1, *replace_fields(NULL_ROW, length="long"))],
    )
    write_rows(
        tmp_path / "paid.parquet", SOURCE_SCHEMAS["payment"], [(13, 9, None, None)]
    )

    run("refresh 2005-05-24 2005-08-23 {report} {shop}")
    run(
        """insert "VALUES (99, 2, 5, 7, 'New', 'Comedy', 2006, 50, 'R', 1, 4.99, 3, 6)" {report}"""
    )
    run("update {report} --set 'film_id = film_id + 1' --where 'rental_id = 99'")
    run("delete {report} --where 'film_id = 2'")
    run("apply-changes {report} --input {tmp}/feed")
    run("follow-changes {report} --input {tmp}/feed")
    run("merge-payments {report} {shop} --input {tmp}/paid.parquet")
    run("follow-entries {report} --input {tmp}/typed")
    assert run("load-entries {report} --input {tmp}/typed").count("not_a_number") == 1
    run("compact {report}")
    assert "stale" not in run("repair {report}")
    run("refresh-film -1 {report}")
    rental_counts = dict(
        report.read().summary().select("film_id", "times_rented").collect()
    )
    assert rental_counts == {1: 4, 3: 3, 8: 1, 1000: 1}


def count_printed_rows(output):
    return sum(line.startswith("|") for line in output.splitlines()) - 1


def test_all_analyses_run_on_report_with_null_row(spark, run, report):
    run("refresh 2005-05-24 2005-08-23 {report} {shop}")
    report.apply_changes(
        create_change_feed(spark, make_change_row(1, "INSERT", new=NULL_ROW))
    )
    for name in analyses.SUMMARY_ANALYSES | analyses.DETAIL_ANALYSES:
        assert count_printed_rows(run(f"analyse {name} {{report}}")) > 0
    for name in analyses.WINDOW_ANALYSES:
        assert (
            count_printed_rows(
                run(f"analyse-window {name} 2005-07-01 2005-08-01 {{shop}}")
            )
            > 0
        )


def test_jobs_use_as_of_date(run):
    assert count_printed_rows(run("overdue {shop} --as-of 2005-07-14")) == 2
    assert count_printed_rows(run("forecast {shop} --as-of 2005-07-14")) == 6
    run("train-late-risk {shop} --model {tmp}/model --as-of 2005-08-01")
    assert (
        count_printed_rows(
            run("score-late-risk {shop} --model {tmp}/model --as-of 2005-08-01")
        )
        == 2
    )
