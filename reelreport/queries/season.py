"""Report dates and setup helpers shared by the predefined queries."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelreport.functions.periods import ReportWindow
from reelreport.operators.extract import extract_detail
from reelreport.operators.summary import summarize
from reelreport.plans.report import Report
from reelreport.session import run_concurrently
from reelreport.sources.scratch import new_scratch_path
from reelreport.sources.store import TableStore
from reelreport.sources.tables import Sources, read_table
from reelreport.streaming.replay import NUM_DELIVERIES, Replay

REPORT_DATE = date(2005, 8, 23)
SUMMER = ReportWindow(date(2005, 5, 24), REPORT_DATE)
SPRING = ReportWindow(date(2005, 2, 23), SUMMER.earlier_date)
CUTOVER_TIME = datetime(2005, 10, 1)
NEXT_REPORT_DATE = date(2005, 11, 21)
SAMPLE_FILM_ID = 1000


def summer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_detail(Sources.from_parquet(spark, data_dir), SUMMER)


def summer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(summer_detail(spark, data_dir))


def summer_report(
    spark: SparkSession, data_dir: str, defer_summary: bool = False
) -> Report:
    """Create a persisted report and load it for the summer window."""
    report = new_report(spark)
    report.refresh(
        Sources.from_parquet(spark, data_dir), SUMMER, defer_summary=defer_summary
    )
    return report


def summer_report_and_feed(
    spark: SparkSession, data_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> tuple[Report, Replay]:
    """Create a summer report and an out-of-order replay of the change feed."""
    report, change_replay = run_concurrently(
        spark,
        partial(summer_report, spark, data_dir),
        partial(
            Replay.shuffled,
            read_change_feed(spark, data_dir),
            "change_id",
            num_deliveries,
        ),
    )
    return report, change_replay


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_change")


def read_manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_entry")


def new_report(spark: SparkSession) -> Report:
    return Report(spark, new_scratch_path(spark, "report"))


def new_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, "tables"))
