"""Rental reporting on Spark: a detail table, a summary kept in sync, and analyses of both."""

from reelreport.functions.periods import ReportWindow
from reelreport.plans.report import Report, ReportVersion
from reelreport.plans.tables import Layout
from reelreport.session import build_session
from reelreport.sources.tables import Sources

__all__ = [
    "Layout",
    "Report",
    "ReportVersion",
    "ReportWindow",
    "Sources",
    "build_session",
]
