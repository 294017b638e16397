"""Jobs that maintain the stored report.

Most are *steps*: functions from one snapshot of the tables to the next. Steps can be chained, and
changes published together become visible atomically. ``report.Report`` is the main entry point.
"""
