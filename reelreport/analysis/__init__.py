"""Analytical queries over the report and its source tables.

Functions that take a ``summary`` or a ``detail`` may scan it more than once, so pass a materialized
table rather than a DataFrame with a long lineage.
"""
