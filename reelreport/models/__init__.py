"""Statistical models of demand and late returns.

All data scans run in Spark. Only small aggregates, such as an 8x8 matrix, are collected.
"""
