"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame from any source and returns the started query. None uses a
watermark, because the report must include late events no matter how late they arrive.
"""
