"""DataFrame size estimates for choosing between a broadcast and a shuffle."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Without statistics, as for a JDBC table, the optimizer assumes an impossibly large size.
_MAX_PLAUSIBLE_BYTES = 1 << 56
_TYPICAL_ROW_BYTES = 32


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        _get_optimizer_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, falling back to one based on the row count."""
    estimate = _get_optimizer_size_bytes(df)
    return (
        estimate if estimate < _MAX_PLAUSIBLE_BYTES else df.count() * _TYPICAL_ROW_BYTES
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of partitions for a shuffle of ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def _get_optimizer_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
