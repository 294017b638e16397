"""Helpers for capturing a Spark event log and reading query metrics from it."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Write an event log to ``folder`` for this block only, as a session-wide log would be huge."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()


class PlanMetrics:
    """Query plan nodes and their task metrics, parsed from the output of ``event_log``."""

    def __init__(self, folder: Path):
        self._nodes, self._totals = [], Counter()
        # Summed from task metrics, because model-fitting jobs do not report a query plan.
        self.shuffled_rows = 0
        for event in map(json.loads, (folder / "events").read_text().splitlines()):
            if "sparkPlanInfo" in event:
                self._collect(event["sparkPlanInfo"])
            elif event["Event"] == "SparkListenerTaskEnd":
                shuffle_write = event.get("Task Metrics", {}).get(
                    "Shuffle Write Metrics", {}
                )
                self.shuffled_rows += shuffle_write.get("Shuffle Records Written", 0)
                for accumulable in event["Task Info"]["Accumulables"]:
                    if accumulable.get("Metadata") == "sql":
                        self._totals[accumulable["ID"]] += int(accumulable["Update"])

    def total(self, metric_name: str, node_name: str, scan_path: str) -> int:
        """Sum a metric over ``node_name`` nodes whose only input is one scan of ``scan_path``."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node, scans in self._nodes
            if len(scans) == 1 and scan_path in scans[0]
            if node["nodeName"].startswith(node_name)
            for metric in node["metrics"]
            if metric["name"] == metric_name
        }
        return sum(self._totals[accumulator_id] for accumulator_id in accumulator_ids)

    def overall(self, metric_name: str, substring: str) -> int:
        """Sum a metric over nodes whose description contains ``substring``, regardless of input."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node, _ in self._nodes
            if substring in node["simpleString"]
            for metric in node["metrics"]
            if metric["name"] == metric_name
        }
        return sum(self._totals[accumulator_id] for accumulator_id in accumulator_ids)

    def _collect(self, node: dict) -> list[str]:
        scans = [scan for child in node["children"] for scan in self._collect(child)]
        scans = scans or [node["metadata"].get("Location", "")]
        self._nodes.append((node, scans))
        return scans
