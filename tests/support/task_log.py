"""Collect Spark task metrics from an event log recorded during a `with` block."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from chartloom import configure


@dataclass
class TaskMetrics:
    """Input records read, shuffle bytes written, and shuffle records read per task, grouped by stage."""

    scanned: int = 0
    shuffled_bytes: int = 0
    shuffled: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    def largest_share(self, min_rows: int) -> float:
        """Return the largest single-task share of shuffle reads across stages with at least `min_rows` rows."""
        return max(
            max(counts) / sum(counts)
            for counts in self.shuffled.values()
            if sum(counts) >= min_rows
        )


def create_session_without_skew_mitigation(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins and AQE disabled so they cannot mask data skew."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    task_metrics = TaskMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "tasks").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            task_metrics.scanned += metrics["Input Metrics"]["Records Read"]
            task_metrics.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            task_metrics.shuffled[event["Stage ID"]].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
