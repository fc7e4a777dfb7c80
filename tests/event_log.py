"""Capture plans and task metrics from the Spark event log, including checkpoints and writes."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Executed plans, file and shuffle I/O totals, and shuffle records read per task by stage."""

    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    bytes_written: int = 0
    shuffle_bytes_written: int = 0
    shuffle_bytes_read: int = 0
    rows_shuffled: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )


@contextmanager
def recorded_work(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Log Spark events to a new directory during the block and populate the metrics on exit."""
    folder.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    job_metrics = JobMetrics()
    try:
        yield job_metrics
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    with open(folder / "events", encoding="utf-8") as log:
        for event in map(json.loads, log):
            if event["Event"].endswith("SQLExecutionStart"):
                job_metrics.plans.append(event["physicalPlanDescription"])
            elif metrics := event.get("Task Metrics"):
                job_metrics.rows_read += metrics["Input Metrics"]["Records Read"]
                job_metrics.bytes_written += metrics["Output Metrics"]["Bytes Written"]
                writes, reads = (
                    metrics["Shuffle Write Metrics"],
                    metrics["Shuffle Read Metrics"],
                )
                job_metrics.shuffle_bytes_written += writes["Shuffle Bytes Written"]
                job_metrics.shuffle_bytes_read += (
                    reads["Local Bytes Read"] + reads["Remote Bytes Read"]
                )
                job_metrics.rows_shuffled[event["Stage ID"]].append(
                    reads["Total Records Read"]
                )
