"""Helpers to collect Spark task metrics from an event log and to inject a crash at a chosen rename."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from clickmill.sources.files import HadoopFileSystem


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that on exit holds the rows `read`, `shuffled` and `written`, and skew join plans (`split_join`).

    `fetched_bytes` is the total shuffle bytes read, and `task_bytes` the peak execution memory of any task.
    `task_rows` is the maximum number of shuffle records read by one task, excluding broadcast stages.
    """
    folder.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    broadcast_stage_ids = set()
    for line in (folder / "log").read_text().splitlines():
        metrics["split_join"] += "skew=true" in line
        event = json.loads(line)
        if "Stage Info" in event and "BroadcastExchange" in str(
            event["Stage Info"]["RDD Info"]
        ):
            broadcast_stage_ids.add(event["Stage Info"]["Stage ID"])
        if task := event.get("Task Metrics"):
            metrics["read"] += task["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["fetched_bytes"] += task["Shuffle Read Metrics"]["Local Bytes Read"]
            metrics["written"] += task["Output Metrics"]["Records Written"]
            metrics["task_bytes"] = max(
                metrics["task_bytes"], task["Peak Execution Memory"]
            )
            if event["Stage ID"] not in broadcast_stage_ids:
                metrics["task_rows"] = max(
                    metrics["task_rows"],
                    task["Shuffle Read Metrics"]["Total Records Read"],
                )


@contextmanager
def dying_at_rename(number: int) -> Iterator[None]:
    """Allow `number` renames to succeed, then raise to simulate an application crash."""
    original_move = HadoopFileSystem.move
    call_counter = count()

    def move_or_fail(fs: HadoopFileSystem, source: str, target: str) -> None:
        if next(call_counter) >= number:
            raise InterruptedError("made-up crash")
        original_move(fs, source, target)

    with patch.object(HadoopFileSystem, "move", move_or_fail):
        yield
