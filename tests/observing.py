"""Capture Spark event logs and extract task metrics from them."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def capture_spark_events(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run ``action``, log its Spark events to a new directory, and return the parsed events."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for key in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{key}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events", encoding="utf-8") as log_file:
        return [json.loads(line) for line in log_file]


def get_task_metrics(events: list[dict], metric: str, in_plan: str = "") -> list[int]:
    """Return ``metric`` per task, optionally limited to physical plans containing ``in_plan``."""
    plans, stage_plans, values = {}, {}, []
    for event in events:
        if "physicalPlanDescription" in event:
            plans[str(event["executionId"])] = event["physicalPlanDescription"]
        elif event["Event"] == "SparkListenerStageSubmitted":
            execution_id = event["Properties"].get("spark.sql.execution.id")
            stage_plans[event["Stage Info"]["Stage ID"]] = plans.get(execution_id, "")
        elif "Task Metrics" in event and in_plan in stage_plans.get(
            event["Stage ID"], ""
        ):
            values.append(event["Task Metrics"][metric])
    return values
