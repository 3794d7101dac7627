"""Spark session setup and concurrent task execution on a shared session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs share most of their stages. These settings let them reuse the compiled code for those stages.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Skip column call site capture and full plan descriptions, which slow down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Each task writes only a few monthly partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}


def start_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("channelbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(conf or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent reads or writes concurrently and return their results in order.

    Opening a table blocks on file listing, and a small write leaves most executors idle, so
    overlapping them reduces run time. The tasks inherit the caller's job group and scheduler pool.
    """
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
