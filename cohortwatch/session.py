"""Create a Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow count rows compress so well that the 1 MB default over-coalesces, leaving most cores idle as they expand.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Per-session class loaders cause generated code to be recompiled for tasks and for every streaming query.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every re-plan renders a full plan description for the Spark UI, which is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Streaming queries checkpoint in every micro-batch; let Spark delete those files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketches and per-row cell maps are small; the default falls back to sort-based aggregation at only 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # One report compiles more classes than the default cache size of 100, and the next report reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("cohortwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently, so that small stages do not leave the cluster idle.

    Returns the results in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
