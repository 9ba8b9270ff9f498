"""Spark session setup, checkpointing and concurrent job submission."""

import operator
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import HoldfastError

MAX_CONCURRENT_JOBS = 8
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share the wide cleaning expressions, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("holdfast").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise HoldfastError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def map_concurrently(
    func: Callable, *iterables: Iterable, at_once: int = MAX_CONCURRENT_JOBS
) -> list:
    """Like ``map``, but run independent Spark jobs from a thread pool to improve cluster utilisation."""
    spark = SparkSession.active()

    def run_in_session(*args):
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return func(*args)

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        # Wrapping copies the caller's local properties. Queries mutate them, so each call needs its own copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), *args)
            for args in zip(*iterables, strict=True)
        ]
        return [future.result() for future in futures]


def run_concurrently(*steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(operator.call, steps)
