"""Spark session helpers: session creation, parallelism settings and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run the same plans many times, and the default codegen cache evicts their compiled code between runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression costs more than planning these wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Whole-stage codegen over dozens of columns generates methods larger than 8,000 bytes, which the JVM never
# JIT-compiles. They run several times slower than code generated separately for each operator.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's settings, which do not affect results. Omit ``master`` with ``spark-submit``."""
    builder = SparkSession.builder.appName("riskframe").config(
        map=SETTINGS | WIDE_TABLE_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def full_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a full-table shuffle."""
    return max(task_slots(spark), shuffle_partitions(spark))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table to use every task slot before expensive per-row work.

    Skips the shuffle if the table is already read in at least that many partitions.
    """
    n_slots = task_slots(df.sparkSession)
    return (
        df if df.select().rdd.getNumPartitions() >= n_slots else df.repartition(n_slots)
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
