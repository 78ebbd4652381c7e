"""Shared scratch storage and helpers for checkpointing, caching, partitioning and concurrent jobs."""

import atexit
import gc
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosetrail.session import CODEGEN_SETTINGS, defaulting_to

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_INTERVAL_SECONDS = 30


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="dosetrail-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    with defaulting_to(df.sparkSession, CODEGEN_SETTINGS):
        return df.checkpoint()


def release_unused_storage(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files and checkpoints that are no longer referenced by any DataFrame.

    Spark detects them only after a full GC, which may otherwise be 30 minutes away. Checkpoints are deleted
    only if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled, as it is by ``get_session``.
    """
    gc.collect()
    # Py4J releases JVM objects through a background queue. They remain referenced until it processes them.
    sc = spark.sparkContext
    deadline = time.monotonic() + CLEANUP_INTERVAL_SECONDS
    while (
        getattr(sc._gateway._gateway_client, "finalizer_deque", None)
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    sc._jvm.System.gc()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within the context, letting adaptive query execution size its partitions."""
    with defaulting_to(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has too few partitions to use every core."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of the schema, row count and content hash, independent of row order."""
    row_count, hash_sum = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(28, 0)))"
    ).first()
    return f"{df.schema.simpleString()} {row_count} {hash_sum}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def parallel_map(
    spark: SparkSession, func: Callable, items: Iterable, limit: int = 8
) -> list:
    """Apply ``func`` to each item, with up to ``limit`` threads submitting Spark jobs concurrently.

    Results are returned in input order. A failure or an interrupt cancels all remaining jobs.
    """
    job_tag = f"dosetrail-{uuid.uuid4().hex}"

    def run_with_job_tag(item):
        spark.sparkContext.addJobTag(job_tag)
        return func(item)

    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), item)
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            running = [future for future in futures if not future.cancel()]
            while wait(running, timeout=0.1).not_done:
                spark.sparkContext.cancelJobsWithTag(job_tag)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return parallel_map(spark, lambda step: step(), steps)
