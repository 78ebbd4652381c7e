"""Spark session creation and default configuration."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# The JVM never JIT-compiles a method above this size, and a stage that converts dozens of columns can exceed it.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Arrow batches hold up to 10,000 rows. When each row is a packed block, that would be most of a task's input.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

SETTINGS = CODEGEN_SETTINGS | {
    "spark.ui.enabled": "false",
    # A grid search runs many thousands of jobs, and Spark retains their history even with the UI disabled.
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Cross-validation folds and micro-batches repeat the same plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Intermediate results are checkpointed; let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of active ``defaulting_to`` contexts, keyed by (session, config key).
_holders, _holders_lock = Counter(), Lock()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("dosetrail").config(
        map=SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not explicitly configured on the session.

    When contexts overlap across threads, a setting stays in effect until the last one exits.
    """
    with _holders_lock:
        managed_keys = [
            key
            for key in settings
            if _holders[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _holders[spark, key] += 1
    try:
        yield
    finally:
        with _holders_lock:
            for key in managed_keys:
                _holders[spark, key] -= 1
                if not _holders[spark, key]:
                    del _holders[spark, key]
                    spark.conf.unset(key)
