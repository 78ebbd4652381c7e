"""Shared DataFrame helpers for the corpus operators: batched text UDFs, scratch tables and bounded sampling."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
)

from dosetrail.functions.sql import map_lookup
from dosetrail.llm.arrays import BLOCK_BYTES, BLOCK_ROWS, iter_blocks
from dosetrail.sources.folders import Location
from dosetrail.workspace import materialize, get_shared_root

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

MAX_STRATA = 10_000

Materializer = Callable[[DataFrame], DataFrame]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` sanitized for Python: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> Column:
    """Apply ``func`` to size-limited blocks of the ``text`` column as an Arrow UDF.

    The UDF is marked non-deterministic only to prevent a filter on the result from evaluating it a second time.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_blocks(texts, max_bytes, max_rows)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batch, return_type).asNondeterministic()(valid_utf8_text())


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. The tables are deleted on exit.

    Like a checkpoint, a scratch table survives executor loss, but it also provides column pruning and size statistics.
    """
    with Location(spark, get_shared_root(spark)).new_subfolder() as scratch_dir:

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def bounded_sample(
    df: DataFrame, limit: int, sample_hash: Column, stratum: Column | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows, split evenly across strata, by taking the smallest ``sample_hash`` values.

    Rows are deduplicated by hash within each stratum, and every stratum gets at least one row. The sample is
    independent of partitioning, and only slightly more rows are shuffled than are returned.
    """
    stratum = lit("") if stratum is None else stratum.cast("string")
    hashed_df = df.withColumns(
        {"_draw": shiftrightunsigned(sample_hash, 11) / 2.0**53, "_stratum": stratum}
    )
    stratum_sizes = (
        hashed_df.groupBy("_stratum")
        .agg(approx_count_distinct("_draw"))
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(stratum_sizes) > MAX_STRATA:
        raise ValueError(f"Cannot learn more than {MAX_STRATA} classes")
    quota = max(limit // max(len(stratum_sizes), 1), 1)

    def filter_by_threshold(
        input_df: DataFrame, thresholds: dict[str, float]
    ) -> DataFrame:
        return input_df.where(f"_draw <= {map_lookup('_stratum', thresholds)}")

    oversample_size = 1.2 * quota + 6 * math.sqrt(quota) + 10
    candidates_df = filter_by_threshold(
        hashed_df, {name: oversample_size / size for name, size in stratum_sizes}
    )
    candidates_df = materialize(candidates_df.dropDuplicates(["_stratum", "_draw"]))
    by_stratum = (
        candidates_df.select("_stratum", "_draw")
        .toArrow()
        .to_pandas()
        .groupby("_stratum")["_draw"]
    )
    return filter_by_threshold(
        candidates_df,
        {name: hashes.nsmallest(quota).max() for name, hashes in by_stratum},
    ).drop("_stratum", "_draw")
