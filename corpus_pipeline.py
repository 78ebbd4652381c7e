"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. Filter stages
return the retained rows unchanged, including any extra columns. Texts are never truncated, rows are not dropped for
having a null id, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from dosetrail.llm.decontamination import drop_contaminated
from dosetrail.llm.exact_dedup import drop_exact_duplicates
from dosetrail.llm.language import fit_language_model, filter_by_language
from dosetrail.llm.near_dedup import drop_near_duplicates
from dosetrail.llm.queries import (
    load_default_vocabulary,
    read_corpus,
    tokenize_documents,
)
from dosetrail.workspace import ensure_min_partitions, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on rows with a ``lang`` label and drop texts it cannot classify confidently.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows are kept or dropped together. If no
    row has a ``lang``, all remaining rows are kept.
    """
    return filter_by_language(ensure_min_partitions(docs), fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% shingle similarity and keep one row per cluster, with the smallest id.

    Texts with no words are kept.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_corpus(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, then decode it to compute a digest for round-trip validation. Null text is treated as empty."""
    return tokenize_documents(ensure_min_partitions(docs), load_default_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
