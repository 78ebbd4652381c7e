"""Named queries over a directory of corpus tables, each a function of ``(spark, data_dir)``.

Queries return a result for every row. Large values, such as token ids, become SHA-256 digests for cheap comparison.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from dosetrail.llm import personal_data, secret_scan
from dosetrail.llm.byte_pairs import Vocabulary, encode_and_decode
from dosetrail.llm.decontamination import find_contamination
from dosetrail.llm.exact_dedup import find_exact_duplicates
from dosetrail.llm.frames import text_or_empty
from dosetrail.llm.language import fit_language_model, identify_languages
from dosetrail.llm.near_dedup import SimilaritySettings, find_near_duplicates
from dosetrail.llm.quality import classify_documents
from dosetrail.llm.sharding import place, rebalance, with_slots
from dosetrail.llm.skew import find_hot_keys, salted_join
from dosetrail.llm.spans import RegexRule
from dosetrail.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, extract_path
from dosetrail.sources.tables import table_path
from dosetrail.workspace import materialize, ensure_min_partitions, new_scratch_path

SHARDS = 40
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Selects the 20% of documents whose labels are held out of training to measure model accuracy.
HELD_OUT = "(crc32(CAST(string(doc_id) AS binary)) % 5 <=> 0)"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_default_vocabulary() -> Vocabulary:
    """Load the multilingual vocabulary from the directory set in the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def read_pages_with_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table and parse ``doc_id`` from the number at the end of each URL path (null if absent)."""
    raw_doc_id = regexp_extract(extract_path(col("url")), r"/([0-9]+)(/|\.html)?\z", 1)
    return read_corpus(spark, data_dir, "pages").withColumn(
        "doc_id", raw_doc_id.try_cast("bigint")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    docs_df = ensure_min_partitions(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    contamination_df = find_contamination(
        docs_df, read_corpus(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct("matches.item_id"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        _joined_digest(item_ids).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def personal_data_report(docs_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Report the PII spans in each document, using a tagger trained on ``labelled_df``."""
    spans_df = personal_data.find_personal_data(
        ensure_min_partitions(docs_df), personal_data.fit_tagger(labelled_df)
    )
    return _build_span_report(spans_df, personal_data.RULES)


def secrets_report(docs_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Report the secret spans in each document, using a model trained on the labelled ``findings_df``."""
    spans_df = secret_scan.find_secrets(
        ensure_min_partitions(docs_df), secret_scan.fit_secret_model(findings_df)
    )
    return _build_span_report(spans_df, secret_scan.RULES)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards balanced by byte size, with a consecutive ``slot`` within the shard."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    records_df = materialize(
        with_slots(read_corpus(spark, data_dir)).select(
            "doc_id", "size", checksum, "virtual_slot"
        )
    )
    assigned_df = place(
        records_df, rebalance(records_df, new_scratch_path(spark, "slot-map"), SHARDS)
    )
    return assigned_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. For host reputation, a page is bad if its document is labelled low quality or toxic."""
    pages_df = materialize(
        read_pages_with_doc_ids(spark, data_dir).select("page_id", "url", "doc_id")
    )
    linked_df = pages_df.filter("doc_id IS NOT NULL")
    is_bad = expr("coalesce(quality = 0 OR toxic = 1, quality = 0, toxic = 1)")
    labels_df = (
        read_corpus(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    outcomes_df = salted_join(
        linked_df,
        labels_df,
        ["doc_id"],
        find_hot_keys(linked_df, "doc_id"),
        F.hash("page_id"),
    )
    verdicts_df = classify_urls(pages_df, outcomes_df, URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs_df = read_corpus(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", f"{HELD_OUT} AS held_out"
    )
    model = fit_language_model(docs_df.filter("NOT held_out"))
    return identify_languages(ensure_min_partitions(docs_df), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize_documents(
        ensure_min_partitions(read_corpus(spark, data_dir)), load_default_vocabulary()
    ).drop("token_ids")


def tokenize_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests for verifying the ids and the decoded text."""
    return encode_and_decode(docs_df.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id to keep (the group's largest)."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities. ``kept`` flags high-quality, non-toxic documents."""
    docs_df = ensure_min_partitions(read_corpus(spark, data_dir))
    labels_df = read_corpus(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    scores_df = classify_documents(
        docs_df,
        labels_df,
        read_pages_with_doc_ids(spark, data_dir),
        targets=("quality", "toxic"),
    )
    return scores_df.selectExpr(
        "*",
        "quality_score >= 0.5 AND toxic_score <= 0.5 AS kept",
        f"{HELD_OUT} AS held_out",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the smallest id in its connected component of near-duplicates.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 85%.
    """
    return find_near_duplicates(
        ensure_min_partitions(read_corpus(spark, data_dir)),
        SimilaritySettings(percent=85),
    )


def _build_span_report(spans_df: DataFrame, rules: Sequence[RegexRule]) -> DataFrame:
    """Report counts and a digest of the rule-based spans, and list all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    rule_spans = expr("filter(spans, span -> span.by_rule)")
    count_exprs = [
        f"bigint(size(filter(spans, span -> span.by_rule AND span.kind = '{rule.kind}')))"
        for rule in rules
    ]
    return spans_df.select(
        "doc_id",
        *(
            expr(count_expr).alias(f"n_{rule.kind}")
            for count_expr, rule in zip(count_exprs, rules)
        ),
        _joined_digest(format_spans(rule_spans)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        (size("spans") - size(rule_spans)).cast("bigint").alias("n_added"),
    )


def _joined_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)
