"""Tests for URL rules and host reputation. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from dosetrail.llm.queries import URL_RULES
from dosetrail.llm.url_filter import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from dosetrail.workspace import create_inline_table
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.helpers import has_python_operator, add_conflicting_columns


def make_pages_df(spark, urls):
    return create_inline_table(spark, enumerate(urls), "page_id bigint, url string")


def make_page_outcomes(spark, counts_by_host):
    """Build a DataFrame of page outcomes from a mapping of host to ``(bad, good)`` page counts."""
    rows = [
        (f"http://{host}/", i < num_bad)
        for host, (num_bad, num_good) in counts_by_host.items()
        for i in range(num_bad + num_good)
    ]
    return create_inline_table(
        spark, [*rows, (None, None)] if rows else [], "url string, bad boolean"
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "x" * 1_000_000
    expected = [
        (
            "https://A.Example.ORG/es/1?x=/en/1",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/EN/17", "example.org", "/EN/17", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/a://b.org/", "É.com", "/de/a://b.org/", "com/de/", "block"),
        ("http://shop.com:80/de/", "shop.com:80", "/de/", None, "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [row[0] for row in expected]),
        "host",
        "rule",
        "bad_share",
        "site",
    )
    classified_df = classify_urls(pages_df, make_page_outcomes(spark, {}), URL_RULES)
    assert set(classified_df.columns) - set(pages_df.columns) == {
        "path",
        "verdict",
        "bad_share_bound",
    }
    assert_same_rows(
        collect_sorted_tuples(
            classified_df.select("url", "host", "path", "rule", "verdict")
        ),
        expected,
    )
    assert not has_python_operator(classified_df)


def test_reputation_is_pooled_by_domain_and_requires_evidence_to_block(spark):
    counts_by_host = {
        f"h{host}.good{domain}.test": (1, 29)
        for domain in range(12)
        for host in range(3)
    }
    counts_by_host |= {f"h{host}.spam.co.uk": (28, 2) for host in range(4)}
    counts_by_host |= {
        "unlucky.good1.test": (1, 0),
        "hacked.good2.test": (190, 10),
        "lone.test": (1, 0),
    }
    expected = {
        "h0.good0.test": "allow",
        "unlucky.good1.test": "allow",
        "lone.test": "allow",
        "unknown.invalid": "allow",
        "h0.good2.test": "allow",
        "hacked.good2.test": "block",
        "h0.spam.co.uk": "block",
        "user@h0.spam.co.uk.:8080": "block",
    }
    urls = [
        f"https://{host}/page"
        for host in [*expected, "new.spam.co.uk", "new.good0.test"]
    ]
    results = {
        row.host: row
        for row in classify_urls(
            make_pages_df(spark, urls), make_page_outcomes(spark, counts_by_host)
        ).collect()
    }
    assert {host: results[host].verdict for host in expected} == expected
    assert (
        results["new.spam.co.uk"].bad_share
        > 0.8
        > 0.1
        > results["new.good0.test"].bad_share
    )


def test_extracts_domains_and_suffixes(spark):
    expected = [
        ("10.0.0.1", "10.0.0.1", ""),
        ("a.b.co.uk", "b.co.uk", "co.uk"),
        ("a.b.test", "b.test", "test"),
        ("me.hosting.test", "me.hosting.test", "hosting.test"),
    ]
    pages_df = make_pages_df(spark, [f"http://{site}/" for site, _, _ in expected])
    reputation_df = compute_host_reputation(
        pages_df, make_page_outcomes(spark, {}), suffixes=["hosting.test"]
    )
    assert (
        collect_sorted_tuples(reputation_df.select("site", "domain", "suffix"))
        == expected
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (1.0, 1.0),
        (2.0, 8.0),
        (9.0, 1.0),
        (30.0, 4.0),
        (500.0, 700.0),
        (1.0, 300.0),
    ]
    params_df = create_inline_table(spark, shape_params, "a double, b double")
    for a, b, bound in params_df.select(
        "*", beta_lower_bound(col("a"), col("b"), 0.95)
    ).collect():
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert bound == pytest.approx(
            np.quantile(samples, 0.05), abs=0.025 / (a + b) ** 0.5
        )


def test_handles_host_skew_and_empty_table(spark):
    url_expr = "concat('http://', IF(id % 3 = 0, 'hot', string(id % 50)), '.site', id % 3, '.test/') AS url"
    pages_df = spark.range(9000).selectExpr(
        "id AS page_id", url_expr, "id % 3 = 0 AS bad"
    )
    assert collect_sorted_tuples(
        classify_urls(pages_df, pages_df).groupBy("verdict").count()
    ) == [("allow", 6000), ("block", 3000)]
    assert (
        classify_urls(make_pages_df(spark, []), make_page_outcomes(spark, {})).count()
        == 0
    )
