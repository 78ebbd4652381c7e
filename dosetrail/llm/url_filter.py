"""URL filtering by explicit rules and empirical-Bayes host reputation, using only DataFrame operations.

A host's bad-page rate has a beta prior centred on the rate of the other hosts in its registered domain. That rate is
in turn shrunk towards the other domains under the same suffix, and theirs towards the global rate. The strength of
each prior is estimated from the variance between sibling groups. A host is blocked only if its posterior lower bound
is too high, so one bad page is not enough to block a host, while a new host inherits the reputation of a bad domain.
"""

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from dosetrail.llm.frames import temp_column_name
from dosetrail.llm.skew import find_hot_keys, salted_join, with_group_aggregates
from dosetrail.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Common second-level labels under country-code TLDs, as in co.uk or com.au.
COUNTRY_SECOND_LEVELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

# Lower and upper bounds on prior strength, as a pseudo-count of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_share``, ``bad_share_bound`` and ``verdict`` to rows with a ``url``.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a page is blocked when its
    host's lower bound exceeds ``max_bad_share``. Null and malformed URLs map to the empty host. All rows are preserved,
    including duplicates, and empty input gives empty output. Existing columns with these names are overwritten.
    See ``compute_host_reputation`` for details.
    """
    url, join_key = col("url"), temp_column_name()
    reputation = compute_host_reputation(pages, outcomes, confidence, suffixes)
    scores = reputation.select(
        col("site").alias(join_key), "bad_share", "bad_share_bound"
    )
    keyed = pages.drop("bad_share", "bad_share_bound").withColumn(
        join_key, _extract_site(url)
    )
    salt_hash = xxhash64(
        *(name for name in ("url", "page_id") if name in pages.columns)
    )
    scored = salted_join(
        keyed, scores, [join_key], find_hot_keys(keyed, join_key), salt_hash
    ).drop(join_key)

    rule = _match_longest_rule(rules, col("host"), col("path"))
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    parsed = scored.withColumns({"host": extract_host(url), "path": extract_path(url)})
    return parsed.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Compute the posterior ``bad_share`` and its lower bound at ``confidence`` for every ``site`` in either input.

    ``outcomes`` has a ``url`` and a boolean ``bad``. Each row with a non-null ``bad`` is one observation. With no
    observations, every ``bad_share`` is 0.5 and no bound exceeds it. ``suffixes`` lists additional two-label public
    suffixes, such as hosting services.
    """
    url = col("url")
    observations = outcomes.select(
        _extract_site(url).alias("site"), col("bad").cast("boolean")
    )
    observations = observations.unionByName(
        pages.select(_extract_site(url).alias("site")), allowMissingColumns=True
    )
    sites = observations.groupBy("site").agg(
        count("bad").alias("site_pages"), count_if("bad").alias("site_bad")
    )
    sites = materialize(
        sites.withColumns(_extract_domain_levels(col("site"), suffixes))
    )
    num_labelled, num_bad = sites.agg(F.sum("site_pages"), F.sum("site_bad")).first()
    for level in ("domain", "suffix"):
        totals = {
            f"{level}_pages": F.sum("site_pages"),
            f"{level}_bad": F.sum("site_bad"),
        }
        sites = materialize(with_group_aggregates(sites, level, **totals))

    # Exclude the child group's pages at each level to avoid double-counting a page for its own host.
    bad_share = lit(((num_bad or 0) + 0.5) / ((num_labelled or 0) + 1))
    for level, child in (("suffix", "domain"), ("domain", "site"), ("site", None)):
        strength = _estimate_prior_strength(sites, level, bad_share)
        weight = (
            strength + col(f"{level}_pages") - (col(f"{child}_pages") if child else 0)
        )
        bad_share = (
            strength * bad_share
            + col(f"{level}_bad")
            - (col(f"{child}_bad") if child else 0)
        ) / weight
    posterior = sites.select(
        "site", "domain", "suffix", weight.alias("weight"), bad_share.alias("bad_share")
    )
    lower_bound = beta_lower_bound(
        expr("weight * bad_share"), expr("weight * (1 - bad_share)"), confidence
    )
    return posterior.withColumn("bad_share_bound", lower_bound)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Estimate the ``1 - confidence`` quantile of a beta distribution using Paulson's cube-root approximation.

    The error is about 0.01 for the uniform distribution and shrinks with more data. Parameters are floored at 0.5.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha = greatest(alpha, lit(0.5))
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    sqrt_term = sqrt(
        greatest((1 - a) ** 2 * b + (1 - b) ** 2 * a - z * z * a * b, lit(0.0))
    )
    root = greatest((1 - a) ** 2 - z * z * a, lit(0.0)) / (
        (1 - a) * (1 - b) + z * sqrt_term
    )
    return 1 - beta / (beta + alpha * root**3)


def _estimate_prior_strength(sites: DataFrame, level: str, prior_mean: Column) -> float:
    """Estimate a level's beta-binomial concentration from its groups' overdispersion, by the method of moments."""
    num_pages = col(f"{level}_pages")
    num_bad = col(f"{level}_bad")
    groups = (
        sites.filter(num_pages > 1)
        .select(level, num_pages, num_bad, prior_mean.alias("prior"))
        .distinct()
    )
    variance = expr("prior * (1 - prior)")
    excess_variance = F.sum(
        (num_bad - num_pages * col("prior")) ** 2 / num_pages - variance
    )
    correlation = (
        groups.agg(
            try_divide(excess_variance, F.sum((num_pages - 1) * variance))
        ).first()[0]
        or 0.0
    )
    return max(1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR)


def _extract_site(url: Column) -> Column:
    """Extract the host without user info, port or trailing dot, so that these variants share one reputation."""
    return regexp_replace(
        substring_index(extract_host(url), "@", -1), r"\.?(:[0-9]*)?\z", ""
    )


def _extract_domain_levels(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract a site's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    tld, last_two, last_three = (
        substring_index(site, ".", -num_labels) for num_labels in (1, 2, 3)
    )
    is_ip_address = site.rlike(r"\A([0-9.]+|\[.*\])\z")
    has_two_label_suffix = last_two.rlike(
        rf"\A({'|'.join(COUNTRY_SECOND_LEVELS)})\.[a-z]{{2}}\z"
    ) | last_two.isin(list(suffixes))
    return {
        "domain": when(is_ip_address, site)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
        "suffix": when(is_ip_address, "")
        .when(has_two_label_suffix, last_two)
        .otherwise(tld),
    }


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {rule.verdict!r}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule
