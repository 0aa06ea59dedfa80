"""Allow or block pages by URL, using a small set of site rules and a blocklist of any size.

Rules are evaluated as column expressions. The blocklist is a table of individual URLs. A blocked
Bloom filter of their canonical forms rules out most pages without a shuffle. Only possible matches
are shuffled to an exact hash join, which eliminates false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from weirhouse.llm.corpus import text_or_empty
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import materialize

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"^(?:utm_[a-z]+|fbclid|gclid|msclkid)="


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, under the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first :// up to /, ? or #, lowercasing A to Z; empty if absent."""
    host = F.regexp_extract(url, URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ? or #."""
    return F.regexp_extract(url, URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, www, default port, fragment, tracking parameters, and duplicate or
    trailing slashes. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules win ties."""
    best_match = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule)):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_fields = F.lit(rule.host + rule.path).alias("name"), F.lit(
            rule.verdict
        ).alias("verdict")
        rule_matches = host_matches & F.col("path").startswith(rule.path)
        best_match = F.when(rule_matches, F.struct(*rule_fields)).otherwise(best_match)
    return best_match


def flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Add each page's `canonical_url`, and whether it is `listed` in the blocklist's `url` column.

    A smaller Bloom filter sends more pages to the join, but never changes the result.
    """
    canonical = canonical_url(F.col("url"))
    blocked_urls = materialize(
        blocklist.select(canonical.alias("canonical_url")).dropna().distinct()
    )
    pages = pages.drop("listed").withColumn("canonical_url", canonical)
    unmatched, candidates = BloomFilter(blocked_urls, max_filter_bytes).screen(
        pages, "canonical_url"
    )
    blocked_urls = blocked_urls.withColumn("listed", F.lit(True))
    joined = lookup_join(
        candidates, blocked_urls, "canonical_url", strategy="shuffle_hash"
    )
    joined = joined.withColumn("listed", F.col("listed").isNotNull())
    return unmatched.withColumn("listed", F.lit(False)).unionByName(joined)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[SiteRule],
    blocklist: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` and `verdict` to `flag_blocklisted` output.

    The longest matching rule takes precedence. If none matches, `rule` is null and the page is
    blocked if it is blocklisted. A null URL, or one without ://, has an empty host and path and is
    allowed. Rows are evaluated independently; nulls and duplicates in the blocklist have no effect.
    """
    url = text_or_empty("url")
    flagged = flag_blocklisted(pages, blocklist, max_filter_bytes)
    parsed = flagged.withColumns({"host": url_host(url), "path": url_path(url)})
    rule = _longest_matching_rule(rules)
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    verdict = F.coalesce(rule["verdict"], blocklist_verdict)
    return parsed.withColumns({"rule": rule["name"], "verdict": verdict})
