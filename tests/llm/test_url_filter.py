import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, plan_of, collect_first_column
from weirhouse.llm.url_filter import (
    SiteRule,
    canonical_url,
    apply_url_rules,
    flag_blocklisted,
)

RULES = [
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("allow", "a.org", "/"),
    SiteRule("block", "org", "/x/"),
]


def make_urls_df(spark, urls):
    return column(spark, urls, name="url").repartition(3)


def test_equivalent_urls_share_canonical_url(spark):
    variants = [
        "http://example.org/a/b?x=1&y=2",
        "HTTPS://user@WWW.Example.ORG.:443//a/b/?y=2&utm_source=feed&x=1&#top",
    ]
    other_urls = [
        "http://example.org/A/b",
        "http://example.org:8080",
        "example.org",
        "x:///a",
        None,
    ]
    actual = make_urls_df(spark, variants + other_urls).select(
        canonical_url(F.col("url"))
    )
    expected = ["example.org/a/b?x=1&y=2"] * len(variants)
    expected += ["example.org/A/b", "example.org:8080", None, None, None]
    assert_same_rows(actual, zip(expected))


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    expected = [
        ("http://A.NET/page", "a.net", "/page", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?q=/", "a.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "http://m.example.net/en/bad#x",
            "m.example.net",
            "/en/bad",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://a.org/x/tie", "a.org", "/x/tie", "org/x/", "block"),
        ("https://www.É.com/listed/", "www.É.com", "/listed/", None, "block"),
        ("https://www.É.com/listed/", "www.É.com", "/listed/", None, "block"),
        ("a://b.com/c\n://d.net/", "b.com", "/c\n://d.net/", None, "allow"),
        (f"http://b.com/{'x' * 200_000}", "b.com", f"/{'x' * 200_000}", None, "allow"),
        ("a.net/page", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = make_urls_df(
        spark, ["http://m.example.net/en/bad", *["ftp://É.com/listed"] * 2, "", None]
    )
    pages = with_conflicting_columns(make_urls_df(spark, [row[0] for row in expected]))
    result = apply_url_rules(pages, RULES, blocklist)
    assert_no_python_udfs(result)
    assert_extra_columns_preserved(result.toArrow())
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_hash_join_removes_false_positives_and_handles_skewed_url(
    spark, at_scale, filter_bytes
):
    urls = [f"http://example.org/{i if i % 3 else 0}" for i in range(6000)]
    blocked_urls = {f"http://example.org/{i}" for i in range(0, 9000, 4)}
    pages = with_conflicting_columns(make_urls_df(spark, urls))
    flagged = flag_blocklisted(pages, make_urls_df(spark, blocked_urls), filter_bytes)
    assert collect_first_column(
        flagged.filter("listed").select("url")
    ) == collect_first_column([(url,) for url in urls if url in blocked_urls])
    assert flagged.count() == len(
        urls
    ) and "ShuffledHashJoin [canonical_url" in plan_of(flagged)


def test_handles_empty_inputs(spark):
    empty_df = make_urls_df(spark, [])
    single_url_df = make_urls_df(spark, ["http://a.net/"])
    assert apply_url_rules(empty_df, RULES, single_url_df).count() == 0
    assert collect_first_column(
        apply_url_rules(single_url_df, [], empty_df).select("verdict")
    ) == ["allow"]
