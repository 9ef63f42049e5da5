"""All URLs and the credentials in them are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from meterbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    with_possible_hits,
)
from tests.support import assert_rows, make_df, get_query_plan

CANONICAL_URLS = {
    "HTTPS://user:pw@WWW.Example.ORG.:443/a/b#top": "example.org/a/b",
    " example.org/a//./c/../b/\n": "example.org/a/b",
    "//example.org/../../a": "example.org/a",
    "http://example.org": "example.org",
    "http://example.org:8080/A": "example.org:8080/A",
    "http://example.org?b=2&utm_source=x&a=1&&gclid": "example.org?a=1&b=2",
    "http://example.org/%7eme/%2f%41%/%2E%2e/x%zz%c3?q=%61": "example.org/~me/x%zz%C3?q=a",
    "example.org/go?to=http://other.example/a@b": "example.org/go?to=http://other.example/a@b",
    "": "",
    None: "",
}


def make_urls(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_canonicalizes_url_variants(spark):
    assert_rows(
        make_urls(spark, CANONICAL_URLS).select("url", canonical_url(F.col("url"))),
        CANONICAL_URLS.items(),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(40_000).selectExpr(
        "id < 4000 AS listed", "concat('example.org/', id) AS canonical"
    )
    num_blocks = 4000 * 16 // 512
    probed_df = with_possible_hits(
        urls_df, build_bloom_filter(urls_df.where("listed"), num_blocks), num_blocks
    )
    hit_counts = dict(
        probed_df.where("possible_hit").groupBy("listed").count().collect()
    )
    assert hit_counts[True] == 4000 and 0 < hit_counts[False] < 0.003 * 36_000


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_false_positives_never_block_a_page(spark, max_filter_bytes):
    pages_df = spark.range(3000).selectExpr(
        "id", "concat('https://www.example.net/', id, '#x') AS url"
    )
    blocklist_df = spark.range(0, 3000, 3).selectExpr(
        "concat('http://EXAMPLE.net/', id, '/') AS url"
    )
    classified_df = classify_urls(
        pages_df, blocklist_df.union(blocklist_df), max_filter_bytes=max_filter_bytes
    )
    assert_rows(
        classified_df.select("id", "verdict"),
        [(i, ALLOW if i % 3 else BLOCK) for i in range(3000)],
    )
    assert "Python" not in get_query_plan(classified_df)


def test_longest_matching_rule_takes_precedence_and_overrides_blocklist(spark):
    rules = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/es/")]
    rules += [UrlRule(ALLOW, "a.net"), UrlRule(BLOCK, "net", "/x")]
    long_path = "/" + "p/" * 3000
    expected = [
        (
            "http://M.Example.org/es/1?x#y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
            False,
        ),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", ALLOW, True),
        ("http://example.org?/es/", "example.org", "", None, ALLOW, False),
        ("http://a.net/x", "a.net", "/x", "net/x", BLOCK, False),
        ("http://É.com/Bad", "É.com", "/Bad", None, BLOCK, True),
        ("http://É.com/Bad", "É.com", "/Bad", None, BLOCK, True),
        (f"x://h{long_path}", "h", long_path, None, ALLOW, False),
        ("example.org/es/", "", "", None, ALLOW, False),
        ("", "", "", None, ALLOW, False),
        (None, "", "", None, ALLOW, False),
    ]
    pages_df = make_urls(spark, [row[0] for row in expected]).withColumns(
        {"canonical": F.lit(1), "verdict": F.lit(1)}
    )
    classified_df = classify_urls(
        pages_df,
        make_urls(spark, ["notexample.org/es/1", "é.com/Bad", "", None]),
        rules,
    )
    assert classified_df.columns == [
        "url",
        "canonical",
        "host",
        "path",
        "rule",
        "verdict",
        "listed",
    ]
    assert_rows(classified_df.drop("canonical"), expected)


def test_handles_empty_pages_or_blocklist(spark):
    single_url_df = make_urls(spark, ["http://a.example/"])
    empty_df = make_urls(spark, [])
    assert_rows(classify_urls(single_url_df, empty_df).select("verdict"), [(ALLOW,)])
    assert classify_urls(empty_df, single_url_df).count() == 0
