"""Tests for URL filter rules, aliases and link resolution. All URLs are synthetic."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import functions as F

from tests.llm.texts import sorted_rows, with_conflicting_columns
from tillflow.llm.queries import URL_RULES, url_verdicts
from tillflow.llm.urls import filter_urls, resolve_url, create_rules_df


def run_url_filter(spark, pages, rules=URL_RULES, redirects=None):
    redirects = redirects and spark.createDataFrame(
        redirects, "url string, target string"
    )
    return filter_urls(
        spark.createDataFrame(pages, "url string, html string"),
        create_rules_df(spark, rules),
        redirects,
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.com/en/1?x=/fr/#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/\n://other/", "net", "/es/\n://other/", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        (
            f"http://{'a.' * 50_000}net/fr/",
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(spark, [(url, None) for url, *_ in expected])
    assert sorted_rows(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == sorted_rows(expected)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = {
        "http://a.org/1": (
            '<LINK href="//mirror.net/es/x#top" rel=canonical>',
            "block",
        ),
        "https://a.org/dir/2": (
            "<meta http-equiv='Refresh' content='0; URL=../1'>",
            "block",
        ),
        "http://shop.com/3": (
            '<link rel="canonical" href="http://a.org/dir/2">',
            "allow",
        ),
        "http://hop.org/0": ("", "block"),
        "http://b.org/4": (
            '<!-- <link rel="canonical" href="http://a.org/1"> -->',
            "allow",
        ),
        "http://b.org/5": (
            '<link rel="stylesheet" href="http://a.org/1"> canonical',
            "allow",
        ),
        "http://b.org/6": ('<link rel="canonical" href="/4">', "allow"),
        None: ('<link rel="canonical" href="http://a.org/1">', "allow"),
    }
    redirect_chain = [(f"http://hop.org/{hop}", str(hop + 1)) for hop in range(20)]
    redirects = [
        *redirect_chain,
        ("http://hop.org/20", "http://shop.com/3"),
        ("http://hop.org/9", "/2"),
        ("http://b.org/4", None),
    ]
    result_df = run_url_filter(
        spark, [(url, html) for url, (html, _) in pages.items()], redirects=redirects
    )
    assert sorted_rows(
        result_df.select("url", "verdict", "blocked_alias")
    ) == sorted_rows(
        (url, verdict, "mirror.net/es/x" if verdict == "block" else None)
        for url, (_, verdict) in pages.items()
    )


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("block", "a.org", "/"),
        ("allow", "A.org", "/"),
        ("block", None, "/x"),
        (None, "a.org", "/x"),
        ("block", "org", None),
    ]
    assert (
        run_url_filter(spark, [("http://a.org/x", None)], rules).first().verdict
        == "allow"
    )
    assert (
        run_url_filter(spark, [("http://a.org/x", None)], []).first().verdict == "allow"
    )


def test_resolve_url_matches_urljoin(spark):
    targets = [
        "g",
        "./g/",
        "/g?y",
        "//h/g",
        "?y",
        "#s",
        ".",
        "..",
        "../../../g",
        "a/../b",
        "ftp://h/x",
    ]
    pairs = [
        (base, target)
        for base in ("http://a/b/c/d?q", "http://a")
        for target in targets
    ]
    links_df = spark.createDataFrame(pairs, "base string, target string")
    assert [
        row[0]
        for row in links_df.select(
            resolve_url(F.col("base"), F.col("target"))
        ).collect()
    ] == [urljoin(*pair) for pair in pairs]


def test_handles_empty_input_and_conflicting_column_names(spark):
    assert run_url_filter(spark, []).count() == 0
    pages_df = with_conflicting_columns(
        spark.createDataFrame([("http://a.net/es/",)], "url string"),
        ["address", "verdict", "host", "target", "a.b"],
    )
    row = filter_urls(pages_df, create_rules_df(spark, URL_RULES)).first()
    assert (row.address, row.target, row.host, row.verdict) == (
        "address",
        "target",
        "a.net",
        "block",
    )


def test_url_verdicts_query_classifies_every_page(spark, small):
    rows = url_verdicts(spark, small).collect()
    assert len(rows) == spark.read.parquet(f"{small}/pages.parquet").count()
    for row in rows:
        matching_rules = [
            (h + p, v)
            for v, h, p in URL_RULES
            if f".{row.host}".endswith(f".{h}") and row.path.startswith(p)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )


def test_longest_match_on_skewed_host_with_thousands_of_rules(spark):
    pages_df = spark.range(30_000).selectExpr(
        "id", "concat('http://blogs.example.com/u', id, '/post') AS url"
    )
    user_rules_df = spark.range(0, 30_000, 3).selectExpr(
        "'block'", "'blogs.example.com'", "concat('/u', id, '/')"
    )
    rules_df = create_rules_df(spark, [("allow", "blogs.example.com", "/u")]).union(
        user_rules_df
    )
    expected_rule_sql = (
        "concat('blogs.example.com/u', IF(id % 3 = 0, concat(id, '/'), ''))"
    )
    correct_df = filter_urls(pages_df, rules_df).filter(
        f"rule = {expected_rule_sql} AND verdict = IF(id % 3 = 0, 'block', 'allow')"
    )
    assert correct_df.count() == 30_000
