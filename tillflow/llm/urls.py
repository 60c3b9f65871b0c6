"""Alias-aware URL filtering, using only built-in Spark functions.

A blocked page is often reachable through other URLs that redirect to it or declare it as their canonical URL. These
links group addresses into connected components. Blocking any address in a component, crawled or not, also blocks every
address in it that matches no rule. An explicit allow is never overridden by an alias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import left_join_results
from tillflow.operators.combine import union_all
from tillflow.operators.components import connected_components
from tillflow.operators.lookup import lookup_join
from tillflow.session import materialize, configure_session

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,\s]url\s*=\s*["']?([^"'\s<>]+)"""


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply allow/block rules to each page's ``url``, adding its ``host``, ``path``, matching ``rule``, ``verdict`` and
    ``blocked_alias``, the address it inherits a block from when no rule matches.

    ``rules`` has a ``verdict``, a ``host`` (which also matches subdomains) and a ``path`` prefix. The longest match
    wins and ties go to allow; rules containing a null are ignored. Aliases come from canonical links and meta refresh
    tags in the optional ``html`` column, and from ``redirects`` (``url``, ``target``). Addresses exclude the scheme
    and fragment. A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    """
    configure_session(pages.sparkSession)
    sources = [
        extract_page_links(
            pages if "html" in pages.columns else pages.withColumn("html", F.lit(""))
        ),
        redirects,
    ]
    links = union_all(
        source.select("url", "target") for source in sources if source is not None
    )
    resolved_links = links.select(
        "url",
        F.explode(F.array(resolve_url(F.col("url"), F.col("target")))).alias("target"),
    )
    edges = materialize(
        resolved_links.select(
            _strip_scheme("url").alias("address"),
            _strip_scheme("target").alias("other"),
        )
    )
    aliases = materialize(
        connected_components(edges.dropna(), "address", "other").toDF(
            "address", "component"
        )
    )

    addresses = pages.select(_strip_scheme("url").alias("address")).unionByName(
        aliases.select("address")
    )
    rule_matches = materialize(
        _match_most_specific_rules(addresses.dropna().distinct(), rules)
    )
    blocked = aliases.join(rule_matches.filter(F.col("verdict") == BLOCK), "address")
    blocked = blocked.groupBy("component").agg(F.min("address").alias("blocked_alias"))
    inherited_blocks = lookup_join(aliases, blocked, ["component"], "inner").join(
        rule_matches, "address", "left_anti"
    )
    verdicts = rule_matches.unionByName(
        inherited_blocks.drop("component").withColumn("verdict", F.lit(BLOCK)), True
    )

    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return left_join_results(
        parsed_pages, verdicts, {"address": _strip_scheme("url")}
    ).fillna({"verdict": ALLOW})


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return a ``url``, ``target`` row for each canonical link and meta refresh tag outside comments and scripts."""
    candidates = pages.filter(F.col("html").rlike("(?i)canonical|refresh"))
    candidates = candidates.select(
        "url", F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, " ").alias("html")
    )
    targets = F.concat(
        *[
            F.regexp_extract_all("html", F.lit(pattern))
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        ]
    )
    links = candidates.select("url", F.explode(targets).alias("target"))
    return links.withColumn("target", F.replace("target", F.lit("&amp;"), F.lit("&")))


def url_host(url: Column | str) -> Column:
    """Extract the host: the text from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column | str) -> Column:
    return _extract_url_part(url, 2)


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` to an absolute URL, or null if there is none (e.g. a ``mailto:`` link)."""
    base_path, target_path = url_path(base), F.regexp_extract(target, "^[^?#]*", 0)
    merged_path = (
        F.when(target_path == "", base_path)
        .when(target.startswith("/"), target_path)
        .otherwise(
            F.concat(
                F.regexp_replace(base_path, r"/[^/]*+\z", ""), F.lit("/"), target_path
            )
        )
    )
    inherited_query = F.when(
        target.rlike(r"^(?:#|\z)"), _extract_url_part(base, 3)
    ).otherwise("")
    query_and_fragment = F.concat(
        inherited_query, F.regexp_replace(target, "^[^?#]*", "")
    )
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(
            base.contains("://") & ~target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"),
            F.concat(
                F.lit("http://"),
                url_host(base),
                _remove_dot_segments(merged_path),
                query_and_fragment,
            ),
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        appended = F.when(segment == ".", acc).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )
        return F.when(
            segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", "")
        ).otherwise(appended)

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/([^/]*)")
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _strip_scheme(url: Column | str) -> Column:
    """Return the URL's host, path and query, or null if it lacks ``://``."""
    return F.when(
        F.contains(url, F.lit("://")),
        F.concat(url_host(url), url_path(url), _extract_url_part(url, 3)),
    )


def _match_most_specific_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the most specific ``rule`` and its ``verdict`` for each ``address`` that matches a rule.

    Each address is exploded into its domain suffixes, skipping those with more labels than any rule. Its path is
    truncated to each prefix length used by that domain's rules, so the equi-join produces only matching rules, no
    matter how many rules share the host.
    """
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).groupBy(
        F.translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("domain"),
        F.col("path").alias("start"),
    )
    rules = materialize(rules.agg(F.min("verdict").alias("verdict")))
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    max_labels = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    url = F.concat(F.lit("://"), "address")
    url_parts = addresses.select(
        "address", url_host(url).alias("host"), url_path(url).alias("path")
    )
    depths = url_parts.withColumn(
        "depth",
        F.explode(
            F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels)))
        ),
    )
    domains = depths.selectExpr(
        "address", "path", "substring_index(host, '.', -depth) AS domain"
    )
    path_prefixes = lookup_join(
        domains, prefix_lengths, ["domain"], "inner"
    ).selectExpr(
        "address",
        "domain",
        "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))) AS start",
    )
    return (
        path_prefixes.join(rules, ["domain", "start"])
        .selectExpr("address", "domain || start AS rule", "verdict")
        .groupBy("address")
        .agg(F.min(F.struct(-F.length("rule"), "verdict", "rule")).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _count_host_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1
