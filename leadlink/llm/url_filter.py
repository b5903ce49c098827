"""URL allow/block rules whose verdicts propagate to every alias of a page. Uses only DataFrame operations.

Two URLs are aliases if they normalize to the same address, or if redirects or canonical links
connect them, in either direction and over any number of hops.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions.columns import let
from leadlink.llm.components import connected_components
from leadlink.operators.skew import broadcast_join_if_small, lookup
from leadlink.session import materialize, materialize_with_metrics

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"^(utm_\w+|gclid|fbclid)(=|$)"
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link\s(?=[^<>]*?(?<![\w-])rel\s*=\s*["']?canonical\b)[^<>]*?(?<![\w-])href"""
_REFRESH_TAG = (
    r"""(?i)<meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url"""
)
_ATTRIBUTE_VALUE = r"""\s*=\s*["']?\s*([^"'\s<>]+)"""


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``reason`` and ``alias_group`` for each page.

    ``pages`` has ``page_id``, ``url`` and ``html``, whose canonical links and meta refresh tags are
    followed. ``redirects`` optionally gives the ``url`` and ``location`` of HTTP redirects. ``rules`` has
    ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. In order of precedence, the verdict comes from:

    1. the longest rule that matches the page itself, allow on a tie (reason ``rule``);
    2. an alias that a rule allows, then one that a rule blocks, crawled or not (reason ``alias``);
    3. the default, allow (reason ``default``).

    A URL that is null or lacks ``://`` has an empty host and path, and no rule or alias. Null or
    empty HTML has no links, and long HTML is not truncated. A rule with a null path matches all paths;
    rules without a host or a known verdict are ignored. Duplicate pages each get an output row, other
    columns are ignored, and any input may be empty.
    """
    parsed_pages = materialize(
        pages.select(
            "page_id", "url", _extract_alias_targets(F.col("html")).alias("targets")
        ),
        "pages",
    )
    links = parsed_pages.select("url", F.explode("targets").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))
    url = F.col("url")
    links = materialize(
        links.select("url", resolve_url(url, F.col("location")).alias("target")),
        "links",
    )
    components = connected_components(
        links.select(normalize_url(url), normalize_url(F.col("target")))
    )

    urls = (
        parsed_pages.select("url")
        .union(links.select(F.explode(F.array("url", "target"))))
        .distinct()
    )
    urls = urls.select(
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalize_url(url).alias("node"),
    )
    urls = lookup(urls.filter("host != ''"), components, ["node"])
    urls = materialize(
        urls.select(
            "url", "host", "path", F.coalesce("component", "node").alias("alias_group")
        ),
        "urls",
    )
    rule_matches = materialize(_match_longest_rules(urls, rules), "ruled")
    # "allow" sorts before "block", so it takes precedence within an alias group.
    group_verdicts = rule_matches.groupBy("alias_group").agg(
        F.min("verdict").alias("inherited")
    )

    url_verdicts = lookup(urls, group_verdicts, ["alias_group"]).join(
        rule_matches.drop("alias_group"), "url", "left"
    )
    reason = (
        F.when(F.isnotnull("verdict"), "rule")
        .when(F.isnotnull("inherited"), "alias")
        .otherwise("default")
    )
    return lookup(parsed_pages, url_verdicts, ["url"]).select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"),
        reason.alias("reason"),
        "alias_group",
    )


def extract_host(url: Column) -> Column:
    """Return the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return _ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    return _part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment. Null without a host."""
    host = F.regexp_replace(extract_host(url), r"^www\.|:(80|443)\z", "")
    query_params = F.filter(
        F.split(_part(url, 3), "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER)
    )
    host_and_path = F.concat(host, F.regexp_replace(extract_path(url), r"/\z", ""))
    return F.when(
        _part(url, 1) != "",
        F.concat_ws(
            "?", host_and_path, F.nullif(F.array_join(query_params, "&"), F.lit(""))
        ),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""

    def prepend_base(prefix_pattern: str) -> Column:
        return F.concat(F.regexp_extract(base, prefix_pattern, 0), link)

    base_dir = F.regexp_extract(base, r"^.*?://[^/?#]*(?:[^?#]*(?=/))?", 0)
    absolute_url = (
        F.when(link.rlike(r"^[A-Za-z][\w+.-]*:"), link)
        .when(link.startswith("//"), prepend_base(r"^.*?:"))
        .when(link.startswith("/"), prepend_base(r"^.*?://[^/?#]*"))
        .when(link.startswith("?"), prepend_base(r"^[^?#]*"))
        .when(link.rlike(r"^(#|\z)"), prepend_base(r"^[^#]*"))
        .otherwise(F.concat(base_dir, F.lit("/"), link))
    )
    return let(absolute_url, _remove_dot_segments)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent_path = F.regexp_replace(path, r"(?<=/)[^/]*/\z", "")
        child_path = F.concat(path, segment)
        return (
            F.when(segment.isin("..", "../"), parent_path)
            .when(segment.isin(".", "./"), path)
            .otherwise(child_path)
        )

    path = F.aggregate(
        F.regexp_extract_all(extract_path(url), F.lit("[^/]*/|[^/]+"), 0),
        F.lit(""),
        apply_segment,
    )
    return F.concat(
        F.regexp_extract(url, r"^.*?://[^/?#]*", 0),
        path,
        F.regexp_extract(url, r"[?#].*", 0),
    )


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_alias_targets(html: Column) -> Column:
    """Return the targets of the first canonical link and first meta refresh tag, ignoring comments and scripts."""

    def extract_targets(markup: Column) -> Column:
        links = (
            F.regexp_extract(markup, tag + _ATTRIBUTE_VALUE, 1)
            for tag in (_CANONICAL_TAG, _REFRESH_TAG)
        )
        return F.array_remove(
            F.array(*(F.replace(link, F.lit("&amp;"), F.lit("&")) for link in links)),
            "",
        )

    return let(
        F.regexp_replace(F.coalesce(html, F.lit("")), _COMMENT_OR_SCRIPT, ""),
        extract_targets,
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's longest matching rule by an equi-join on host suffixes, up to the most labels in any rule's host."""
    rules = rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    ).select(
        _ascii_lower(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    rules, max_labels = materialize_with_metrics(
        rules, "rules", F.max(F.size(F.split("suffix", r"\.")))
    )
    suffixes = F.expr(
        f"transform(sequence(1, {max_labels or 1}), n -> substring_index(host, '.', -n))"
    )
    rule = F.concat("suffix", "prefix")
    return (
        broadcast_join_if_small(
            urls.withColumn("suffix", F.explode(F.array_distinct(suffixes))),
            rules,
            ["suffix"],
            "inner",
        )
        .filter(F.startswith("path", "prefix"))
        .groupBy("url", "alias_group")
        .agg(
            F.min(F.struct(-F.length(rule), "verdict", rule.alias("rule"))).alias(
                "best"
            )
        )
        .select("url", "alias_group", "best.rule", "best.verdict")
    )
