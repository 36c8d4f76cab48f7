"""URL allow and block rules, extended to aliases found through redirects and canonical links.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import settle, with_lookup
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup
from starmart.operators.rows import block_filter_pushdown

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also matches comments and scripts, so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"
# A percent sign that does not encode an unreserved character (a letter, a digit or one of `-._~`).
_REQUIRED_ESCAPE_PATTERN = r"(?i)%(?!2[DE]|3\d|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add each page's `host`, `path`, matching `rule`, `verdict` and `blocked_alias`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains by path prefix. The longest
    match wins, and ties go to an allow rule. `links` has `source` and `target` URLs, from `build_alias_links` or a
    crawler's redirect log. Linked URLs are aliases, transitively and in either direction, as are URLs that differ
    only in scheme, fragment or the case of the host.

    A page's own rule always takes precedence, so an explicit allow overrides a blocked alias. A page with no matching
    rule is blocked if a rule blocks any of its aliases, crawled or not; `blocked_alias` is the first of those in sort
    order. Otherwise `default` applies.

    A URL that is null or has no `://` has an empty host and path, and no aliases. Duplicate rows get the same
    result. Rules and links with nulls are ignored. URLs may have any length, and any input may be empty.
    Existing columns with the same names as the added ones are overwritten.
    """
    edges = links.select(
        _extract_address(F.col("source")).alias("one"),
        _extract_address(F.col("target")).alias("other"),
    ).dropna()
    components = connected_components(
        edges.selectExpr("least(one, other) AS low", "greatest(one, other) AS high")
    )
    aliases = components.union(components.select("root", "root").distinct()).toDF(
        "address", "root"
    )

    url = F.col(url_col)
    addresses = (
        pages.select(_extract_address(url).alias("address"))
        .union(aliases.select("address"))
        .dropna()
        .distinct()
    )
    rule_matches = settle(_match_most_specific_rules(addresses, rules), "rules")
    blocked_aliases = aliases.join(
        rule_matches.filter(F.col("verdict") == BLOCK), "address"
    )
    blocked_components = blocked_aliases.groupBy("root").agg(
        F.min("address").alias("cause")
    )
    decisions = rule_matches.join(
        lookup(aliases, blocked_components, "root").drop("root"), "address", "full"
    )

    def build_result(match: Column) -> Column:
        blocked_alias = F.when(
            match["rule"].isNull(), F.substr(match["cause"], F.lit(len("://") + 1))
        )
        return F.struct(
            _extract_host(url).alias("host"),
            _extract_url_part(url, 2).alias("path"),
            match["rule"].alias("rule"),
            F.coalesce(
                match["verdict"],
                F.when(blocked_alias.isNotNull(), BLOCK),
                F.lit(default),
            ).alias("verdict"),
            blocked_alias.alias("blocked_alias"),
        )

    return with_lookup(
        pages, {"address": _extract_address(url)}, decisions, build_result
    )


def build_alias_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Union the links from `extract_page_links` with `infer_redirects` of the page URLs and those links' targets."""
    page_links = settle(extract_page_links(pages, url_col, html_col), "declared")
    urls = page_links.select("target").union(pages.select(url_col))
    return page_links.union(settle(infer_redirects(urls, "target"), "implied"))


def infer_redirects(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Link each URL (`source`) to its normalized form (`target`), so that URL variants cannot bypass a block.

    Normalization removes user info, default ports, a trailing dot in the host, unnecessary percent-encoding, dot
    segments and tracking parameters, and turns an empty path into `/`. URLs that are already normalized, null or
    missing `://` produce no link.
    """
    source = F.col("source")
    origin = F.concat(
        _ascii_lower(F.substring_index(source, "://", 1)),
        F.lit("://"),
        _normalize_host(source),
    )
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    escaped = F.regexp_replace(
        F.regexp_replace(_extract_url_part(source, 2), _REQUIRED_ESCAPE_PATTERN, "%25"),
        r"\+",
        "%2B",
    )
    path = F.coalesce(F.nullif(F.url_decode(escaped), F.lit("")), F.lit("/"))
    query_params = F.filter(
        F.split(F.substr(_extract_url_part(source, 3), F.lit(2)), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(F.array_join(query_params, "&"), "(?s)^(?=.)", "?")
    sources = urls.select(url_col).toDF("source").filter(source.contains("://"))
    normalized = block_filter_pushdown(
        sources.withColumn("target", F.concat(origin, path, query)), "target"
    )
    normalized = normalized.withColumn("target", _remove_dot_segments(F.col("target")))
    return normalized.filter(
        F.substring_index(source, "#", 1) != F.col("target")
    ).select("source", "target")


def extract_page_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the `source` and `target` of each canonical link and meta refresh anywhere in the pages' HTML.

    Relative targets are resolved against the page's URL. Null HTML and empty targets produce no link.
    """
    tags = pages.select(
        url_col, F.explode(F.regexp_extract_all(html_col, F.lit(_HTML_TAG_PATTERN), 1))
    ).toDF("source", "tag")
    tag = F.col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    target = F.when(is_canonical, _extract_attribute(tag, "href"))
    target = target.otherwise(
        F.regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1)
    )
    raw_links = (
        tags.filter(is_canonical | is_refresh)
        .select("source", F.trim(target).alias("target"))
        .filter("target != ''")
    )
    unescaped = raw_links.withColumn("target", F.regexp_replace("target", "&amp;", "&"))
    resolved = unescaped.withColumn(
        "target", _resolve_url(F.col("source"), F.col("target"))
    )
    return resolved.withColumn("target", _remove_dot_segments(F.col("target")))


def _match_most_specific_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each `address` that matches a rule, with the most specific `rule` and its `verdict`.

    Addresses are joined on each host suffix, and then only on the path prefix lengths that have a rule for that
    suffix. This avoids a cross product for hosts with many rules and many pages.
    """
    rules = (
        rules.select(_ascii_lower(F.col("host")), "path", "verdict")
        .toDF("suffix", "prefix", "verdict")
        .dropna()
    )
    max_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    address = F.col("address")
    parsed = addresses.select(
        address,
        _extract_host(address).alias("host"),
        _extract_url_part(address, 2).alias("path"),
    )
    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )
    prefix_lengths = rules.select(
        "suffix", F.length("prefix").alias("length")
    ).distinct()
    candidates = lookup(
        parsed.withColumn("suffix", F.explode(suffixes)), prefix_lengths, "suffix"
    )
    matches = lookup(
        candidates.withColumn("prefix", F.left("path", "length")),
        rules,
        ["suffix", "prefix"],
    )
    rank_sql = f"struct(length(suffix || prefix), verdict = '{ALLOW}', suffix || prefix AS rule, verdict)"
    return (
        matches.groupBy("address")
        .agg(F.expr(f"max({rank_sql}) AS best"))
        .select("address", "best.rule", "best.verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _normalize_host(url: Column) -> Column:
    return F.regexp_replace(
        F.substring_index(_extract_host(url), "@", -1), r"\.(?=(:\d+)?$)", ""
    )


def _extract_address(url: Column) -> Column:
    """Return a URL's join key: everything from `://` up to the fragment, or null if there is no `://`."""
    return F.when(
        url.contains("://"),
        F.concat(
            F.lit("://"),
            _extract_host(url),
            _extract_url_part(url, 2),
            _extract_url_part(url, 3),
        ),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return F.regexp_replace(value, """^["']""", "")


def _resolve_url(base: Column, target: Column) -> Column:
    def prepend_base(pattern: str, separator: str = "") -> Column:
        return F.concat(
            F.regexp_extract(base, f"(?s)^{pattern}", 0), F.lit(separator), target
        )

    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), prepend_base(".*?:(?=//)"))
        .when(target.startswith("/"), prepend_base(".*?://[^/?#]*"))
        .when(target.startswith("?"), prepend_base("[^?#]*"))
        .when(target.startswith("#"), prepend_base("[^#]*"))
        .otherwise(prepend_base(".*?://[^/?#]*+([^?#]*(?=/))?", "/"))
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, rest = (
        F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit(2)), "/"
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    return F.when(
        path.contains("/."),
        F.concat(origin, F.aggregate(segments, F.lit(""), apply_segment), rest),
    ).otherwise(url)
