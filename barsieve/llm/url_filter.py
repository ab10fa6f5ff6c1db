"""URL allowlist and blocklist rules, with blocks propagated through redirects and canonical links.

URLs are aliases if they are linked by a redirect or canonical link, or normalize to the same value.
Alias groups are the connected components of those links, and a block on one member propagates to
the whole group. An explicit allow takes precedence: an allowed URL is never blocked and does not
propagate blocks, so a blocked page cannot get an allowed site's aliases blocked by linking to it.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from barsieve.llm.components import connected_components
from barsieve.llm.frames import ascii_lower, bind_once, null_to_empty, checkpoint_table
from barsieve.llm.html_tags import attributes, tokenize_html
from barsieve.runtime import materialize

RULES_SCHEMA = "verdict string, host string, path string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only to track traffic sources.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid)="
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def extract_url_host(url: str | Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: str | Column) -> Column:
    """Return the normalized URL, or null if it has no host.

    Ignores the scheme, userinfo, default port, trailing host dot, tracking parameters and fragment.
    """
    host = regexp_replace(extract_url_host(url), r"^.*@|\.?:(80|443)$|\.$", "")
    params = split(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    path = regexp_replace(extract_url_path(url), "^$", "/")
    normalized = concat_ws(
        "?", concat(lit("http://"), host, path), nullif(query, lit(""))
    )
    return when(host != "", normalized)


def extract_declared_aliases(url: str, html: str) -> list[str]:
    """Return a page's canonical link and meta refresh targets, skipping malformed URLs."""
    base_urls, targets = [], []
    for tag, is_closing, text in tokenize_html(html):
        if is_closing or tag not in ("base", "link", "meta"):
            continue
        attrs = attributes(text)
        if tag == "base" and "href" in attrs:
            base_urls.append(attrs["href"].strip())
        elif tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
            targets.append(attrs.get("href", ""))
        elif tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            refresh = _META_REFRESH_PATTERN.match(attrs.get("content", ""))
            targets.append(refresh[1] if refresh else "")
    resolved = set()
    for target in filter(None, map(str.strip, targets)):
        with suppress(ValueError):
            resolved.add(
                urljoin(urljoin(url, base_urls[0]) if base_urls else url, target)
            )
    return sorted(resolved)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by``.

    ``rules`` has `RULES_SCHEMA`. A rule matches its host and all subdomains by path prefix. The
    longest rule wins, with ties going to an allow rule and then to the longer host. A page with no
    matching rule is allowed unless an alias is blocked; ``blocked_by`` names the blocking rule.
    Alias links come from the ``html`` and from ``redirects`` (``url``, ``target``), and may pass
    through URLs that are not in ``pages``.

    A null URL, or one without ``://``, has an empty host and path, no aliases, and is allowed. Null
    HTML declares no aliases, and long HTML is not truncated. Rules with no host or an unknown
    verdict are ignored, and a null rule path matches every path. Duplicate rows and rows with a null
    ID are each classified. Other columns are ignored, and empty input produces empty output.
    """
    page_urls = pages.select(
        "page_id",
        "url",
        normalize_url("url").alias("node"),
        _build_aliases_column().alias("targets"),
    )
    page_urls = checkpoint_table(page_urls, "addresses")
    edges = page_urls.select("node", explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select(normalize_url("url"), "target"))
    edges = edges.withColumn("target", normalize_url("target")).filter("node != target")

    endpoints = edges.select(explode(array("node", "target")).alias("node"))
    nodes = endpoints.union(page_urls.select("node")).dropna().distinct()
    urls = page_urls.selectExpr(
        "page_id", "url", "node", "true AS is_page"
    ).unionByName(
        nodes.selectExpr("node AS url", "node", "false AS is_page"),
        allowMissingColumns=True,
    )
    with_rules = checkpoint_table(_match_url_rules(urls, rules), "ruled")
    blocked_nodes = _find_blocked_nodes(with_rules.filter("NOT is_page"), edges)

    with_causes = with_rules.filter("is_page").join(blocked_nodes, "node", "left")
    blocked_by = expr(
        "CASE WHEN rule IS NULL THEN cause WHEN verdict = 'block' THEN rule END"
    )
    verdict = when(blocked_by.isNull(), "allow").otherwise("block").alias("verdict")
    return with_causes.select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        verdict,
        blocked_by.alias("blocked_by"),
    )


def _build_aliases_column() -> Column:
    """Apply `extract_declared_aliases` to each page, sending Python only HTML that may have aliases."""

    def extract_aliases(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for urls, pages in batches:
            pairs = zip(urls.to_pylist(), pages, strict=True)
            aliases = [
                extract_declared_aliases(url, html.as_py()) for url, html in pairs
            ]
            yield pa.array(aliases, pa.list_(pa.string()))

    html = when(col("html").rlike("(?i)canonical|refresh"), col("html"))
    return arrow_udf(extract_aliases, "array<string>")(
        null_to_empty("url"), null_to_empty(html)
    )


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the highest-priority matching ``rule`` with its ``verdict``.

    Rules are looked up once per distinct host with a regular join, so the list can be any size.
    """
    host = ascii_lower(col("host"))
    path = null_to_empty("path")
    ranked_rule = struct(
        (length(host) + length(path)).alias("length"),
        (col("verdict") == "allow").alias("allows"),
        length(host).alias("host_length"),
        path.alias("prefix"),
        concat(host, path).alias("rule"),
        "verdict",
    )
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    valid_rules = valid_rules.select(host.alias("domain"), ranked_rule.alias("ranked"))

    def build_domain_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        )

    urls = urls.withColumns(
        {"host": extract_url_host("url"), "path": extract_url_path("url")}
    )
    # A domain name has at most 127 labels, so longer suffixes cannot match a rule.
    domains = bind_once(
        split(substring_index("host", ".", -127), r"\."), build_domain_suffixes
    )
    hosts = urls.select("host").distinct().withColumn("domain", explode(domains))
    sorted_rules = sort_array(collect_set("ranked"), asc=False)
    rules_by_host = (
        hosts.join(valid_rules, "domain")
        .groupBy("host")
        .agg(sorted_rules.alias("rules"))
    )
    best_match = get(
        F.filter("rules", lambda rule: col("path").startswith(rule["prefix"])), 0
    )
    matched = urls.join(materialize(rules_by_host), "host", "left")
    return matched.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    ).drop("rules")


def _find_blocked_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` whose component has a blocked member, with its rule as ``cause``."""
    allowed = nodes.filter("verdict = 'allow'").select("node")
    edges = edges.join(allowed, "node", "left_anti")
    edges = edges.join(allowed.toDF("target"), "target", "left_anti")
    with_components = nodes.join(
        connected_components(edges), "node", "left"
    ).selectExpr("node", "coalesce(component, node) AS component", "rule", "verdict")
    blocked = with_components.filter("verdict = 'block'")
    causes = materialize(blocked.groupBy("component").agg(F.min("rule").alias("cause")))
    return with_components.join(causes, "component").select("node", "cause")
