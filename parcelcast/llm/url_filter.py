"""Blocking web pages by address, including the other addresses of the same page.

A page can be reached by several addresses: redirects and canonical links join
them. Addresses that are joined, directly or through others, are aliases and
share a decision.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.components import connected_components
from parcelcast.llm.rows import column, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Parameters of a query that tell where a visitor came from and never choose the page.
TRACKING = "utm_[^=]*|gclid|gclsrc|dclid|gbraid|wbraid|fbclid|msclkid|yclid|twclid|ttclid|igshid|mc_cid|mc_eid"
#: Patterns of HTML: the rest of a start tag, whose quoted values may hold ``>``; an attribute with a value;
#: and a value with or without quotes, as the only group.
TAG_END = r"""\b(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+>"""
ATTRIBUTE = r"""[^\s"'>/=]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)"""
QUOTED = r"""["']?((?<=")[^"]*|(?<=')[^']*|(?<!["']).*)"""
#: Signs of addresses that HTML may write as entities; the ampersand is last, so that nothing is decoded twice.
ENTITIES = {
    "/": "sol|#0*47|#x0*2f", ":": "colon|#0*58|#x0*3a", "?": "quest|#0*63|#x0*3f", "=": "equals|#0*61|#x0*3d",
    "'": "apos|#0*39|#x0*27", '"': "quot|#0*34|#x0*22", "&": "amp|#0*38|#x0*26",
}


class Rule(NamedTuple):
    """A decision (``allow`` or ``block``) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


#: The rules of the corpus.
POLICY = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def url_host(url: Column) -> Column:
    """The host of an address with ASCII letters in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path of an address, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def url_query(url: Column) -> Column:
    """The query of an address from its ``?`` on, without tracking parameters; empty if none is left."""
    parts = F.split(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), "&")
    kept = F.filter(parts, lambda part: (part != "") & ~F.rlike(part, F.lit(f"(?i)^({TRACKING})(=|$)")))
    return F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")


def address(url: Column) -> Column:
    """The address by which links name a page: no scheme, tracking parameters, fragment, final slash or ``.html``.

    ``www.`` and ``m.`` go too where they stand before a site's name, but not where they are part of it, as in ``m.com``.
    """
    return F.concat(
        F.regexp_replace(url_host(url), r"^(www|m)\.(?=[^.]+\.)", ""), F.regexp_replace(url_path(url), "(/|\\.html?)$", ""), url_query(url)
    )


def _attribute(tag: Column, name: str) -> Column:
    """The value of a start tag's first attribute of that name; empty without one."""
    listed = F.regexp_extract_all(tag, F.lit(ATTRIBUTE), F.lit(0))
    own = F.get(F.filter(listed, lambda x: F.rlike(x, F.lit(rf"(?i)^{name}\s*="))), F.lit(0))
    value = F.regexp_extract(own, r"(?s)=\s*" + QUOTED, 1)
    for sign, names in ENTITIES.items():
        value = F.regexp_replace(value, f"(?i)&({names});", sign)
    return F.coalesce(value, F.lit(""))


def resolve_link(link: Column, page: Column) -> Column:
    """The whole address that a link on a page leads to, without ``.`` and ``..`` in its path."""
    link = F.regexp_replace(link, r"^\s+|\s+$|[\t\r\n]", "")
    site = F.regexp_extract(page, "(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url_path(page), "(?s)^(.*/)", 1)
    whole = (
        F.when(F.rlike(link, F.lit("(?i)^[a-z][a-z0-9+.-]*:")), link)
        .when(F.startswith(link, F.lit("//")), F.concat(F.regexp_extract(page, "(?s)^(.*?:)//", 1), link))
        .when(F.startswith(link, F.lit("/")), F.concat(site, link))
        .when(F.startswith(link, F.lit("?")), F.concat(site, url_path(page), link))
        .when((link == "") | F.startswith(link, F.lit("#")), page)
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )
    steps = F.split(F.regexp_replace(url_path(whole), r"(/\.\.?)$", "$1/"), "/")
    path = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    plain = F.concat(
        F.regexp_extract(whole, "(?s)^(.*?://[^/?#]*)", 1), F.array_join(path, "/"),
        F.regexp_extract(whole, "(?s)^.*?://[^?#]*(.*)", 1),
    )
    return F.when(F.rlike(url_path(whole), F.lit(r"/\.\.?(/|$)")), plain).otherwise(whole)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirects and canonical links that pages declare: columns ``source`` and ``target``.

    Reads ``<link rel="canonical">`` and ``<meta http-equiv="refresh">`` with
    their attributes in any order. Relative targets are resolved against the
    page's ``<base>`` or own address. Pages without ``://`` in their address
    and targets that are no web addresses are left out, as are nulls.
    """
    tags = F.filter(
        F.regexp_extract_all(column(html), F.lit("(?i)<(?:link|meta)" + TAG_END), F.lit(0)),
        lambda tag: F.rlike(tag, F.lit("(?i)canonical|refresh")),
    )
    found = pages.where(F.contains(column(url), F.lit("://"))).select(
        column(url).alias("source"), F.regexp_extract(column(html), "(?i)<base" + TAG_END, 0).alias("base"), F.explode(tags).alias("tag")
    )
    tag = F.col("tag")
    canonical = F.rlike(tag, F.lit("(?i)^<link")) & F.rlike(_attribute(tag, "rel"), F.lit(r"(?i)(^|\s)canonical(\s|$)"))
    refresh = F.rlike(tag, F.lit("(?i)^<meta")) & F.rlike(_attribute(tag, "http-equiv"), F.lit(r"(?i)^\s*refresh\s*$"))
    link = F.when(canonical, _attribute(tag, "href")).when(
        refresh, F.regexp_extract(_attribute(tag, "content"), r"(?is)^\s*[\d.]*[;,\s]*(?:url\s*=\s*)?" + QUOTED, 1)
    )
    found = found.select("source", _attribute(F.col("base"), "href").alias("base"), link.alias("link")).where("link <> ''")
    found = found.select("source", resolve_link(F.col("base"), F.col("source")).alias("base"), "link")
    found = found.select("source", resolve_link(F.col("link"), F.col("base")).alias("target"))
    return found.where(F.rlike("target", F.lit("^[^:/?#]+://")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Decide for every page whether to block it.

    The longest rule that fits a page's own address decides. A page without a
    rule is blocked if an alias of it is blocked by a rule and no alias is
    allowed by one; otherwise it is allowed. Only links make aliases. ``links`` has columns ``source``
    and ``target``; link targets count as aliases even if they are no pages.

    Returns ``document`` (the input row), ``host``, ``path``, ``rule`` (like
    ``example.net/en/``, or null) and ``verdict``. Addresses that are null or
    lack ``://`` have an empty host and path, no rule and no aliases. Repeated
    rows are judged alike.
    """
    parsed = pages.select(
        F.struct(*[column(c).alias(c) for c in pages.columns]).alias("document"),
        url_host(column(url)).alias("host"), url_path(column(url)).alias("path"),
        F.xxhash64(address(column(url))).alias("node"),
    ).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    links = stored(links.select("source", "target"))  # parsing all pages for links is the costly part
    ends = links.select(F.xxhash64(address(F.col("source"))).alias("a"), F.xxhash64(address(F.col("target"))).alias("b"))
    component = connected_components(ends)
    targets = links.select(
        F.xxhash64(address(F.col("target"))).alias("node"),
        matching_rule(url_host(F.col("target")), url_path(F.col("target")), rules)["verdict"].alias("verdict"),
    )
    decided = parsed.where("host <> ''").select("node", F.col("own.verdict").alias("verdict")).unionByName(targets)
    # One row per address first, so that a page with many aliases is not gathered anywhere.
    by_address = decided.where("verdict is not null").groupBy("node").agg(F.min("verdict").alias("verdict"))
    blocked = (
        by_address.join(component, "node").groupBy("component")
        .agg(F.min("verdict").alias("aliases")).where("aliases = 'block'")  # "allow" sorts first and wins
    )
    return parsed.join(component.join(blocked, "component").select("node", "aliases"), "node", "left").select(
        "document", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("host") != "", F.col("aliases")), F.lit("allow")).alias("verdict"),
    )


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Per page: host, path, fitting rule of the corpus policy, and verdict."""
    return judge_urls(pages.select("page_id", "url"), page_links(pages), POLICY).select(
        "document.page_id", "host", "path", "rule", "verdict"
    )
