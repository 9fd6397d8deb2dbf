"""Allow and block decisions for page addresses, shared by every address of the same page.

Rules name a host and the start of a path and hold for the host's subdomains; the longest one
that fits decides.  Addresses that lead to the same page (redirects, canonical links, and
spellings that differ in scheme, tracking parameters, fragment or a closing slash) form one
equivalence class.  A block on any address of a class reaches the addresses that no rule fits,
unless an explicit allow is among them too: then the class is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnsync.llm.components import connected_components
from learnsync.llm.frames import small_table
from learnsync.session import materialize

Rule = tuple[str, str, str]  # verdict, host, start of the path

TRACKING = r"(?i)(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*(?:&|$)"
CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_identity(url: Column) -> Column:
    """One spelling for addresses that name the same page; NULL for what is no address."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "&$", "")
    path = F.regexp_replace(url_path(url), "/$", "")
    identity = F.concat(url_host(url), path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(F.lit("")))
    return F.when(F.instr(url, "://") > 0, identity)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as struct(verdict, rule), NULL where none fits."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, prefix in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + prefix).alias("rule"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target`` addresses joined by a canonical link or an immediate redirect.

    A target without a host is taken from the root of the page's own host.
    """
    address, body = F.col(url), F.col(html)
    declared = F.array(
        F.regexp_extract(F.regexp_extract(body, CANONICAL, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract(body, REFRESH, 0), REFRESH_URL, 1),
    )
    origin = F.regexp_extract(address, r"(?s)^(.*?://[^/?#]*)", 1)
    return (
        pages.where(F.lower(body).contains("canonical") | F.lower(body).contains("refresh"))
        .select(address.alias("source"), origin.alias("origin"), F.explode(declared).alias("target"))
        .where((F.col("target") != "") & (F.col("origin") != ""))
        .select(
            "source",
            F.when(F.col("target").contains("://"), F.col("target"))
            .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), F.col("target")))
            .otherwise(F.concat("origin", F.lit("/"), F.regexp_replace("target", "^/+", "")))
            .alias("target"),
        )
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    links: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Per page: its key, ``host``, ``path``, ``rule``, ``verdict`` and the rule's ``reason``.

    ``links`` (``source``, ``target`` addresses) adds known redirects to those the pages declare.
    A page that a rule fits has that rule's verdict.  Any other page is allowed, unless one of
    its aliases is blocked by a rule and none is allowed by one; link targets that are not
    pages themselves count as aliases.  NULL addresses and texts without ``://`` have an empty
    host and path, no aliases, and are allowed.  Repeated pages are judged row by row.
    """
    address = F.col(url)
    judged = pages.select(
        F.col(key).alias("page_id"),
        url_host(address).alias("host"),
        url_path(address).alias("path"),
        page_identity(address).alias("identity"),
        fitting_rule(url_host(address), url_path(address), rules).alias("fit"),
    )
    known = page_links(pages, url, html)
    if links is not None:
        known = known.union(links.select("source", "target"))
    known = materialize(known.distinct(), "page-links")
    ends = known.select(F.col("source").alias("end")).union(known.select("target"))
    groups = connected_components(
        known.select(page_identity(F.col("source")).alias("a"), page_identity(F.col("target")).alias("b"))
    )
    seen = judged.select("identity", "fit.verdict").union(
        ends.select(page_identity(F.col("end")), fitting_rule(url_host(F.col("end")), url_path(F.col("end")), rules)["verdict"])
    )
    decided = seen.where("verdict IS NOT NULL AND identity IS NOT NULL").distinct()
    of_class = (
        decided.join(groups.withColumnRenamed("node", "identity"), "identity", "left")
        .groupBy(F.coalesce("root", "identity").alias("class"))
        .agg(F.min("verdict").alias("class_verdict"))  # "allow" sorts before "block"
    )
    return (
        judged.join(groups.withColumnRenamed("node", "identity"), "identity", "left")
        .withColumn("class", F.coalesce("root", "identity"))
        .join(of_class, "class", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.rule").alias("rule"),
            F.coalesce("fit.verdict", "class_verdict", F.lit("allow")).alias("verdict"),
            F.when(F.col("fit").isNotNull(), "rule").when(F.col("class_verdict").isNotNull(), "alias").otherwise("default").alias("reason"),
        )
    )

