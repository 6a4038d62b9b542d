"""Allow and block rules for page addresses, carried over to their aliases.

Addresses are aliases when one redirects to the other or names it as its
canonical page, directly or over further pages. A page that no rule fits takes
the decision of its aliases: allow if a rule allows any of them, else block if
a rule blocks any, else allow. Addresses that differ only in scheme, fragment
or tracking parameters are one address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components_of_links
from ..sources.tables import read_table

# (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _A_TO_Z, _A_TO_Z.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """What aliases by spelling have in common; null for what isn't a URL."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(?:^|&)(?:utm_[a-z]+|gclid|fbclid)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(url.contains("://"), F.concat(host_of(url), path_of(url), F.when(query != "", F.concat(F.lit("?"), query))
                                                .otherwise(F.lit(""))))


def resolved(target: Column, url: Column) -> Column:
    """The full address that ``target`` means on the page ``url``; null if
    there is none."""
    target = F.regexp_replace(F.trim(target), "&amp;", "&")
    scheme, site = F.regexp_extract(url, r"^([^:/?#]+:)//", 1), F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*((?:/[^/?#]*)*)/", 1)
    beside = F.concat(folder, F.lit("/"), F.regexp_replace(target, r"^(?:\./)+", ""))
    for _ in range(3):
        beside = F.regexp_replace(beside, r"(?:^|/[^/?#]+)/\.\./", "/")
    return (F.when((target == "") | target.startswith("#"), None)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(site == "", None)
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(site, beside)))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): canonical links and immediate redirects in the pages,
    relative ones included."""
    canonical = F.regexp_extract("html", r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    targets = F.array(F.regexp_extract(canonical, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
                      F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    return (pages.select("url", F.explode(targets).alias("target"))
            .select("url", resolved(F.col("target"), F.col("url")).alias("target")).where("target is not null"))


def judge_urls(pages: DataFrame, redirects: DataFrame | None = None,
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Each row of ``pages`` as the struct ``row``, with ``host``, ``path``,
    the ``rule`` that fits (host and path; null if none does) and ``verdict``.

    A rule fits its host and all hosts below it, where the path starts with the
    rule's; the longest wins. ``redirects`` (url, target) adds links that the
    crawler saw. A null URL, or one without "://", has an empty host and path,
    no rule and no alias, and is allowed. Repeated rows are judged alike.
    """
    judged = pages.select(F.struct("*").alias("row"), address_of(F.col("url")).alias("address"),
                          host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for what, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, F.lit(host + path)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    judged = judged.withColumns({"rule": rule, "ruled": verdict})

    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b")).where("a <> b")
    groups = components_of_links(links)
    judged = (judged.join(groups, judged["address"] == groups["node"], "left")
              .withColumn("group", F.coalesce("component", "address")))
    known = (judged.where("ruled is not null").groupBy(F.col("group").alias("known"))
             .agg(F.when(F.bool_or(F.col("ruled") == "allow"), F.lit("allow")).otherwise(F.lit("block")).alias("carried")))
    return (judged.join(known, F.col("group") == F.col("known"), "left")
            .select("row", "host", "path", "rule", F.coalesce("ruled", "carried", F.lit("allow")).alias("verdict")))


def run_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host, path, rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
