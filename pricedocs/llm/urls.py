"""URL decisions by explicit rules, passed on to the aliases of a blocked address.

A rule names a host with all its subdomains and the start of a path; the longest rule that fits
a URL decides on it. URLs that no rule fits inherit a decision: pages that redirect to one
another, or name one another as canonical, are one address under several names, found as
connected components. If any of those names is allowed by a rule, the rest are allowed; else,
if any is blocked, so are they; else they are allowed.

URLs are compared without their fragment. A null URL, or one without ``://``, has an empty host
and path, fits no rule and is allowed. Null html has no links. Repeated rows are each judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.llm.components import connected_components

# Host, path start and verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
Rules = tuple[tuple[str, str, str], ...]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK_TAG = r"(?i)<(?:link|meta)\b[^>]*>"
CANONICAL = r"""(?i)\brel\s*=\s*["']?canonical\b"""
REFRESH = r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""
HREF = r"""(?i)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Rules) -> Column:
    """Struct of the longest fitting rule and its verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """The URL without its fragment and with its host in lower case."""
    scheme = F.translate(F.regexp_extract(url, r"(?s)^(.*?://)", 1), _UPPER, _LOWER)
    return F.concat(scheme, host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def _resolved(link: Column, url: Column) -> Column:
    """A link as written in a page, as a full URL."""
    link = F.regexp_replace(F.trim(link), "&amp;", "&")
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(url, "^([^:]*:)", 1), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs (url, target) of addresses that a redirect or canonical link makes equivalent."""
    tags = F.filter(F.regexp_extract_all("html", F.lit(LINK_TAG), F.lit(0)),
                    lambda tag: tag.rlike(CANONICAL) | tag.rlike(REFRESH))
    link = F.when(F.col("tag").rlike(CANONICAL), F.concat(*[F.regexp_extract("tag", HREF, i) for i in (1, 2, 3)])
                  ).otherwise(F.regexp_extract("tag", REFRESH_URL, 1))
    return (pages.filter(F.col("url").contains("://")).select("url", F.explode(tags).alias("tag"))
            .select("url", link.alias("link")).filter("link != ''")
            .select(_address(F.col("url")).alias("url"),
                    _address(_resolved(F.col("link"), F.col("url"))).alias("target"))
            .filter("url != target").distinct())


def judge_urls(pages: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Every page with its host, path, own rule and verdict."""
    url = F.col("url")
    links = alias_links(pages)
    groups = connected_components(links, "url", "target")
    decided = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    # "allow" sorts before "block", so the least decision of a group is the one that wins.
    winning = (groups.groupBy("component").agg(F.min(decided).alias("verdict"))
               .filter("verdict IS NOT NULL"))
    inherited = groups.join(winning, "component").select(F.col("node").alias("address"), "verdict")
    judged = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                           _address(url).alias("address"))
              .withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)))
    return (judged.join(inherited, "address", "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages by the default rules."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
