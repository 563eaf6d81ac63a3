"""Allow and block rules for URLs, extended to their aliases.

Redirects and canonical links say that two addresses show the same page. Their connected
components are found in Spark, and an address that no rule decides takes the decision of
its aliases: allow if a rule allows any of them, else block if a rule blocks one.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.common import settled, written
from recordsmith.llm.graph import component_roots

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the path, with A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def address(url: Column) -> Column:
    """The URL without its fragment: what a server is asked for."""
    return F.regexp_replace(url, r"(?s)#.*$", "")


def resolved(target: Column, base: Column) -> Column:
    """The absolute address that a link on the page `base` means (RFC 3986)."""
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    path, tail = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(base), r"(?s)^/(.*/)?", 1))

    def without_dots(path: Column) -> Column:
        parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
        kept = F.aggregate(parts, F.array().cast("array<string>"), lambda out, part: F.when(part == ".", out).when(
            part == "..", F.slice(out, F.lit(1), F.greatest(F.size(out) - 1, F.lit(1)))).otherwise(F.array_append(out, part)))
        return F.when(path.contains("/."), F.array_join(kept, "/")).otherwise(path)

    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(origin == "", None)
            .when(target.startswith("//"), F.concat(F.regexp_extract(origin, "^[^:]*:", 0), target))
            .when(target.startswith("?"), F.concat(origin, url_path(base), tail))
            .when(path == "", F.concat(address(base), tail))
            .when(target.startswith("/"), F.concat(origin, without_dots(path), tail))
            .otherwise(F.concat(origin, without_dots(F.concat(folder, path)), tail)))


def canonical_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Pages -> (`from_url`, `to_url`) for each page that names a canonical address, which may
    be relative to the page."""
    links = pages.select(F.col(url).alias("from_url"), F.regexp_extract(html, _CANONICAL, 1).alias("target")).where("target != ''")
    return links.select("from_url", resolved(F.col("target"), F.col("from_url")).alias("to_url")).where(F.col("to_url").contains("://"))


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Hosts (`host`) -> (`at_host`, `rules`) with the rules of the host and of its parents."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = hosts.distinct().select("host", F.explode(parents).alias("parent"))
    joined = steps.join(rules, F.col("parent") == F.col("rule_host"))
    return written(joined.groupBy(F.col("host").alias("at_host")).agg(
        F.collect_list(F.struct("rule_path", "rule", "verdict")).alias("rules")), "host-rules")


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds `rule` and `ruling` of the longest rule that fits `host` and `path`, else null.
    Of rules of the same length, one that allows wins."""
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(r["rule"]).alias("length"), (r["verdict"] == "allow").alias("allows"), r["rule"].alias("rule"))))
    return (urls.join(_host_rules(urls.select("host"), rules), F.col("host") == F.col("at_host"), "left")
            .withColumn("best", best).withColumn("rule", F.col("best.rule"))
            .withColumn("ruling", F.when(F.col("best.allows"), "allow").when(~F.col("best.allows"), "block"))
            .drop("best", "rules", "at_host"))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], links: DataFrame,
               page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: the id, `host`, `path`, the `rule` that decides it, and `verdict`.

    `rules` are (verdict, host, path), verdict being allow or block: a rule fits its host
    and all subdomains where the path starts with the rule's, and the longest one wins.
    `links` are redirects and canonical links (`from_url`, `to_url`); links with a missing end
    are ignored, repeated ones count once. A page without a rule takes the verdict of its
    aliases, and `default` if they have none. A URL that is missing or has no `://` has an
    empty host and path, and the default verdict. Repeated pages are judged each.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame([(v, h, p, h + p) for v, h, p in rules],
                                  "verdict string, rule_host string, rule_path string, rule string")
    judged = _ruled(pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"),
                                 url_path(F.col(url)).alias("path")), table)
    ends = settled(links.select(address(F.col("from_url")).alias("one"), address(F.col("to_url")).alias("other")))
    roots = component_roots(ends, "one", "other")
    members = roots.union(roots.select("root", "root").distinct()).select(
        "node", "root", url_host(F.col("node")).alias("host"), url_path(F.col("node")).alias("path"))
    members = settled(_ruled(members, table).select("node", "root", "ruling"))
    decided = members.groupBy("root").agg(F.min("ruling").alias("inherited")).where(F.col("inherited").isNotNull())
    aliases = members.where(F.col("ruling").isNull()).join(decided, "root").select(F.col("node").alias("alias"), "inherited")
    open_address = F.when(F.col("ruling").isNull(), address(F.col("url")))
    return judged.join(aliases, open_address == F.col("alias"), "left").select(
        F.col("id").alias(page_id), "host", "path", "rule", F.coalesce("ruling", "inherited", F.lit(default)).alias("verdict"))
