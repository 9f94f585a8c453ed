"""Decides which pages to block by rules on hosts and paths, and by what URLs stand for.

A URL that no rule fits takes over the decision on the pages it is the same as: redirects
and canonical links join URLs into groups, whichever way and over however many steps
they lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.llm.components import connected_components, with_least

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty for null and URLs without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host would be."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules that fits, else null.

    A rule such as ``example.com/en/`` fits the host and its subdomains where the path
    starts with the rule's.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(
            slash + own_path)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Canonical links and immediate redirects that pages declare: `source`, `target`."""
    def tag(pattern: str) -> Column:
        return F.regexp_extract(F.regexp_extract(html, pattern, 0), r"""(?i)(?:href|url)=["']?([^"'\s>]+)""", 1)

    targets = F.array(tag(r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>"""),
                      tag(r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>"""))
    return pages.select(F.col(url).alias("source"), F.explode(targets).alias("target")).where(
        F.col("source").isNotNull() & (F.col("target") != ""))


def judge_urls(pages: DataFrame, links: DataFrame, rules: dict[str, str],
               key: str = "page_id", url: str = "url") -> DataFrame:
    """The decision on every page: `key`, `host`, `path`, `rule`, `verdict`, `alias_verdict`.

    `links` (`source`, `target`) says which URLs stand for the same page, whether or not
    `pages` has them. `rules` maps each rule to ``allow`` or ``block``. A page's own rule
    decides first. Without one, `alias_verdict` decides: ``allow`` if a rule allows any
    URL of the page's group, else ``block`` if a rule blocks any, else null, and then the
    page is allowed. Every row gives one row; null URLs are allowed.
    """
    def ruled(df: DataFrame, name: str) -> DataFrame:
        df = df.withColumns({"host": host_of(F.col(name)), "path": path_of(F.col(name))})
        return df.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))

    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    members = connected_components(links.select("source", "target"))
    decided = ruled(members, "node").withColumn("own", verdict)
    # "allow" sorts before "block", so the smallest decision of a group is the one to take.
    aliases = with_least(decided, "component", "node", "own", "alias_verdict").where(
        "alias_verdict is not null").select(F.col("node").alias("link_url"), "alias_verdict")
    rows = ruled(pages.select(F.col(key).alias("link_key"), F.col(url).alias("page_url")), "page_url")
    return rows.join(aliases, F.col("page_url") == F.col("link_url"), "left").select(
        F.col("link_key").alias(key), "host", "path", "rule",
        F.coalesce(verdict, "alias_verdict", F.lit(ALLOW)).alias("verdict"), "alias_verdict")
