"""Filtering URLs by rules and by the reputation of their host.

Reputation is learned from pages whose outcome (good or bad) is known. A host has few of them, so its share of bad
pages is shrunk towards that of its registered domain, which is shrunk towards that of its public suffix, which is
shrunk towards the share of all pages: at each level the parent's estimate is the mean of a beta prior. A host of which
no page is known has the share of the nearest level above it that has some. A host is blocked if even the lower bound of
its share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Public suffixes of two labels; any other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "co.za",
                      "com.br", "com.cn", "com.mx", "com.ng", "com.tr", "co.in", "co.kr")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    ``rules`` are (verdict, ``host/path``). One fits its host and all subdomains if the path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits = F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def host_name(host: Column) -> Column:
    """The host without user and port."""
    return F.regexp_replace(host, r"^.*@|:\d*$", "")


def is_address(name: Column) -> Column:
    """True for IPv4 addresses, whose last numbers say nothing about who owns them."""
    return name.rlike(r"^\d+(\.\d+){3}$")


def suffix_of(host: Column) -> Column:
    """The public suffix; an address is its own."""
    name = host_name(host)
    last_two = F.substring_index(name, ".", -2)
    return (F.when(is_address(name), name).when(last_two.isin(*TWO_LABEL_SUFFIXES), last_two)
            .otherwise(F.substring_index(name, ".", -1)))


def domain_of(host: Column) -> Column:
    """The registered domain: the public suffix and one label more; an address is its own."""
    name = host_name(host)
    last_two = F.substring_index(name, ".", -2)
    return (F.when(is_address(name), name)
            .when(last_two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(name, ".", -3)).otherwise(last_two))


def prior_strength(level: DataFrame) -> float:
    """How many pages the parent's share (``mean``) is worth, from the spread of children around their parents.

    By the method of moments: children that differ from their parents by no more than chance call for a strong prior.
    """
    share, expected = F.col("bad") / F.col("pages"), F.col("mean")
    spread, chance, room = level.agg(
        F.sum(F.col("pages") * (share - expected) * (share - expected)), F.sum(expected * (1 - expected)),
        F.sum((F.col("pages") - 1) * expected * (1 - expected))).first()
    between = (spread - chance) / room if room else 0.0
    return min(max(1 / max(between, 0.001) - 1, 1.0), 1000.0)


def reputations(outcomes: DataFrame, sureness: float = 1.645) -> tuple[dict[str, DataFrame], float]:
    """Posterior share of bad pages of each host, domain and suffix in ``outcomes`` (``host``, boolean ``bad``).

    Returns a table for each of ``host``, ``domain`` and ``suffix``, with that column, ``pages``, ``share`` and
    ``lower`` (``sureness`` standard deviations below the share), and the lower bound for all pages. Above hosts, the
    lower bound is that of a host of which no page is known. Outcomes without a host or a value do not count. Pages are
    shuffled only as counts by host, which the upper levels add up.
    """
    hosts = (outcomes.where("host != '' and bad is not null").groupBy("host")
             .agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))
             .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}).checkpoint())
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    pages, bad = (n or 0 for n in suffixes.agg(F.sum("pages"), F.sum("bad")).first())
    overall = (bad + 0.5) / (pages + 1)
    level = suffixes.withColumn("mean", F.lit(overall))
    levels, strengths = {}, {}
    for key, children in (("suffix", domains), ("domain", hosts), ("host", None)):
        weight = F.col("pages") + (strength := prior_strength(level))
        strengths[key] = strength
        level = levels[key] = level.withColumns({"weight": weight,
                                                 "share": (F.col("bad") + F.col("mean") * strength) / weight})
        if children is not None:
            level = children.join(level.select(key, F.col("share").alias("mean")), key)
    # A host without known pages may differ from its domain as other hosts do, and its domain from the suffix.
    alike = 1.0
    for key in ("host", "domain", "suffix"):
        unsure = 1 - alike * F.col("weight") / (F.col("weight") + 1)
        deviation = F.sqrt(F.col("share") * (1 - F.col("share")) * unsure)
        levels[key] = levels[key].select(key, "pages", "share", (F.col("share") - sureness * deviation).alias("lower"))
        alike *= strengths[key] / (strengths[key] + 1)
    unsure = 1 - alike * (pages + 1) / (pages + 2)
    return levels, overall - sureness * (overall * (1 - overall) * unsure) ** 0.5 if pages else 0.0


def host_reputation(outcomes: DataFrame, sureness: float = 1.645) -> DataFrame:
    """``host``, ``pages``, ``share`` and ``lower`` of the hosts in ``outcomes``."""
    return reputations(outcomes, sureness)[0]["host"]


def hosts_to_block(hosts: DataFrame, outcomes: DataFrame, max_bad_share: float) -> DataFrame:
    """Those of ``hosts`` (distinct ``host``) whose lower bound, or that of the nearest level, is above the limit."""
    levels, overall = reputations(outcomes)
    found = hosts.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))})
    for key, level in levels.items():
        found = found.join(level.select(key, F.col("lower").alias(f"{key}_lower")), key, "left")
    lower = F.coalesce("host_lower", "domain_lower", "suffix_lower", F.lit(overall))
    return found.where(lower > max_bad_share).select("host")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
               max_bad_share: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each ``url``.

    The longest fitting rule decides. Without one, a host is blocked if the lower bound of its share of bad pages in
    ``outcomes`` is above ``max_bad_share``; one without outcomes is judged by its domain, its suffix or all pages,
    whichever is the first that has some. Missing hosts are allowed. Columns of ``pages`` that bear one of the new names
    are replaced.
    """
    split = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    hosts = split.select("host").where("host != ''").distinct()
    # Stored, so that the join knows their size, and may split the pages of a very common host if there are many.
    blocked = hosts_to_block(hosts, outcomes, max_bad_share)
    bad_hosts = stored(blocked.select(F.col("host").alias("_bad_host")), "bad-hosts")
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    return (split.join(bad_hosts, F.col("host") == F.col("_bad_host"), "left")
            .withColumn("_fit", fit)
            .withColumns({"rule": F.col("_fit.rule"), "verdict": F.coalesce(
                "_fit.verdict", F.when(F.col("_bad_host").isNotNull(), "block").otherwise("allow"))})
            .drop("_fit", "_bad_host"))
