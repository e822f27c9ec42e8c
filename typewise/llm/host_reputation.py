"""Verdicts on web addresses from rules and from the reputation of their hosts.

A host's share of good pages is estimated from labelled pages. Few labels say little, so the
estimate leans on the registered domain, that on the public suffix, and that on all pages: each
level is a beta prior for the one below, as strong as the spread between its members suggests. A host
is allowed if the lower bound of its posterior share is high enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typewise.llm.staging import Stage

# Public suffixes of two labels; every other host has a suffix of one.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "com.cn", "co.za")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both are empty for null and without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host/path) that fits the host or a domain above it and begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _shrunk(groups: DataFrame, level: str, parent: str, prior: Column | float) -> DataFrame:
    """The posterior share of each `level`, given the share of its parent as `prior`.

    The prior's strength comes from how much more the members' shares differ than chance explains.
    """
    members = groups.groupBy(*dict.fromkeys([level, parent])).agg(
        F.sum("good").alias("good"), F.sum("n").alias("n"), F.first(prior if isinstance(prior, Column) else F.lit(prior)).alias("m")
    )
    spread = F.sum(F.expr("if(n > 0, n * pow(good / greatest(n, 1) - m, 2) - m * (1 - m), 0)"))
    most = F.sum(F.expr("m * (1 - m) * greatest(n - 1, 0)"))
    alike = members.agg((spread / F.greatest(most, F.lit(1e-9))).alias("x")).first().x or 0.0
    strength = 1 / min(max(alike, 0.001), 0.5) - 1
    return members.select(
        level, ((F.col("good") + strength * F.col("m")) / (F.col("n") + strength)).alias(f"{level}_share"), F.lit(strength).alias(f"{level}_strength")
    )


def judged_addresses(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], stage: Stage, least_share: float = 0.5, deviations: float = 1.645
) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every row of `pages` (page_id, url).

    `rules` maps host/path to a verdict; the longest rule that fits decides. Without one the host is
    allowed if its share of good pages, less `deviations` standard deviations, is `least_share` or more.
    `outcomes` (id, good) labels pages with 1 or 0; null outcomes don't count. reputation is the posterior
    share of good pages and bound its lower bound. Rows without a host share the reputation of the host ''.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    outcomes = outcomes.where("good in (0, 1)").groupBy("id").agg(F.max("good").alias("good"))
    labelled = pages.join(outcomes, pages.page_id == outcomes.id, "left")
    long_suffix = F.substring_index("host", ".", -2).isin(*TWO_LABEL_SUFFIXES)
    hosts = stage(
        labelled.groupBy("host")
        .agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
        .withColumn("domain", F.when(long_suffix, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)))
        .withColumn("suffix", F.when(long_suffix, F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1)))
    )
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    known = stage(hosts.join(_shrunk(hosts, "suffix", "suffix", overall), "suffix"))
    known = stage(known.join(_shrunk(known, "domain", "suffix", F.col("suffix_share")), "domain"))
    ranked = known.select("host", "domain", "good", "n", "domain_share")
    posterior = _shrunk(ranked, "host", "domain", F.col("domain_share"))
    bound = F.expr("host_share - {0} * sqrt(host_share * (1 - host_share) / (n + host_strength + 1))".format(deviations))
    reputations = stage(ranked.join(posterior, "host").select("host", F.col("host_share").alias("reputation"), bound.alias("bound")))
    rule = _rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    by_host = F.when(F.col("bound") >= least_share, "allow").otherwise("block")
    return (
        pages.join(reputations, "host")
        .withColumn("rule", rule)
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "reputation", "bound")
    )
