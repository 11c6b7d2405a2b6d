"""Judge urls by explicit rules and, where none fits, by the reputation of their host.

Reputation is the share of a host's labelled pages with a bad outcome, shrunk by
empirical Bayes: the corpus is the prior of each public suffix, the suffix of its
registered domains, the domain of its hosts.  How much a level is trusted follows from
how much the groups in it really differ (method of moments for the beta-binomial).  A
host is blocked only if its bad share is above the limit with confidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.session import settled

# Blocked above this share of bad pages, by the lower end of the posterior interval.
BAD_SHARE_LIMIT = 0.5
INTERVAL_DEVIATIONS = 1.645
# Bounds of the correlation inside a group, so that a level never counts for all or nothing.
CORRELATION_RANGE = (0.001, 0.5)

Rule = tuple[str, str]  # "host/path" and allow or block


def url_host(url: Column) -> Column:
    """What stands between :// and the next / ? or #, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


# Second labels under which the registries of countries sell names, as in co.uk or or.jp.
SECOND_LEVELS = "ac ad asn co com ed edu firm gen go gob gouv gov govt id ind info ltd me mil muni ne net nhs nom or org plc sch school web".split()
_SECOND = "|".join(SECOND_LEVELS)
_ADDRESS = r"^(?:\[.*\]|[0-9]{1,3}(?:\.[0-9]{1,3}){3})$"


def _name(host: Column) -> Column:
    """The host without a user, a port or a last dot."""
    return F.regexp_replace(host, r"^.*@|\.?(?::[0-9]*)?$", "")


def suffix(host: Column) -> Column:
    """The public suffix: the last label, or the last two for the likes of co.uk; addresses have none."""
    name = _name(host)
    return F.when(F.regexp_like(name, F.lit(_ADDRESS)), "").otherwise(F.regexp_extract(name, rf"((?:^|\b(?:{_SECOND})\.)[a-z]{{2}}|[^.]*)$", 1))


def registered_domain(host: Column) -> Column:
    """The public suffix and the label before it; an address stands for itself."""
    name = _name(host)
    domain = F.regexp_extract(name, rf"([^.]*\.(?:(?:{_SECOND})\.[a-z]{{2}}|[^.]*)|[^.]*)$", 1)
    return F.when(F.regexp_like(name, F.lit(_ADDRESS)), name).otherwise(domain)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits a url, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _shrunk(groups: DataFrame, level: str, prior: str) -> DataFrame:
    """Posterior of each group of a level, given its parent's bad share in column `prior`.

    Adds <level>_share, and alpha and beta of the posterior.
    """
    n, bad, mean = F.col("n"), F.col("bad"), F.least(F.greatest(F.col(prior), F.lit(1e-4)), F.lit(1 - 1e-4))
    spread = mean * (1 - mean)
    moment = groups.agg(F.sum(F.pow(bad - n * mean, 2) - n * spread) / F.nullif(F.sum(n * (n - 1) * spread), F.lit(0.0)))
    low, high = CORRELATION_RANGE
    correlation = F.least(F.greatest(F.coalesce(moment.scalar(), F.lit(low)), F.lit(low)), F.lit(high))
    weight = 1 / correlation - 1
    alpha, beta = weight * mean + bad, weight * (1 - mean) + n - bad
    return groups.withColumns({"alpha": alpha, "beta": beta}).withColumn(f"{level}_share", F.col("alpha") / (F.col("alpha") + F.col("beta")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior bad share of every host.

    outcomes: one row per page with host and bad (1, 0 or null for pages without a label).
    Returns host, n, bad, share, lower (of the posterior interval) and blocked.  Hosts
    without labelled pages have the share of their domain; an empty host is a host.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").cast("double").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
    # One row a host from here on.  Every level is kept once computed: the next ones use it in
    # several places, and their plans would otherwise repeat it each time.
    hosts = settled(hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": suffix(F.col("host"))}))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).scalar()
    suffixes = settled(_shrunk(suffixes.withColumn("overall_share", overall), "suffix", "overall_share").select("suffix", "suffix_share"))
    domains = settled(_shrunk(domains.join(suffixes, "suffix"), "domain", "suffix_share").select("domain", "domain_share"))
    a, b = F.col("alpha"), F.col("beta")
    lower = F.col("host_share") - INTERVAL_DEVIATIONS * F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return (
        _shrunk(hosts.join(domains, "domain"), "host", "domain_share")
        .withColumn("lower", lower)
        .select("host", F.col("n").cast("long").alias("n"), F.col("bad").cast("long").alias("bad"),
                F.col("host_share").alias("share"), "lower", (F.col("lower") > BAD_SHARE_LIMIT).alias("blocked"))
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One verdict per row of pages (page_id, url).

    outcomes: page_id and bad, at most one row a page, where an outcome is known.  Rows
    with a null url have an empty host and path and are judged like any other host.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = parsed.join(outcomes.select("page_id", "bad"), "page_id", "left")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        parsed.join(host_reputation(known), "host", "left")
        .select("page_id", "host", "path", rule.alias("rule"),
                F.coalesce(verdict, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"), "share", "lower")
    )
