"""URL filters: explicit rules, then the reputation of the host.

Hosts with few labelled pages say little by themselves.  Their share of good
pages is shrunk towards the share of their registered domain, that one's towards
its suffix, and the suffix's towards the whole, each by a beta-binomial prior
whose strength is estimated from how much the groups of its level differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level names under which country domains register owners, as in co.uk.
SHARED_SUFFIX = r"^(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
LEVELS = ("suffix", "domain", "host")
#: A host is blocked when even the upper bound of its share of good pages is below this.
LEAST_GOOD = 0.5
#: Standard deviations between the posterior mean and its bound.
BOUND_SDS = 1.64


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a url; empty for null and for texts without ``://``."""
    part = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)", group)
    return F.translate(part, UPPER, LOWER) if group == 1 else part


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the url's; null if none fits."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))]
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, nothing)


def _with_levels(df: DataFrame) -> DataFrame:
    """The suffix of each host, of one part or two, and its registered domain, one part more."""
    last = [F.substring_index("host", ".", -n) for n in (1, 2, 3)]
    shared = last[1].rlike(SHARED_SUFFIX)
    return df.withColumns({"domain": F.when(shared, last[2]).otherwise(last[1]), "suffix": F.when(shared, last[1]).otherwise(last[0])})


def _strength(groups: DataFrame, mean: float) -> float:
    """Pseudo-counts of a level's prior, from the spread of its groups' shares (method of moments)."""
    n, share = F.col("n"), F.col("good") / F.col("n")
    k, total, squares, spread = groups.agg(
        F.count("*"), F.sum(n), F.sum(n * n), F.sum(n * (share - mean) ** 2)).first()
    free = (total - squares / total - (k - 1)) if total else 0
    if not free or not 0 < mean < 1:
        return 10.0
    alike = min(max((spread / (mean * (1 - mean)) - (k - 1)) / free, 0.001), 0.999)
    return (1 - alike) / alike


def host_reputation(outcomes: DataFrame, seen: DataFrame) -> DataFrame:
    """Posterior share of good pages per host, from rows of host and outcome (1 good, 0 bad).

    Null hosts and outcomes are left out.  The hosts of ``seen`` (column
    ``host``) that have no labelled pages get the share of their registered
    domain, else that of its suffix, else that of the whole.  Returns host,
    labelled, good_share and upper_bound.
    """
    hosts = stored(_with_levels(outcomes.where(F.col("host").isNotNull() & F.col("outcome").isNotNull())
                                .groupBy("host").agg(F.count("*").alias("n"), F.sum("outcome").cast("double").alias("good"))), "hosts")
    good, n = hosts.agg(F.sum("good"), F.sum("n")).first()
    mean = good / n if n else 1.0
    prior: Column = F.lit(mean)
    unlabelled = seen.select("host", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("good")).where(F.col("host") != "").distinct()
    posterior = _with_levels(hosts.select("host", "n", "good").unionByName(unlabelled)
                             .groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    for level in LEVELS:
        groups = hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        strength = _strength(groups, mean)
        if level != "host":
            posterior = posterior.join(groups.select(level, F.col("n").alias("level_n"), F.col("good").alias("level_good")), level, "left")
            level_n, level_good = (F.coalesce(c, F.lit(0)) for c in ("level_n", "level_good"))
            share = (level_good + strength * prior) / (level_n + strength)
            posterior = posterior.withColumn(f"{level}_share", share).drop("level_n", "level_good")
            prior = F.col(f"{level}_share")
        else:
            posterior = posterior.withColumn("good_share", (F.col("good") + strength * prior) / (F.col("n") + strength))
            weight = F.col("n") + strength
    deviation = F.sqrt(F.col("good_share") * (1 - F.col("good_share")) / (weight + 1))
    return posterior.select("host", F.col("n").alias("labelled"), "good_share",
                            F.least(F.lit(1.0), F.col("good_share") + BOUND_SDS * deviation).alias("upper_bound"))


def url_verdicts(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES,
                 least_good: float = LEAST_GOOD) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` needs ``page_id`` and ``url``; ``outcomes`` has ``host`` and
    ``outcome``.  A rule decides where one fits; otherwise a page is blocked if
    its host's posterior share of good pages is surely below ``least_good``.
    Pages without a url are allowed.
    """
    judged = (pages.select("page_id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
              .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)))
    known = host_reputation(outcomes, judged)
    blocked = F.coalesce(F.col("upper_bound") < least_good, F.lit(False))
    return judged.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "good_share", "upper_bound")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Url verdicts for all pages; a page's outcome is the quality label of the document taken from it.

    The number in a page's path, as in ``/en/1234.html``, is that document's id.
    """
    pages = read_table(spark, data_dir, "pages")
    document = F.regexp_extract(url_part(F.col("url"), 2), r"^/[a-z]+/(\d{1,18})", 1)
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("outcome"))
    outcomes = pages.select(url_part(F.col("url"), 1).alias("host"), document.try_cast("long").alias("doc_id"))
    return url_verdicts(pages, outcomes.join(labels, "doc_id"))
