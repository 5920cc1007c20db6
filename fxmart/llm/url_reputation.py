"""Filtering pages by what is known of their host.

Explicit rules come first. Where none fits, a host is judged by its labelled pages.
Few labels say little, so a host's rate of bad pages is shrunk towards that of its
registered domain, which is shrunk towards that of its suffix, and that towards the
overall rate. How strongly is estimated from the labels (beta-binomial, by moments).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import materialised

#: Second-level labels that, before a two-letter country code, belong to the public suffix.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    rest = F.coalesce(F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host, such as example.co.uk, and its public suffix, such as co.uk."""
    labels = F.split(host, r"\.")
    long = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL)
    last = [F.substring_index(host, ".", -n) for n in (1, 2, 3)]
    return F.when(long, last[2]).otherwise(last[1]), F.when(long, last[1]).otherwise(last[0])


def _strength(groups: DataFrame) -> float:
    """How many labelled pages a parent's rate is worth to its children, from ``groups(n, bad)``.

    With little spread between children beyond chance the parent counts for much, and the other way round.
    """
    total = groups.agg(F.sum("n"), F.sum("bad"), F.count("*"), F.sum(F.col("n") * F.col("n"))).first()
    n, bad, k, squares = (float(x or 0) for x in total)
    chance = bad / n * (1 - bad / n) if n else 0.0
    if k < 2 or not chance:
        return 1.0
    spread = groups.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.lit(bad / n), 2))).first()[0]
    alike = (spread - chance * (k - 1)) / (chance * (n - squares / n - (k - 1)) or math.inf)
    return min(max(1 / alike - 1, 1.0), 1e4) if alike > 0 else 1e4


def host_reputation(hosts: DataFrame, labelled: DataFrame, z: float = 1.645) -> DataFrame:
    """``(host, bad_rate, bad_at_least)`` for every row of ``hosts(host)``, from ``labelled(host, bad)``.

    ``bad_rate`` is the posterior mean, ``bad_at_least`` lies ``z`` standard deviations
    below it. Hosts, domains and suffixes without labels take what their parent has.
    """
    domain, suffix = registered_domain(F.col("host"))
    by_host = labelled.where("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    by_host = by_host.withColumns({"domain": domain, "suffix": suffix})
    by_domain = by_host.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    by_suffix = by_domain.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = (float(x or 0) for x in by_suffix.agg(F.sum("n"), F.sum("bad")).first())
    mean = F.lit((bad + 1) / (n + 2))
    tree = hosts.withColumns({"domain": domain, "suffix": suffix})
    for level, counts in (("suffix", by_suffix), ("domain", by_domain), ("host", by_host)):
        strength = _strength(counts)
        counted = counts.select(level, F.col("n").alias("level_n"), F.col("bad").alias("level_bad"))
        tree = tree.join(counted, level, "left").fillna(0, ["level_n", "level_bad"])
        weight = F.col("level_n") + F.lit(strength)
        tree = tree.withColumn("bad_rate", (F.col("level_bad") + F.lit(strength) * mean) / weight).withColumn("weight", weight)
        tree = tree.drop("level_n", "level_bad")
        mean = F.col("bad_rate")
    deviation = F.sqrt(mean * (1 - mean) / (F.col("weight") + 1))
    return tree.select("host", "bad_rate", F.greatest(F.lit(0.0), mean - F.lit(z) * deviation).alias("bad_at_least"))


def limit_by_costs(labelled: DataFrame, checked: DataFrame, passed_bad: float, lost_good: float) -> float:
    """The limit for ``bad_at_least`` with the least costly verdicts on the pages of ``checked(host, bad)``.

    Hosts are judged by the other pages, ``labelled(host, bad)``. A bad page that passes costs ``passed_bad``, a good
    one that is blocked ``lost_good``. Limits are whole hundredths; of equally good ones the highest is taken, so where
    reputations tell nothing, or there are no labels, nothing is blocked.
    """
    checked = checked.where("bad is not null")
    known = host_reputation(checked.select("host").distinct(), labelled)
    step = F.ceil(F.col("bad_at_least") * 100).cast("int").alias("step")
    steps = checked.join(known, "host").groupBy(step).agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).collect()

    def cost(limit: int) -> float:
        return sum(lost_good * (r["n"] - r["bad"]) if r["step"] > limit else passed_bad * r["bad"] for r in steps)

    return min(range(101), key=lambda limit: (cost(limit), -limit)) / 100


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: DataFrame, max_bad: float = 0.5) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id`` and ``url``, ``labelled`` has ``host`` and ``bad`` (0 or 1)
    of pages already judged, ``rules`` has ``rule_host``, ``rule_path`` and ``rule_verdict``.
    A rule fits its host and all subdomains if the path starts with the rule's; the
    longest wins. Without a rule a page is blocked if its host's rate of bad pages is
    above ``max_bad`` even at the lower bound. Pages without a host are allowed unless
    the overall rate is that high. Returns ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``bad_rate`` and ``bad_at_least``, one row per input row, repeated rows included.

    Rules and reputations are looked up once per distinct host, and written before pages are
    joined to them, so that Spark can split a host with very many pages.
    """
    host, path = url_parts(F.col("url").cast("string"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = hosts.select("host", F.explode(parents).alias("rule_host")).join(rules, "rule_host")
    fitting = fitting.groupBy("host").agg(
        F.collect_set(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "rule_verdict")).alias("rules")
    )
    known = materialised(host_reputation(hosts, labelled).join(fitting, "host", "left"), "hosts")
    judged = pages.join(known, "host", "left")
    open_rules = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    ranked = F.transform(open_rules, lambda r: F.struct(F.length(r["rule"]).alias("length"), r["rule"].alias("rule"), r["rule_verdict"].alias("verdict")))
    judged = judged.withColumn("best", F.array_max(ranked))
    by_host = F.when(F.col("bad_at_least") > max_bad, "block").otherwise("allow")
    verdict = F.coalesce("best.verdict", by_host).alias("verdict")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict, "bad_rate", "bad_at_least")
