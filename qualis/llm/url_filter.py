"""URL filtering: explicit rules first, then trust that spreads over the link graph of hosts.

A rule names a domain and the start of a path and allows or blocks what it
fits; the longest fitting rule decides. Urls without a rule are judged by their
host. Trust starts at the hosts of allowed pages and flows along links
(personalised PageRank); distrust starts at the hosts of blocked pages and
flows against them, since who links to a blocked site is suspect. A host is
blocked when it holds more distrust than trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.session import write_once

DAMPING = 0.85
TOLERANCE = 1e-4
# Targets of absolute links; relative ones stay on their host and carry no trust elsewhere.
LINK = r"(?i)href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a domain with all its subdomains, where the path starts with ``path``."""

    verdict: str
    domain: str
    path: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    def fits(r: Rule) -> Column:
        return ((host == r.domain) | host.endswith("." + r.domain)) & path.startswith(r.path)

    by_length = sorted(rules, key=lambda r: -len(r.domain + r.path))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.domain + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in by_length], F.lit(None))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links): absolute links between different hosts, counted."""
    found = pages.select(url_host(F.col("url")).alias("source"),
                         F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    return (found.select("source", _lower(F.col("target")).alias("target")).where("source <> '' AND source <> target")
                 .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def host_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING,
               tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of every host that a seed reaches.

    ``seeds`` holds (host, trust, distrust), ``links`` (source, target, links).
    Each step a host passes on the ``damping`` share of its trust to the hosts
    that it links to, and of its distrust to the hosts that link to it, split by
    the number of links. Ends when a step moves less than ``tolerance`` of the
    seeds' weight. Every step is written to the shared folder.
    """
    sent = links.groupBy("source").agg(F.sum("links").alias("sent"))
    received = links.groupBy("target").agg(F.sum("links").alias("received"))
    none = F.lit(0.0)
    flows = write_once(
        links.join(sent, "source").select(F.col("source").alias("host"), F.col("target").alias("to"),
                                          (F.col("links") / F.col("sent")).alias("trust_share"), none.alias("distrust_share"))
        .unionByName(links.join(received, "target").select(
            F.col("target").alias("host"), F.col("source").alias("to"),
            none.alias("trust_share"), (F.col("links") / F.col("received")).alias("distrust_share"))), "flows")
    base = seeds.select("host", F.col("trust").cast("double") * (1 - damping), F.col("distrust").cast("double") * (1 - damping))
    base = write_once(base.toDF("host", "trust", "distrust"), "seeds")
    scores, total = base, base.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 0.0
    reached = total
    while True:
        passed = scores.join(flows, "host").select(
            F.col("to").alias("host"), (damping * F.col("trust") * F.col("trust_share")).alias("trust"),
            (damping * F.col("distrust") * F.col("distrust_share")).alias("distrust"))
        scores = write_once(base.unionByName(passed).groupBy("host").agg(
            F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")), "trust")
        now = scores.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 0.0
        if now - reached <= tolerance * total:  # scores only grow from step to step
            return scores
        reached = now


def judge_urls(pages: DataFrame, rules: Sequence[Rule], max_distrust: float = 0.5) -> DataFrame:
    """One row per page: its host, path, the rule that fits it, and the verdict.

    Reads ``page_id``, ``url`` and ``html``. Without a fitting rule, the page is
    blocked if distrust makes up more than ``max_distrust`` of its host's trust
    and distrust; a host that no seed reaches is allowed. A null url, or one
    without ``://``, has an empty host and path and is allowed.

    Returns page_id, host, path, rule (null if none fits), verdict.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = write_once(parts.withColumn("fit", _fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fit.rule", "fit.verdict"), "ruled")
    seeds = ruled.where("verdict IS NOT NULL").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("trust"), F.count_if(F.col("verdict") == "block").alias("distrust"))
    hosts = host_trust(seeds, write_once(host_links(pages), "host_links")).select(
        F.col("host").alias("judged"),
        F.when(F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust")), "block").otherwise("allow").alias("own"))
    return ruled.join(hosts, ruled["host"] == hosts["judged"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "own", F.lit("allow")).alias("verdict"))
