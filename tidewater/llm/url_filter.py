"""URL filtering by rules, and by trust that flows over links between hosts.

A rule decides the pages whose host and path it fits. Other pages follow their host: trust starts at
hosts with allowed pages and flows along links (personalised PageRank); distrust starts at hosts with
blocked pages and flows backwards, to the hosts that link to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import as_record, from_record, settled, working_tables

_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
#: Links of one host that a task gets at most, about, and steps of the search between two writes.
PART_LINKS, STEPS_PER_WRITE = 10_000, 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        own = (host == self.host) | host.endswith(f".{self.host}")
        return own & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Text and verdict of the longest rule that fits, or null; of equal ones, a block wins."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host))
    tries = [F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in ranked]
    return F.coalesce(*tries, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _flows(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Where scores go: the ``share`` that each ``to`` gets of what a host passes on.

    A host's targets are dealt into its ``parts``, so no task gets all links of a hub. In part -1 every
    host has one row for itself, through which it keeps what it has.
    """
    out = links.join(hosts, ["kind", "host"]).select(
        "kind", "host", F.pmod(F.xxhash64("to"), F.col("parts")).cast("int").alias("part"), "to",
        (F.col("links") / F.col("all_links")).alias("share"), F.lit(None).cast("int").alias("parts"))
    own = hosts.select("kind", "host", F.lit(-1).alias("part"), F.col("host").alias("to"), F.lit(0.0).alias("share"), "parts")
    return out.unionByName(own)


def _pass_on(scores: DataFrame, flows: DataFrame, damping: float) -> DataFrame:
    """One step: what reached a host in the last step (``moved``) goes on along its links."""
    last_part = F.when(F.col("moved") > 0, F.col("parts") - 1).otherwise(F.lit(-1))
    sent = scores.select("kind", "host", "score", "moved", F.explode(F.sequence(F.lit(-1), last_part)).alias("part"))
    arrived = F.col("moved") * F.col("share") * damping
    return sent.join(flows, ["kind", "host", "part"]).groupBy("kind", F.col("to").alias("host")).agg(
        F.sum(F.when(F.col("part") < 0, F.col("score")).otherwise(arrived)).alias("score"),
        F.sum(arrived).alias("moved"), F.max("parts").alias("parts"))


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
                max_passes: int | None = None) -> DataFrame:
    """``trust`` and ``distrust`` per host from ``seeds`` (host, trust, distrust).

    ``links`` has one row per pair of hosts (source, target, links). Both flows run in one table, the
    distrust flow over turned links. The search stops once no score grows by more than ``tolerance``
    of itself; a host reached for the first time grows by all of its score, so the flows go on to the last one.
    Scores are written after one step, two more, four more, and from then on every ``STEPS_PER_WRITE``.
    """
    both = links.filter(F.col("source") != F.col("target")).select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "links"),
    )).alias("flow")).select("flow.*")
    given = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "seed")).filter("seed > 0")
    known = (both.select("kind", "host", "links").unionByName(given, allowMissingColumns=True)
             .unionByName(both.select("kind", F.col("to").alias("host")), allowMissingColumns=True))
    hosts = settled(known.groupBy("kind", "host").agg(
        F.sum("links").alias("all_links"), F.ceil(F.count("links") / PART_LINKS).cast("int").alias("parts"),
        (F.coalesce(F.sum("seed"), F.lit(0.0)) * (1 - damping)).alias("seed")), "linked-hosts")
    flows = settled(_flows(both, hosts), "host-links")
    scores = hosts.select("kind", "host", F.col("seed").alias("score"), F.col("seed").alias("moved"), "parts")
    done, steps = 0, 1
    with working_tables(links.sparkSession) as delete_earlier:
        while max_passes is None or done < max_passes:
            steps = steps if max_passes is None else min(steps, max_passes - done)
            for _ in range(steps):
                scores = _pass_on(scores, flows, damping)
            scores = settled(scores, "host-scores")
            delete_earlier()
            if scores.filter(F.col("moved") > F.col("score") * tolerance).isEmpty():
                break
            done, steps = done + steps, min(2 * steps, STEPS_PER_WRITE)
    return scores.filter("score > 0").groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], max_distrust: float = 0.8, url: str = "url",
               html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    ``rules`` is a list that a person maintains; it is compiled into one expression. A page that no
    rule fits is blocked if distrust makes up more than ``max_distrust`` of its host's trust and
    distrust; a host without either is allowed. A host's seeds are the shares of its pages that
    rules allow and block. Null and malformed URLs have an empty host and path and are allowed.
    Null pages have no links. Repeated pages count as often as they occur. No pages give no rows.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rows = as_record(pages, host=host, path=path, decided=longest_rule(rules, host, path))
    decided = pages.select(host.alias("host"), longest_rule(rules, host, path)["verdict"].alias("verdict"))
    seeds = decided.filter("host != ''").groupBy("host").agg(
        F.avg(F.coalesce(F.col("verdict") == "allow", F.lit(False)).cast("int")).alias("trust"),
        F.avg(F.coalesce(F.col("verdict") == "block", F.lit(False)).cast("int")).alias("distrust"))
    found = F.explode(F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1)))
    links = (pages.select(host.alias("source"), found.alias("target")).filter("source != ''")
             .withColumn("target", F.translate("target", _UPPER, _LOWER))
             .groupBy("source", "target").agg(F.count("*").alias("links")))
    scores = host_scores(seeds, links)
    judged = rows.join(scores.select(F.col("host").alias("scored"), "trust", "distrust"),
                       F.col("host") == F.col("scored"), "left")
    by_host = F.when(F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return from_record(judged, host=F.col("host"), path=F.col("path"), rule=F.col("decided.rule"),
                       verdict=F.coalesce(F.col("decided.verdict"), by_host))
