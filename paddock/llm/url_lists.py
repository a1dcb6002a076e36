"""URL filters that change over time.

A blocklist is kept as dated entries: from a day on, a host or URL prefix is
blocked, or released again. Entries of one rule become validity intervals, and
each capture is judged by the entries that were active when it was fetched. A
later change of the list thus never alters the verdict on an earlier capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.exchange import marked

BLOCK, RELEASE = "block", "release"


def url_rules(url: Column) -> Column:
    """The rules that could cover a URL, as texts: its host, each parent domain
    and the host with each leading part of the path. Scheme, port, query and
    letter case of the host do not matter. NULL or unreadable URLs have none."""
    host = F.lower(F.regexp_extract(url, r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    steps = F.filter(F.split(F.regexp_extract(url, r"^[^:]+://[^/?#]*([^?#]*)", 1), "/"), lambda s: s != "")
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, -k, k), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)),
                        lambda k: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, k), "/")))
    own = F.array_union(parents, F.when(F.size(steps) > 0, paths).otherwise(F.array()))
    return F.when(host != "", own).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``rule, action, valid_from, valid_to`` from dated ``entries`` (``rule``,
    ``action``, ``listed_at``). An entry holds until the rule's next one, the
    last without end (NULL). Of entries at one time, a block wins; rows with a
    NULL field are left out. Letter case matters only in a rule's path."""
    host = F.regexp_extract("rule", "^[^/]*", 0)
    rule = F.concat(F.lower(host), F.substr("rule", F.length(host) + 1))
    once = (entries.where(F.col("rule").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin(BLOCK, RELEASE))
                   .groupBy(rule.alias("rule"), "listed_at").agg(F.min("action").alias("action")))
    following = F.lead("listed_at").over(Window.partitionBy("rule").orderBy("listed_at"))
    return once.select("rule", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Per capture (``page_id``, ``url``, ``fetched_at``): ``blocked``, and the
    ``rule`` and ``listed_at`` that decided.

    The longest active rule decides, so a released path overrides its blocked
    host. Captures with no active rule, URL or fetch time are not blocked. The
    verdict depends on URL and time alone, so repeated ids do no harm.

    Only rules that the list may name are looked up: top-level domains, which
    millions of captures share, hardly ever move.
    """
    held = validity_intervals(entries)
    asked = captures.select("page_id", "url", "fetched_at")
    keyed = asked.select("url", "fetched_at", F.explode(url_rules(F.col("url"))).alias("rule"))
    keyed = marked(keyed, held, "rule").where("_maybe")
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    decided = (keyed.join(held, "rule").where(active)
                    .groupBy("url", "fetched_at")
                    .agg(F.max(F.struct(F.length("rule"), "rule", "action", "valid_from")).alias("_d")))
    return (asked.join(decided, ["url", "fetched_at"], "left")
                 .select("page_id", "url", "fetched_at", F.coalesce(F.col("_d.action") == BLOCK, F.lit(False)).alias("blocked"),
                         F.col("_d.rule").alias("rule"), F.col("_d.valid_from").alias("listed_at")))
