"""Allow and block rules for urls, matched by a sorted sweep over reversed host names.

A host's key lists its labels from the right, each followed by a dot:
``www.example.net`` becomes ``net.example.www.``.  All hosts under
``example.net`` then lie in one interval of keys, and the intervals of different
rules are either apart or nested.  Sweeping the sorted keys, a rule's start adds
its paths to those of the rules around it and its end takes them away, so the last
such event before a host holds every rule that fits it.  The sweep runs over the
different hosts only, in one task for each range of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def host_key(host: Column) -> Column:
    """The host's labels from the right, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _events(rules: DataFrame) -> DataFrame:
    """(key, active): where the rules in force change along the sorted host keys, and which hold from there on."""
    known = rules.where("host != '' and path is not null and verdict is not null").distinct()
    named = known.select(host_key(F.col("host")).alias("own"), F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("rule"))
    labels = F.split("own", r"\.")
    around = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    held = named.select("own").distinct().select("own", F.explode(around).alias("outer"))
    active = held.join(named.select(F.col("own").alias("outer"), "rule"), "outer").groupBy("own").agg(
        F.collect_list("rule").alias("inside"), F.collect_list(F.when(F.col("outer") != F.col("own"), F.col("rule"))).alias("outside")
    )
    # The character after the dot ends the interval of all keys that begin with the rule's.
    end = F.concat(F.expr("left(own, length(own) - 1)"), F.lit("/"))
    return active.select(F.col("own").alias("key"), F.col("inside").alias("active")).union(active.select(end, "outside"))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, active) for the different ``hosts``: every rule whose host is theirs or a parent of theirs."""
    named = hosts.select("host", host_key(F.col("host")).alias("key"), F.lit(None).alias("active"))
    events = _events(rules).select(F.lit(None).cast("string").alias("host"), "key", "active")
    swept = materialize(events.unionByName(named).repartitionByRange("key")).withColumn("part", F.spark_partition_id())
    ends = swept.groupBy("part").agg(F.max_by("active", F.when(F.col("active").isNotNull(), F.col("key"))).alias("last"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # A host's own key follows the start of a rule for the very same host.
    sweep = Window.partitionBy("part").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = swept.withColumn("active", F.last("active", ignorenulls=True).over(sweep)).join(carried, "part")
    return latest.where("host is not null").select("host", F.coalesce("active", "carried").alias("active"))


def judged_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) of every row.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains if the url's path starts with its path; of several, the longest
    rule counts, and of equally long ones the last in text order.  A url that no
    rule fits gets ``default`` and a null rule.  Rules with an empty host or a
    null field are ignored.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    fitting = F.array_max(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])))
    found = parts.join(rules_by_host(parts.select("host").distinct(), rules), "host", "left").withColumn("best", fitting)
    return found.select(id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
