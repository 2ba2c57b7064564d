"""URL filters as a sorted sweep over reversed hosts.

Reversing a host's labels (``blog.example.net`` becomes ``net.example.blog.``) turns "this host
and all its subdomains" into one interval of sorted keys. Intervals of different rules
either nest or lie apart, so a sweep in key order needs only a stack of the rules that are open
at each place. Every rule row carries that stack; each URL takes it from the last rule row
at or before its own key, and keeps those rules that still contain it and whose path fits.

URLs are dealt evenly over sweeps by a hash of the whole URL row, so a host with a third of
all URLs is spread like any other. Each sweep gets a copy of the rule rows, which are sorted and
spilled like other rows and never have to fit in memory. There are only so many sweeps that
all copies together are no more than the URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each closed by a dot, so that a parent's key is a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule host: its ``key`` and the ``stack`` of all rules open there, its own included."""
    keyed = rules.select(
        host_key(F.col("host")).alias("key"),
        F.struct("host", "path", "verdict", host_key(F.col("host")).alias("key")).alias("rule"),
    ).distinct()
    hosts = keyed.select("key").distinct()
    labels = F.split(F.col("key"), r"\.")
    parents = hosts.select(
        F.col("key").alias("at"),
        F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."))
        )).alias("key"),
    )
    return parents.join(keyed, "key").groupBy(F.col("at").alias("key")).agg(F.collect_list("rule").alias("stack"))


def sweep_count(urls: int, rule_hosts: int, partitions: int) -> int:
    """How many sweeps to deal URLs over: enough for all tasks, unless copied rules would outnumber the URLs."""
    return max(1, min(4 * partitions, urls // max(1, rule_hosts)))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """The rule that decides each URL, one row per page row.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with its own; the longest fitting rule wins, on a
    tie the one with the longer host, then the smaller verdict. Returns the id, ``host``,
    ``path``, ``rule`` (host and path, NULL if none fits) and ``verdict`` (``default`` if
    none fits). A NULL URL or one without ``://`` has an empty host and path and fits no rule.
    """
    stacks = rule_stacks(rules)
    sweeps = sweep_count(pages.count(), stacks.count(), int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    url = F.col(url_col)
    urls = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"),
                        F.pmod(F.xxhash64(id_col, url_col), F.lit(sweeps)).alias("sweep"))
    urls = urls.withColumns({"key": host_key(F.col("host")), "is_url": F.lit(True)})
    copies = stacks.select(
        "key", "stack", F.lit(False).alias("is_url"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep")
    )
    order = Window.partitionBy("sweep").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        urls.unionByName(copies, allowMissingColumns=True)
        .withColumn("open", F.last("stack", ignorenulls=True).over(order))
        .where("is_url")
    )
    fitting = F.filter(
        "open", lambda r: F.startswith(F.col("key"), r["key"]) & F.startswith(F.col("path"), r["path"])
    )
    ranked = F.transform(fitting, lambda r: F.struct(
        (-F.length(r["host"]) - F.length(r["path"])).alias("shortness"), (-F.length(r["host"])).alias("host_shortness"),
        r["verdict"].alias("verdict"), F.concat(r["host"], r["path"]).alias("rule"),
    ))
    return swept.withColumn("best", F.array_min(ranked)).select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
