"""URL lists that change over time, applied as of each capture's fetch time.

A list entry says from when on a domain, with everything below it, has an
action such as ``block`` or ``allow``. It holds until the next entry of the
same domain, so dated entries become validity intervals. A capture is judged
by the entry that was active when it was fetched, and of several domains by
the longest (``blog.example.org`` before ``example.org``).

Hosts repeat, and one may own a third of all captures. So the intervals that
concern a host are gathered once for each distinct host, and captures only
look them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def intervals(entries: DataFrame) -> DataFrame:
    """(domain, action, since, until): when each entry holds; ``until`` is null
    for the last one. Of entries of the same moment the alphabetically first
    action holds; entries without a domain, an action or a date are void."""
    entries = (
        entries.where("domain IS NOT NULL AND action IS NOT NULL AND listed_at IS NOT NULL")
        .groupBy(F.lower("domain").alias("domain"), F.col("listed_at").alias("since")).agg(F.min("action").alias("action"))
    )
    return entries.withColumn("until", F.lead("since").over(Window.partitionBy("domain").orderBy("since")))


def _parents(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``action``, ``listed_domain`` and ``listed_at`` of the entry active
    at ``fetched_at`` to every capture; all null where no entry was active, or
    where the capture has no host or time. Rows are neither lost nor doubled."""
    added = ("action", "listed_domain", "listed_at")
    captures = captures.drop(*added).withColumn("_host", host_of(F.col("url")))
    rules = (
        captures.select("_host").where("_host IS NOT NULL").distinct()
        .withColumn("domain", F.explode(_parents(F.col("_host"))))
        .join(intervals(entries), "domain")
        .groupBy("_host").agg(F.collect_list(F.struct(F.length("domain").alias("size"), "domain", "action", "since", "until")).alias("_rules"))
    )
    active = F.filter("_rules", lambda r: (r["since"] <= F.col("fetched_at")) & (r["until"].isNull() | (F.col("fetched_at") < r["until"])))
    return (
        captures.join(rules, "_host", "left").withColumn("_rule", F.array_max(active))
        .withColumns({"action": F.col("_rule.action"), "listed_domain": F.col("_rule.domain"), "listed_at": F.col("_rule.since")})
        .drop("_host", "_rules", "_rule")
    )
