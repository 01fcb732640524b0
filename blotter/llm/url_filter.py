"""Filter captured pages by block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals in which a domain was listed.

    ``entries`` has ``list``, ``domain``, ``listed`` (true when the domain
    enters the list, false when it leaves) and ``since``, the first day on
    which this holds.  Returns ``list``, ``domain``, ``valid_from`` and
    ``valid_to`` (exclusive; null while the domain is still listed).  Of
    entries for one day, leaving the list counts.  Repeated entries change
    nothing, and entries with a null field are left out.
    """
    days = (entries.dropna(subset=["list", "domain", "listed", "since"])
            .groupBy("list", F.lower("domain").alias("domain"), "since").agg(F.min("listed").alias("listed")))
    turn = Window.partitionBy("list", "domain").orderBy("since")
    changes = days.withColumn("was", F.coalesce(F.lag("listed").over(turn), F.lit(False))).where("listed <> was")
    return (changes.withColumn("valid_to", F.lead("since").over(turn)).where("listed")
            .select("list", "domain", F.col("since").alias("valid_from"), "valid_to"))


def url_host(url: Column) -> Column:
    """Host of an absolute URL in lower case, without port or credentials; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.when(host != "", host)


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Tell for every capture which lists held its host, or a domain above it, when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  Returns a row per
    capture: ``page_id``, ``url``, ``fetched_on``, ``lists`` (sorted, empty if
    none) and ``blocked``.  A capture without a host or fetch time is on no
    list.  Repeated captures are answered alike.

    Lists change by the day, so each host is looked up once for each day on
    which it was fetched, however many of its pages were.
    """
    asked = captures.select("page_id", "url", F.to_date("fetched_at").alias("fetched_on"),
                            url_host(F.col("url")).alias("host"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    days = (asked.dropna(subset=["host", "fetched_on"]).select("host", "fetched_on").distinct()
            .withColumn("domain", F.explode(domains)))
    active = (F.col("fetched_on") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to")))
    listed = (days.join(validity_intervals(entries), "domain").where(active)
              .groupBy("host", "fetched_on").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return asked.join(listed, ["host", "fetched_on"], "left").select(
        "page_id", "url", "fetched_on", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))


BLOCKED_CAPTURES_SQL = """
WITH days AS (
    SELECT list, lower(domain) AS domain, since, bool_and(listed) AS listed
    FROM entries
    WHERE list IS NOT NULL AND domain IS NOT NULL AND listed IS NOT NULL AND since IS NOT NULL
    GROUP BY ALL
), asked AS (
    SELECT page_id, url, CAST(fetched_at AS DATE) AS fetched_on,
           nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:@]+)', 1)), '') AS host
    FROM captures
)
SELECT page_id, url, fetched_on, coalesce((
    SELECT list_sort(list(last.list)) FROM (
        SELECT d.list, d.domain, arg_max(d.listed, d.since) AS listed
        FROM days d
        WHERE d.since <= fetched_on AND (host = d.domain OR ends_with(host, '.' || d.domain))
        GROUP BY d.list, d.domain
    ) last WHERE last.listed
), []) AS lists
FROM asked
"""
