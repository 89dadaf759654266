"""Resolving "not modified" revisits of a web archive to the full responses they confirm.

A revisit record holds no body: the server said that the copy the crawler had is current.
Each revisit is joined as of its time to the latest earlier full response of the same
canonical URL. If the validators agree, it takes over that response's body and headers,
updated by those headers that a "not modified" answer may change.

The search runs in two steps, so that one very common URL is not one task: within each day
of a URL, and over one carried response per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers a 304 answer may update in the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no default port, no fragment, sorted query, a path at least."""
    parts = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    scheme, host, path, query = (F.regexp_extract(url, parts, i) for i in (1, 2, 3, 4))
    host = F.regexp_replace(F.lower(host), ":(80|443)?$", "")
    query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    built = F.concat(F.lower(scheme), F.lit("://"), host, F.when(path == "", "/").otherwise(path),
                     F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(scheme == "", F.trim(url)).otherwise(built)


def _etag(headers: Column) -> Column:
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, refers_to, outcome, headers, body_id.

    ``records`` has record_id, url, captured_at (timestamp), status (200, 304, ...), headers
    (map with lower-case names) and body_id. Outcomes: ``resolved``; ``changed`` when the entity
    tags differ, or without tags the modification dates; ``unchecked`` when they share no
    validator; ``missing`` without an earlier response. Only resolved revisits get a body_id and
    merged headers, others keep their own headers. Null urls or times are ``missing``. Of
    responses at one time the largest record_id counts as latest; a response at the revisit's
    own time is not earlier. Other columns are ignored.
    """
    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    rows = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status",
        headers.alias("headers"), "body_id", F.to_date("captured_at").alias("day"))
    full = F.when((F.col("status") == 200) & F.col("url").isNotNull() & F.col("captured_at").isNotNull(),
                  F.struct("captured_at", "record_id", "headers", "body_id"))
    rows = rows.withColumn("full", full)
    # Times in microseconds: the frame ends right before the revisit's own time.
    time = F.unix_micros("captured_at")
    within = Window.partitionBy("url", "day").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    order = F.struct("captured_at", "record_id")
    revisits = rows.withColumn("same_day", F.max_by("full", F.when(F.col("full").isNotNull(), order)).over(within))
    days = rows.groupBy("url", "day").agg(F.max_by("full", F.when(F.col("full").isNotNull(), order)).alias("last"))
    before = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("url", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    joined = (revisits.where("status = 304").join(carried, ["url", "day"], "left")
              .withColumn("source", F.coalesce("same_day", "carried")))
    own, old = F.col("headers"), F.col("source.headers")
    by_tag, by_date = _etag(own) == _etag(old), own["last-modified"] == old["last-modified"]
    same = F.coalesce(by_tag, by_date)
    outcome = (F.when(F.col("source").isNull(), "missing").when(same.isNull(), "unchecked")
               .when(same, "resolved").otherwise("changed"))
    fresh = F.map_filter(own, lambda k, v: k.isin(*PERMITTED_HEADERS))
    kept = F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(fresh), k))
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", F.col("source.record_id").alias("refers_to"), "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, fresh)).otherwise(own).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("source.body_id")).alias("body_id"))
