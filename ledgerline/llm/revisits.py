"""Resolving "not modified" captures in web archives.

A crawler that revisits a page and gets "304 Not Modified" stores no body. Such
a capture is completed from the latest earlier full response for the same
canonical URL: its validators are checked, its body is taken over, and its
headers are updated with those that the 304 may change.

The as-of join runs on narrow rows in two steps, so that a URL with very many
captures is not ordered in one task: within days, and over the last full
response of each earlier day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Headers that describe the stored body or one connection: a 304 never changes them.
KEPT_HEADERS = (
    "content-length", "content-encoding", "content-type", "content-range", "transfer-encoding", "connection",
    "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer", "upgrade",
)


def canonical_url(url: Column | str) -> Column:
    """Scheme-less URL: lower-case host without ``www.`` and default port, no fragment, no trailing slash."""
    text = F.regexp_replace(F.trim(F.col(url) if isinstance(url, str) else url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(text, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_replace(text, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*", "")
    return F.concat(host, F.regexp_replace(rest, r"/+(?=\?|$)", ""))


def header(headers: Column | str, name: str) -> Column:
    """The first value of a header (array of ``name``, ``value``), or NULL."""
    values = F.filter(headers, lambda h: F.lower(h["name"]) == name)
    return F.trim(F.get(values, F.lit(0))["value"])


def _validator(headers: str) -> Column:
    return F.struct(F.regexp_replace(header(headers, "etag"), "^W/", "").alias("etag"),
                    header(headers, "last-modified").alias("modified"))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, with those of the 304 in place of or added to them where permitted."""
    allowed = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(*KEPT_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every "not modified" capture with ``outcome``, ``response_id``, ``headers`` and ``body``.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``status``, ``headers`` (array of
    ``name``, ``value``) and ``body``. A full response has status 200 and a body.
    ``outcome`` is

    * ``resolved``: the ETag is that of the response or, without an ETag on both
      sides, Last-Modified is; a 304 without validators confirms what was stored;
    * ``changed``: a validator differs, so the stored body is not the confirmed one;
    * ``missing``: there is no earlier full response, or URL or time is NULL.

    Only resolved captures get headers and a body. Of responses at the same
    time the one with the largest id counts; a response at the revisit's own time
    is not earlier.
    """
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    slim = captures.where(full | (F.col("status") == 304)).select(
        "capture_id", canonical_url("url").alias("page"), F.col("captured_at").alias("at"), F.to_date("captured_at").alias("day"),
        F.when(full, F.struct(F.col("captured_at").alias("at"), F.col("capture_id").alias("id"),
                              _validator("headers").alias("mark"))).alias("response"),
        _validator("headers").alias("mark"))
    dated = slim.where("page IS NOT NULL AND at IS NOT NULL")
    # "max" of a struct orders by time, then id.
    last_of_day = dated.where("response IS NOT NULL").groupBy("page", "day").agg(F.max("response").alias("last"))
    days = dated.select("page", "day").distinct().join(last_of_day, ["page", "day"], "left")
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("page", "day", F.max("last").over(before).alias("carried"))
    # One row for each time, so that responses at the revisit's own time stay out.
    by_time = dated.groupBy("page", "day", "at").agg(F.max("response").alias("response"))
    previous = by_time.select("page", "day", "at", F.max("response").over(
        Window.partitionBy("page", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)).alias("today"))
    asked = dated.where("response IS NULL").join(previous, ["page", "day", "at"]).join(carried, ["page", "day"])
    matched = asked.select("capture_id", F.coalesce("today", "carried").alias("found"), "mark")
    both_tags = F.col("found.mark.etag").isNotNull() & F.col("mark.etag").isNotNull()
    differs = F.when(both_tags, F.col("found.mark.etag") != F.col("mark.etag")).otherwise(
        F.coalesce(F.col("found.mark.modified") != F.col("mark.modified"), F.lit(False)))
    judged = matched.select("capture_id", F.col("found.id").alias("response_id"), F.when(
        F.col("found").isNull(), "missing").when(differs, "changed").otherwise("resolved").alias("outcome")).distinct()
    stored = captures.where(full).select(F.col("capture_id").alias("stored_id"), F.col("headers").alias("stored"), F.col("body").alias("stored_body")
                                         ).dropDuplicates(["stored_id"])
    return captures.where("status = 304").select("capture_id", "url", "captured_at", F.col("headers").alias("fresh")).join(
        judged, "capture_id", "left").join(
        stored, (F.col("response_id") == F.col("stored_id")) & (F.col("outcome") == "resolved"), "left").select(
        "capture_id", "url", "captured_at", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "response_id",
        F.when(F.col("stored_id").isNotNull(), merged_headers(F.col("stored"), F.coalesce("fresh", F.array().cast(
            "array<struct<name:string,value:string>>")))).alias("headers"),
        F.col("stored_body").alias("body"))
