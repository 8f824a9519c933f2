"""API request windows.

One request per business, windowed feed and day, with the window bounds
formatted the way the API expects: the day followed by
``T00:00:00.000<offset>`` and ``T23:59:59.000<offset>``. The employee feed has
no window and is not listed. ``windows_to_refetch`` lists those that are still
missing after landing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import DEFAULT, Settings
from ledgerline.sources.landed import counted_page_summaries
from ledgerline.specs import WINDOWED_FEEDS


def extract_windows(businesses: DataFrame, first: dt.date, last: dt.date,
                    s: Settings = DEFAULT, feeds: tuple[str, ...] = WINDOWED_FEEDS) -> DataFrame:
    """Requests needed for ``first``..``last`` inclusive; empty when last < first."""
    if last < first:
        days = F.array().cast("array<date>")
    else:
        days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    per_feed = businesses.select(
        F.col("external_id").alias("business_id"),
        F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"),
    )
    rows = per_feed.select("business_id", "feed", F.explode(days).alias("request_date"))
    day = F.date_format("request_date", "yyyy-MM-dd")
    return rows.select(
        "business_id", "feed", "request_date",
        F.concat(day, F.lit("T00:00:00.000" + s.window_offset)).alias("window_start"),
        F.concat(day, F.lit("T23:59:59.000" + s.window_offset)).alias("window_end"),
    )


def windows_to_refetch(api: DataFrame, businesses: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Windows within the landed days that no accepted request covers, to be requested again.

    ``attempts`` counts the requests that failed, 0 for a window that never
    landed; ``last_fetched`` is when the last of their pages came. A window is
    covered by any accepted request, also by one without documents. No pages at all
    give no windows.
    """
    first, last = api.agg(F.min("extract_date"), F.max("extract_date")).first()
    day = dt.date.today()
    wanted = extract_windows(businesses, first or day, last or day - dt.timedelta(days=1), s)
    key = ["business_id", "feed", "request_date"]
    window = ["business_id", "feed", F.col("extract_date").alias("request_date")]
    covered = counted_page_summaries(api).where("accepted").select(*window).distinct()
    tried = api.groupBy(*window).agg(F.countDistinct("request_id").alias("attempts"), F.max("fetched_at").alias("last_fetched"))
    return wanted.join(covered, key, "left_anti").join(tried, key, "left").withColumn(
        "attempts", F.coalesce("attempts", F.lit(0).cast("bigint")))
