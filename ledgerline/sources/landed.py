"""Landed API pages: counting, acceptance and documents.

A landed page row is ``(request_id, business_id, feed, extract_date, page,
http_status, fetched_at, payload)``. A request is one API call sequence for
one business, feed and day.

* Stored copies of a page (same ``request_id`` and ``page``) count once.
* A paginated feed's counted pages run in page order up to and including the
  first empty JSON array; other feeds count page 1 only.
* A request is rejected when any counted page has a status other than 200 or
  a body that is not a JSON array. Rejected requests load nothing.

The decision per request is made on small per-page summaries (no payload), so
only those rows are grouped by ``request_id``; the payload itself is shuffled
once, on ``(request_id, page)``, to drop stored copies, which keeps a busy
business's large request spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.specs import PAGINATED_FEEDS

PAGE_KEYS = ["request_id", "page"]
# Pages up to this size are surely parsed as one variant, whose binary form can be larger than the text.
VARIANT_BYTES = 16 << 20
REQUEST_COLUMNS = ["request_id", "business_id", "feed", "extract_date"]


def page_array(payload: Column) -> Column:
    """The body as an array of variants, NULL unless it is one JSON array and nothing else.

    A variant holds 128 MiB at most. A longer page is split into its documents
    first, and each is parsed by itself; a single document above that size fails
    the job instead of being lost.
    """
    # The page is parsed in a list that ends with the page's hash, so that nothing can follow its array unnoticed.
    end = F.xxhash64(payload).cast("string")
    closed = F.concat(F.lit("["), payload, F.lit(',"'), end, F.lit('"]'))
    get = F.try_variant_get
    # One element, so that the text is parsed once for all that is asked of it.
    whole = F.transform(F.array(F.try_parse_json(closed)), lambda v: F.when(
        (get(v, "$[1]", "string") == end) & get(v, "$[2]", "variant").isNull(), get(v, "$[0]", "array<variant>")))[0]
    parts = F.transform(F.array(F.from_json(closed, "array<string>")), lambda a: F.when(
        (F.size(a) == 2) & (a[1] == end) & a[0].startswith("["), F.from_json(a[0], "array<string>")))[0]
    documents = F.transform(parts, lambda d: F.parse_json(F.coalesce(d, F.lit("null"))))
    return F.coalesce(whole, F.when(F.octet_length(payload) > VARIANT_BYTES, documents))


def _accept_repeated_keys(pages: DataFrame) -> None:
    """Let the session parse objects that repeat a key (the last value counts), as JSON allows.

    Pages are parsed when a result is read, so the setting stays on in the caller's session.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def unique_pages(api: DataFrame) -> DataFrame:
    """One row per stored page; copies of ``(request_id, page)`` are identical."""
    return api.dropDuplicates(PAGE_KEYS)


def with_documents(pages: DataFrame) -> DataFrame:
    """Pages with the array ``docs`` in place of their payload."""
    _accept_repeated_keys(pages)
    return pages.withColumn("docs", page_array(F.col("payload"))).drop("payload")


def parsed_pages(api: DataFrame) -> DataFrame:
    """Every stored page once, with the array ``docs`` in place of its payload.

    A load that asks several things of its pages persists these and passes them
    on as ``api``; every function here takes them instead of stored pages.
    """
    return with_documents(unique_pages(api))


def page_summaries(pages: DataFrame) -> DataFrame:
    """Small per-page facts: status, whether the body is an array, its length."""
    _accept_repeated_keys(pages)
    docs = F.col("docs") if "docs" in pages.columns else page_array(F.col("payload"))
    return pages.select(
        *REQUEST_COLUMNS, "page", "http_status", "fetched_at",
        docs.isNotNull().alias("is_array"),
        F.size(docs).alias("n_docs"),
    )


def counted_page_summaries(api: DataFrame, paginated: Sequence[str] = PAGINATED_FEEDS) -> DataFrame:
    """Per-page facts of counted pages, with the request's verdict.

    The body is parsed where the page is stored and only the small summary
    rows move: they are clustered once by ``request_id``, which serves the
    copy removal and both per-request windows. Adds ``first_empty`` (first
    empty array of a paginated request), ``reason`` (``status``, ``body`` or
    NULL) and ``accepted``. ``paginated`` names the feeds that come in several pages.
    """
    from pyspark.sql import Window

    info = page_summaries(api).repartition("request_id").dropDuplicates(PAGE_KEYS)
    per_request = Window.partitionBy("request_id")
    empty = F.col("is_array") & (F.col("n_docs") == 0)
    with_first = info.withColumn("first_empty", F.min(F.when(empty, F.col("page"))).over(per_request))
    counted = with_first.where(
        F.when(F.col("feed").isin(*paginated), F.col("first_empty").isNull() | (F.col("page") <= F.col("first_empty")))
        .otherwise(F.col("page") == 1)
    )
    bad_status = F.max((F.col("http_status") != 200).cast("int")).over(per_request)
    bad_body = F.max((~F.col("is_array")).cast("int")).over(per_request)
    reason = F.when(bad_status == 1, F.lit("status")).when(bad_body == 1, F.lit("body"))
    return counted.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def accepted_windows(api: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``(extract_date, load_business_id)`` of every accepted request (small)."""
    counted = counted if counted is not None else counted_page_summaries(api)
    return (
        counted.where("accepted")
        .select("extract_date", F.col("business_id").alias("load_business_id")).distinct()
    )


def accepted_pages(api: DataFrame, feeds: list[str] | None = None,
                   counted: DataFrame | None = None) -> DataFrame:
    """Counted pages of accepted requests, one row each, with the parsed array.

    The payload is shuffled once, on ``(request_id, page)``, to drop stored
    copies; the accepted page keys (small) are joined to it on the same keys.
    ``counted`` may pass precomputed ``counted_page_summaries`` of ``api``.
    """
    if feeds is not None:
        api = api.where(F.col("feed").isin(*feeds))
    counted = counted if counted is not None else counted_page_summaries(api)
    if feeds is not None:
        counted = counted.where(F.col("feed").isin(*feeds))
    ok = counted.where("accepted").select(*PAGE_KEYS)
    pages = api if "docs" in api.columns else parsed_pages(api)
    kept = pages.join(ok, PAGE_KEYS, "left_semi")
    return kept.select(*REQUEST_COLUMNS, "page", "fetched_at", "docs")


def landed_documents(api: DataFrame, feeds: list[str] | None = None,
                     counted: DataFrame | None = None) -> DataFrame:
    """One row per document of each counted page of accepted requests.

    ``position`` is the 1-based index in the page's array and ``doc`` the
    document as a variant.
    """
    pages = accepted_pages(api, feeds, counted)
    return pages.select(
        *REQUEST_COLUMNS, "page", "fetched_at", F.posexplode("docs").alias("pos", "doc")
    ).withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


def read_landed_pages(api: DataFrame) -> DataFrame:
    """Documents as JSON text: request, business, feed, date, page, position."""
    return landed_documents(api).select(
        *REQUEST_COLUMNS, "page", "position", F.to_json("doc").alias("document")
    )


def rejected_requests(api: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """One row per rejected request with its reason and stored page count."""
    counted = counted if counted is not None else counted_page_summaries(api)
    bad = (
        counted
        .where(~F.col("accepted"))
        .select(*REQUEST_COLUMNS, "reason")
        .dropDuplicates(["request_id"])
    )
    stored = api.groupBy("request_id").agg(F.countDistinct("page").alias("stored_pages"))
    return bad.join(stored, "request_id").select(*REQUEST_COLUMNS, "reason", "stored_pages")


def load_row_counts(api: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Documents, checks and line items carried by each counted accepted page.

    Counted per page with array functions on the parsed body, so no extra
    grouping or join is needed; missing or null arrays count 0.
    """
    def n_array(v: Column, path: str) -> Column:
        return F.coalesce(F.size(F.try_variant_get(v, path, "array<variant>")), F.lit(0))

    def checks_of(doc: Column) -> Column:
        return F.coalesce(F.try_variant_get(doc, "$.checks", "array<variant>"),
                          F.array().cast("array<variant>"))

    pages = accepted_pages(api, counted=counted)
    is_orders = F.col("feed").isin(*PAGINATED_FEEDS)
    checks = F.aggregate("docs", F.lit(0), lambda acc, d: acc + n_array(d, "$.checks"))
    selections = F.aggregate(
        "docs", F.lit(0),
        lambda acc, d: acc + F.aggregate(checks_of(d), F.lit(0),
                                         lambda a2, c: a2 + n_array(c, "$.selections")),
    )
    return pages.select(
        "request_id", "page", "business_id", "feed", "extract_date",
        F.size("docs").cast("bigint").alias("documents"),
        F.when(is_orders, checks).otherwise(0).cast("bigint").alias("checks"),
        F.when(is_orders, selections).otherwise(0).cast("bigint").alias("selections"),
    )


def stream_verdicts(summaries: DataFrame) -> DataFrame:
    """Request verdicts while pages may still be missing.

    ``summaries`` are ``page_summaries`` of every page seen so far. A page is
    in the request's *prefix* when pages 1..p have all arrived. A paginated
    request is complete once its prefix reaches an empty page; a bad page in
    the prefix (before any empty page) rejects it at once, whatever arrives
    later. Other feeds are decided by page 1. Returns one row per request with
    ``state`` in ``accepted``, ``rejected`` or ``incomplete`` and
    ``first_empty``.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("request_id").orderBy("page")
    bad = (F.col("http_status") != 200) | ~F.col("is_array")
    empty = F.col("is_array") & (F.col("n_docs") == 0)
    s = summaries.withColumn("in_prefix", F.row_number().over(w) == F.col("page"))
    per = s.groupBy(*REQUEST_COLUMNS).agg(
        F.min(F.when(F.col("in_prefix") & empty, F.col("page"))).alias("first_empty"),
        F.min(F.when(F.col("in_prefix") & bad, F.col("page"))).alias("first_bad"),
        F.max(F.when(F.col("page") == 1, bad.cast("int"))).alias("page1_bad"),
        F.max(F.when(F.col("page") == 1, F.lit(1))).alias("has_page1"),
    )
    paginated = F.col("feed").isin(*PAGINATED_FEEDS)
    fe, fb = F.col("first_empty"), F.col("first_bad")
    paged_state = (
        F.when(fb.isNotNull() & (fe.isNull() | (fb < fe)), F.lit("rejected"))
        .when(fe.isNotNull(), F.lit("accepted"))
        .otherwise(F.lit("incomplete"))
    )
    single_state = (
        F.when(F.col("has_page1").isNull(), F.lit("incomplete"))
        .when(F.col("page1_bad") == 1, F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return per.select(
        *REQUEST_COLUMNS, "first_empty",
        F.when(paginated, paged_state).otherwise(single_state).alias("state"),
    )


def documents_of_accepted(pages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents of the counted pages of requests whose verdict is accepted."""
    ok = verdicts.where(F.col("state") == "accepted").select("request_id", "feed", "first_empty")
    counted = pages.join(ok, ["request_id", "feed"]).where(
        F.when(F.col("feed").isin(*PAGINATED_FEEDS), F.col("page") <= F.col("first_empty"))
        .otherwise(F.col("page") == 1)
    )
    parsed = counted.select(*REQUEST_COLUMNS, "page", "fetched_at", page_array(F.col("payload")).alias("docs"))
    return parsed.select(
        *REQUEST_COLUMNS, "page", "fetched_at", F.posexplode("docs").alias("pos", "doc")
    ).withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")
