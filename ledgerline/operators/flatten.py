"""Nested JSON documents to staging rows.

Documents arrive as variants (parsed once per page). A ``TableSpec`` compiles
to one ``select``:

* a listed column takes the document's value of the same name; a missing
  key, JSON null, object or array gives NULL, and unlisted keys are dropped;
* the table's key comes from ``guid``;
* reference columns take ``<object>.guid``, NULL when the object is missing,
  null, empty or has no guid;
* timestamps keep the wall-clock digits of their ISO text, business dates
  accept ``yyyyMMdd`` or ISO dates, numbers and booleans keep their JSON
  values;
* top-level rows are stamped with the page's business and its name and
  address from the business table (a small reference table, which Spark
  broadcasts by its measured size).

Orders split into three tables over one parsed frame: the order row, one row
per check (``explode`` of ``checks``) and one row per line item (``explode``
of each check's ``selections``). A child's own ``order_id`` or ``check_id``
key wins over the parent's, even when it is JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import business_date, wall_clock
from ledgerline.specs import (
    EMPLOYEE,
    ORDER_CHECK_SELECTIONS,
    ORDER_CHECKS,
    POS_ORDERS,
    STAMP_COLUMNS,
    TIME_ENTRIES,
    TableSpec,
)


def field(v: Column, name: str) -> Column:
    """The variant at key ``name`` (SQL NULL when the key is absent)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def has_key(v: Column, name: str) -> Column:
    """The key is present, even if its value is JSON null."""
    return field(v, name).isNotNull()


def is_scalar(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))


def scalar_text(v: Column) -> Column:
    """A scalar variant as text; objects, arrays and nulls give NULL."""
    return F.when(is_scalar(v), F.try_variant_get(v, "$", "string"))


def value(v: Column, name: str, spark_type: str) -> Column:
    """Typed value of key ``name``; non-scalars give NULL."""
    f = field(v, name)
    if spark_type == "string":
        return scalar_text(f)
    if spark_type == "timestamp_ntz":
        return wall_clock(scalar_text(f))
    if spark_type == "date":
        return business_date(scalar_text(f))
    return F.when(is_scalar(f), F.try_variant_get(f, "$", spark_type))


def reference(v: Column, obj: str) -> Column:
    """``obj.guid`` as text."""
    return scalar_text(field(field(v, obj), "guid"))


def elements(v: Column, name: str) -> Column:
    """The elements of the array at key ``name``; no array gives none."""
    return F.coalesce(F.try_variant_get(v, f"$['{name}']", "array<variant>"), F.array().cast("array<variant>"))


def spec_columns(doc: Column, spec: TableSpec, skip: tuple[str, ...] = ()) -> list[Column]:
    """One expression per listed column of ``spec`` (except stamps and ``skip``)."""
    out = []
    for name, kind in spec.columns:
        if name in STAMP_COLUMNS or name in skip:
            continue
        if name == spec.key:
            expr = value(doc, "guid", "string")
        elif name in spec.references:
            expr = reference(doc, spec.references[name])
        else:
            expr = value(doc, name, kind)
        out.append(expr.alias(name))
    return out


def stamp_business(rows: DataFrame, businesses: DataFrame, spec: TableSpec,
                   business_col: str = "business_id") -> DataFrame:
    """Add the page's business id, name and address to top-level rows."""
    b = businesses.select(
        F.col("external_id").alias("_bid"), F.col("name").alias("restaurant_name"),
        F.col("address").alias("restaurant_address"),
    )
    out = rows.join(b, rows[business_col] == b["_bid"], "left")
    return out.withColumn("restaurant_external_id", F.col(business_col)).drop("_bid")


def _finish(rows: DataFrame, spec: TableSpec, extra: list[str]) -> DataFrame:
    return rows.select(*spec.names, *extra)


def flatten_top_level(docs: DataFrame, spec: TableSpec, businesses: DataFrame,
                      extra: list[str] = ("extract_date",)) -> DataFrame:
    """Spec-driven rows for a flat feed (orders, time entries, employees)."""
    extra = list(extra)
    rows = docs.select("business_id", *extra, *spec_columns(F.col("doc"), spec))
    if spec.stamped:
        rows = stamp_business(rows, businesses, spec)
    return _finish(rows, spec, extra)


def flatten_orders(docs: DataFrame, businesses: DataFrame, extra=("extract_date",)) -> DataFrame:
    return flatten_top_level(docs, POS_ORDERS, businesses, extra)


def flatten_time_entries(docs: DataFrame, businesses: DataFrame, extra=("extract_date",)) -> DataFrame:
    return flatten_top_level(docs, TIME_ENTRIES, businesses, extra)


def flatten_employees(docs: DataFrame, businesses: DataFrame, extra=("extract_date",)) -> DataFrame:
    return flatten_top_level(docs, EMPLOYEE, businesses, extra)


def _checks(docs: DataFrame, extra: list[str]) -> DataFrame:
    arr = F.try_variant_get(F.col("doc"), "$.checks", "array<variant>")
    return docs.select(
        *extra, value(F.col("doc"), "guid", "string").alias("_order_guid"),
        F.explode(arr).alias("check"),
    )


def unnest_checks(docs: DataFrame, extra=("extract_date",)) -> DataFrame:
    """One row per element of each order's ``checks``; none for null or empty."""
    extra = list(extra)
    c = F.col("check")
    rows = _checks(docs, extra).select(
        *extra,
        *spec_columns(c, ORDER_CHECKS, skip=("order_id",)),
        F.when(has_key(c, "order_id"), value(c, "order_id", "string"))
        .otherwise(F.col("_order_guid")).alias("order_id"),
    )
    return _finish(rows, ORDER_CHECKS, extra)


def unnest_selections(docs: DataFrame, extra=("extract_date",)) -> DataFrame:
    """One row per line item of each check; deeper arrays are not unnested."""
    extra = list(extra)
    checks = _checks(docs, extra).select(
        *extra, "_order_guid", value(F.col("check"), "guid", "string").alias("_check_guid"),
        F.explode(F.try_variant_get(F.col("check"), "$.selections", "array<variant>")).alias("sel"),
    )
    s = F.col("sel")
    rows = checks.select(
        *extra,
        *spec_columns(s, ORDER_CHECK_SELECTIONS, skip=("order_id", "check_id")),
        F.when(has_key(s, "order_id"), value(s, "order_id", "string"))
        .otherwise(F.col("_order_guid")).alias("order_id"),
        F.when(has_key(s, "check_id"), value(s, "check_id", "string"))
        .otherwise(F.col("_check_guid")).alias("check_id"),
    )
    return _finish(rows, ORDER_CHECK_SELECTIONS, extra)


def employee_job_bridge(docs: DataFrame) -> DataFrame:
    """One ``(employee_id, job_id, external_id)`` row per job reference."""
    refs = F.try_variant_get(F.col("doc"), "$.jobReferences", "array<variant>")
    rows = docs.select(value(F.col("doc"), "guid", "string").alias("employee_id"),
                       F.explode(refs).alias("ref"))
    return rows.select(
        "employee_id",
        value(F.col("ref"), "guid", "string").alias("job_id"),
        value(F.col("ref"), "externalId", "string").alias("external_id"),
    )
