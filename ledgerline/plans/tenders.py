"""Payments and modifiers nested in landed orders, and their reconciliation.

Orders are fetched again as they change, so each order counts in its newest
document only. Payments are compared with the checks that hold them inside the
document: no join is needed, and a day's totals are one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import is_true, local_time, valid_order
from ledgerline.operators.flatten import elements, field, value
from ledgerline.operators.nesting import unnest_levels
from ledgerline.settings import DEFAULT, Settings
from ledgerline.specs import MONEY, QTY, TS

# Status of a payment that was taken back before it was settled.
VOIDED = "VOIDED"
TOTAL = "decimal(28,2)"


def newest_orders(docs: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The newest ``doc`` of each order with ``order_id``, ``business_id``, ``business_date`` and ``counts``.

    The greatest ``modifiedDate`` wins (NULL lowest), then the latest request, page
    and position. Documents without guid are dropped. ``counts`` is true for valid orders.
    """
    d = F.col("doc")
    version = F.struct(value(d, "modifiedDate", TS), "request_id", "page", "position")
    newest = docs.select(
        value(d, "guid", "string").alias("order_id"), version.alias("version"), F.struct("business_id", "doc").alias("order"),
    ).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max_by("order", "version").alias("order"))
    flags = newest.select(
        "order_id", "order.business_id", "order.doc",
        value(F.col("order.doc"), "openedDate", TS).alias("openedDate"), value(F.col("order.doc"), "voidDate", TS).alias("voidDate"),
        *[value(F.col("order.doc"), c, "boolean").alias(c) for c in ("deleted", "createdInTestMode")])
    return flags.select("order_id", "business_id", F.to_date(local_time(F.col("openedDate"), s.local_offset_hours)).alias("business_date"),
                        is_true(valid_order()).alias("counts"), "doc")


def _payment(p: Column) -> dict[str, Column]:
    refund = field(p, "refund")
    return {"amount": value(p, "amount", MONEY), "tip": value(p, "tipAmount", MONEY),
            "refund": value(refund, "refundAmount", MONEY), "tip_refund": value(refund, "tipRefundAmount", MONEY)}


def payments(orders: DataFrame) -> DataFrame:
    """One row per payment of the newest orders, voided ones and those of deleted orders included."""
    p = F.col("payment")
    checks = orders.select("order_id", "business_id", "business_date", F.explode(elements(F.col("doc"), "checks")).alias("check"))
    rows = checks.select("order_id", "business_id", "business_date", value(F.col("check"), "guid", "string").alias("check_id"),
                         F.explode(elements(F.col("check"), "payments")).alias("payment"))
    return rows.select(
        value(p, "guid", "string").alias("payment_id"), "check_id", "order_id", "business_id", "business_date",
        value(p, "paidBusinessDate", "date").alias("paid_date"), value(p, "type", "string").alias("payment_type"),
        value(p, "paymentStatus", "string").alias("status"), *[c.alias(name) for name, c in _payment(p).items()])


def _counting(orders: DataFrame) -> DataFrame:
    return orders.where("counts")


def not_voided(status: Column) -> Column:
    return ~status.eqNullSafe(F.lit(VOIDED))


def check_tenders(orders: DataFrame) -> DataFrame:
    """One row per check of a counting order with what is due and what its payments brought.

    Voided payments are left out; missing amounts are 0.
    """
    checks = _counting(orders).select("order_id", "business_id", "business_date", F.explode(elements(F.col("doc"), "checks")).alias("check"))
    c = F.col("check")
    alive = F.filter(elements(c, "payments"), lambda p: not_voided(value(p, "paymentStatus", "string")))
    zero = F.lit(0).cast(TOTAL)

    def total(name: str) -> Column:
        return F.aggregate(alive, zero, lambda acc, p: (acc + F.coalesce(_payment(p)[name], zero)).cast(TOTAL))

    own = {"due": "totalAmount", "sales": "amount", "tax": "taxAmount"}
    return checks.select(
        value(c, "guid", "string").alias("check_id"), "order_id", "business_id", "business_date",
        *[F.coalesce(value(c, source, MONEY), zero).cast(TOTAL).alias(name) for name, source in own.items()],
        total("amount").alias("paid"), total("tip").alias("tips"), total("refund").alias("refunded"),
        total("tip_refund").alias("tips_refunded"))


def unbalanced_checks(checks: DataFrame) -> DataFrame:
    """Checks whose payments do not add up to their total, with the difference."""
    return checks.where("paid != due").select(
        "check_id", "order_id", "business_id", "business_date", "due", "paid", (F.col("paid") - F.col("due")).alias("difference"))


def reconciliation(checks: DataFrame) -> DataFrame:
    """Checks, amounts due, paid, tipped and refunded per business and day; no date is a day of its own."""
    sums = [F.sum(c).cast(TOTAL).alias(c) for c in ("due", "paid", "tips", "refunded")]
    days = checks.groupBy("business_id", "business_date").agg(
        F.count("*").alias("checks"), *sums, F.count_if(F.col("paid") != F.col("due")).alias("unbalanced_checks"))
    return days.select("business_id", "business_date", "checks", "due", "paid", "tips", "refunded",
                       (F.col("paid") - F.col("due")).cast("decimal(29,2)").alias("difference"), "unbalanced_checks")


def tender_totals(orders: DataFrame) -> DataFrame:
    """Net amount received per business, day and payment type: paid and tipped less what was refunded."""
    counted = payments(_counting(orders)).where(not_voided(F.col("status")))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c) for c in ("amount", "tip", "refund", "tip_refund")]
    types = counted.groupBy("business_id", "business_date", "payment_type").agg(F.count("*").alias("payments"), *sums)
    return types.withColumn("received", (F.expr("amount + tip - refund - tip_refund")).cast("decimal(30,2)"))


def journal(checks: DataFrame, tenders: DataFrame) -> DataFrame:
    """Balanced entries per business and day: debits positive, credits negative, all of a day adding up to 0.

    Sales, tax, tips and refunds come from ``check_tenders``, one ``tender`` entry
    per payment type from ``tender_totals``; ``over_short`` takes what is left.
    """
    days = checks.groupBy("business_id", "business_date").agg(
        *[F.sum(c).alias(c) for c in ("sales", "tax", "paid", "tips", "refunded", "tips_refunded")])
    refunds = F.col("refunded") + F.col("tips_refunded")
    accounts = {"sales": -F.col("sales"), "tax": -F.col("tax"), "tips": -F.col("tips"), "refunds": refunds,
                # Tenders are paid + tips - refunds, so this is minus the sum of all others.
                "over_short": F.col("sales") + F.col("tax") - F.col("paid")}
    entry = lambda name, amount: F.struct(F.lit(name).alias("account"), F.lit(None).cast("string").alias("payment_type"),
                                          amount.cast("decimal(30,2)").alias("amount"))
    fixed = days.select("business_id", "business_date", F.inline(F.array(*[entry(n, a) for n, a in accounts.items()])))
    return fixed.unionByName(tenders.select(
        "business_id", "business_date", F.lit("tender").alias("account"), "payment_type", F.col("received").alias("amount")))


def modifiers(orders: DataFrame) -> DataFrame:
    """One row per modifier of each line item, at every depth, with what holds it."""
    lines = orders.select("order_id", "business_id", F.explode(elements(F.col("doc"), "checks")).alias("check")).select(
        "order_id", "business_id", F.explode(elements(F.col("check"), "selections")).alias("line"))
    held = lines.withColumn("selection_id", value(F.col("line"), "guid", "string"))
    item = F.col("item")
    return unnest_levels(held, "line", "modifiers").select(
        value(item, "guid", "string").alias("modifier_id"), "parent_id", "selection_id", "order_id", "business_id", "depth",
        value(item, "displayName", "string").alias("modifier_name"), value(item, "price", MONEY).alias("price"),
        value(item, "quantity", QTY).alias("quantity"), value(item, "voided", "boolean").alias("voided"))
