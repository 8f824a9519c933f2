"""Table and feed specifications.

A ``TableSpec`` names a staging table's key, its columns in stored order and
their Spark types, and how each column is filled from a landed JSON document.
The column lists and their order are those of the point-of-sale feeds; the
Spark types are this library's choice (money ``decimal(18,2)``, hours
``decimal(12,6)``, quantities ``decimal(12,3)``, zone-less timestamps).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = "decimal(18,2)"
HOURS = "decimal(12,6)"
QTY = "decimal(12,3)"
TS = "timestamp_ntz"

# Columns stamped on top-level rows at load time from the business table.
STAMP_COLUMNS = ("restaurant_external_id", "restaurant_name", "restaurant_address")


@dataclass(frozen=True)
class TableSpec:
    """How one staging table is laid out and filled from documents.

    ``columns`` are ``(name, spark_type)`` pairs in table order.
    ``key`` is filled from the document's ``guid``.
    ``references`` maps a column to the nested object whose ``guid`` it takes.
    ``stamped`` tables carry the three restaurant columns.
    """

    name: str
    key: str
    columns: tuple[tuple[str, str], ...]
    references: dict[str, str] = field(default_factory=dict)
    stamped: bool = False

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def timestamp_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == TS]

    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    """Parse ``"a, b:money, c:ts"`` into typed column pairs; untyped is string."""
    kinds = {"money": MONEY, "hours": HOURS, "qty": QTY, "ts": TS, "bool": "boolean",
             "int": "int", "long": "bigint", "date": "date"}
    out = []
    for part in text.split(","):
        part = part.strip()
        if not part:
            continue
        name, _, kind = part.partition(":")
        out.append((name, kinds[kind] if kind else "string"))
    return tuple(out)


STAMP = ", restaurant_external_id, restaurant_name, restaurant_address"

# Staging column lists, in the order the feeds define them.
POS_ORDERS = TableSpec(
    name="pos_orders",
    key="order_id",
    columns=_cols(
        "order_id, entityType, externalId, revenueCenter, displayNumber, source, voidDate:ts, "
        "paidDate:ts, voided:bool, estimatedFulfillmentDate:ts, requiredPrepTime, openedDate:ts, "
        "deletedDate:ts, modifiedDate:ts, promisedDate:ts, createdInTestMode:bool, duration:long, "
        "businessDate:date, excessFood:bool, table, approvalStatus, deliveryInfo, serviceArea, "
        "curbsidePickupInfo, numberOfGuests:int, diningOption, appliedPackagingInfo, "
        "voidBusinessDate:date, deleted:bool, createdDate:ts, closedDate:ts, channelGuid, server_id"
        + STAMP
    ),
    references={"server_id": "server"},
    stamped=True,
)

ORDER_CHECKS = TableSpec(
    name="order_checks",
    key="check_id",
    columns=_cols(
        "check_id, entityType, externalId, displayNumber, voidDate:ts, duration:long, openedBy, "
        "paidDate:ts, appliedLoyaltyInfo, voided:bool, paymentStatus, amount:money, tabName, "
        "taxExempt:bool, taxExemptionAccount, openedDate:ts, totalAmount:money, "
        "voidBusinessDate:date, createdDate:ts, deleted:bool, closedDate:ts, deletedDate:ts, "
        "modifiedDate:ts, taxAmount:money, customer, order_id"
    ),
)

ORDER_CHECK_SELECTIONS = TableSpec(
    name="order_check_selections",
    key="selection_id",
    columns=_cols(
        "selection_id, entityType, externalId, voidReason, voidDate:ts, fulfillmentStatus, "
        "optionGroupPricingMode, salesCategory, selectionType, price:money, voided:bool, "
        "storedValueTransactionId, unitOfMeasure, refundDetails, giftCard, tax:money, "
        "modifiedDate:ts, deferred:bool, preDiscountPrice:money, optionGroup, displayName, "
        "seatNumber:int, giftCardSelectionInfo, splitOrigin, taxInclusion, quantity:qty, "
        "receiptLinePrice:money, diningOption, voidBusinessDate:date, createdDate:ts, "
        "preModifier, fulfillment, salesCategoryId, itemGroupId, itemId, diningOptionId, "
        "order_id, check_id"
    ),
    references={
        "salesCategoryId": "salesCategory",
        "itemGroupId": "itemGroup",
        "itemId": "item",
        "diningOptionId": "diningOption",
    },
)

TIME_ENTRIES = TableSpec(
    name="time_entries",
    key="time_entry_id",
    columns=_cols(
        "time_entry_id, entityType, externalId, nonCashSales:money, outDate:ts, "
        "overtimeHours:hours, breaks, shiftReference, nonCashGratuityServiceCharges:money, "
        "inDate:ts, regularHours:hours, tipsWithheld:money, businessDate:date, "
        "cashGratuityServiceCharges:money, createdDate:ts, deleted:bool, deletedDate:ts, "
        "cashSales:money, hourlyWage:money, nonCashTips:money, modifiedDate:ts, "
        "declaredCashTips:money, autoClockedOut:bool, employee_id, job_id" + STAMP
    ),
    references={"employee_id": "employeeReference", "job_id": "jobReference"},
    stamped=True,
)

EMPLOYEE = TableSpec(
    name="employee",
    key="employee_id",
    columns=_cols(
        "employee_id, entityType, externalId, v2EmployeeGuid, lastName, phoneNumberCountryCode, "
        "firstName, chosenName, createdDate:ts, phoneNumber, deleted:bool, deletedDate:ts, "
        "modifiedDate:ts, externalEmployeeId, email" + STAMP
    ),
    stamped=True,
)

EMPLOYEE_JOB_REF = TableSpec(
    name="employee_job_ref",
    key="employee_id",
    columns=_cols("employee_id, job_id, external_id"),
)

STAGING_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (POS_ORDERS, ORDER_CHECKS, ORDER_CHECK_SELECTIONS, TIME_ENTRIES)
}

# Which staging tables each landed feed fills.
FEED_TABLES: dict[str, tuple[str, ...]] = {
    "orders": ("pos_orders", "order_checks", "order_check_selections"),
    "time_entries": ("time_entries",),
    "employees": ("employee", "employee_job_ref"),
}

# Feeds requested once per business and day with a time window; the
# employee feed has no window.
WINDOWED_FEEDS = ("time_entries", "orders")

# Feeds of the point-of-sale system that come in several pages; the last one is an empty JSON array.
PAGINATED_FEEDS = ("orders",)


@dataclass(frozen=True)
class FeedSpec:
    """Declaration of a landed feed whose documents are the rows of one staging table.

    This is all that ``plans.jobs.load_feed`` needs to know of a feed. ``name`` is
    its name in the landed pages; ``paginated`` feeds come in several pages, up to
    an empty one, others in page 1.
    """

    name: str
    table: TableSpec
    paginated: bool = False


TIME_ENTRY_FEED = FeedSpec("time_entries", TIME_ENTRIES)
EMPLOYEE_FEED = FeedSpec("employees", EMPLOYEE)

# Cash drawer movements.
CASH_ENTRY_FEED = FeedSpec(
    "cash_entries",
    TableSpec(
        name="cash_entries",
        key="cash_entry_id",
        columns=_cols("cash_entry_id, type, amount:money, reason, date:ts, approved:bool, "
                      "employee_id, approver_id, cash_drawer_id" + STAMP),
        references={"employee_id": "employee1", "approver_id": "employee2", "cash_drawer_id": "cashDrawer"},
        stamped=True,
    ),
    paginated=True,
)
