"""Extension points: custom feeds and run-date parameterised SQL tables.

* A ``Feed`` names a landed feed and supplies its own transform from the
  documents of accepted pages (a DataFrame with a variant ``doc`` column and
  the page's request columns) to one or more tables. ``load_feed`` runs it
  and writes each table.
* ``parameterized_table`` runs user SQL with a ``:run_date`` named parameter
  over the given DataFrames and replaces the resulting table, the way the
  curated tables are defined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import flatten
from ledgerline.operators.sinks import replace_table
from ledgerline.sources import landed

Transform = Callable[[DataFrame], dict[str, DataFrame]]


@dataclass(frozen=True)
class Feed:
    name: str
    transform: Transform


def load_feed(api: DataFrame, feed: Feed, table_path: Callable[[str], str]) -> DataFrame:
    """Run a feed's transform over its accepted landed documents and write the tables."""
    docs = landed.landed_documents(api, [feed.name])
    rows = []
    for name, df in feed.transform(docs).items():
        stored = replace_table(df, table_path(name))
        rows.append((name, stored.count()))
    return api.sparkSession.createDataFrame(rows, "table_name string, rows_written bigint")


def employee_wages(docs: DataFrame) -> dict[str, DataFrame]:
    """Transform of the employee feed into wage overrides and contact details.

    ``wageOverrides`` elements become one row each (employee, job, wage); the
    contact table keeps the employee's e-mail and phone number.
    """
    d = F.col("doc")
    overrides = docs.select(
        flatten.value(d, "guid", "string").alias("employee_id"), "business_id", "extract_date",
        F.explode(F.try_variant_get(d, "$.wageOverrides", "array<variant>")).alias("o"),
    ).select(
        "employee_id", "business_id", "extract_date",
        flatten.reference(F.col("o"), "jobReference").alias("job_id"),
        flatten.value(F.col("o"), "wage", "decimal(18,2)").alias("wage"),
    )
    contacts = docs.select(
        flatten.value(d, "guid", "string").alias("employee_id"), "business_id",
        flatten.value(d, "email", "string").alias("email"),
        flatten.value(d, "phoneNumberCountryCode", "string").alias("phone_country_code"),
        flatten.value(d, "phoneNumber", "string").alias("phone_number"),
        "extract_date",
    )
    return {"employee_wage_override": overrides, "employee_contact": contacts}


EMPLOYEE_WAGES = Feed("employees", employee_wages)

# Example report: net check totals per business for the seven days up to the
# run date, by local opening date.
WEEKLY_CHECK_TOTALS_SQL = """
SELECT o.restaurant_external_id AS business_id,
       to_date(o.openedDate - INTERVAL 7 HOURS) AS business_date,
       count(DISTINCT o.order_id) AS orders,
       sum(c.totalAmount) AS total_amount
FROM {pos_orders} o
JOIN {order_checks} c ON c.order_id = o.order_id
WHERE o.deleted = false AND o.voidDate IS NULL AND o.createdInTestMode = false
  AND to_date(o.openedDate - INTERVAL 7 HOURS) BETWEEN date_sub(:run_date, 6) AND :run_date
GROUP BY 1, 2
"""


def parameterized_table(spark: SparkSession, sql: str, run_date: dt.date, views: dict[str, DataFrame],
                        path: str) -> DataFrame:
    """Replace the table at ``path`` with ``sql`` evaluated for ``run_date``.

    ``{name}`` in ``sql`` stands for the DataFrame of that name in ``views``;
    the session's own views stay as they are.
    """
    return replace_table(spark.sql(sql, args={"run_date": run_date}, **views), path)
