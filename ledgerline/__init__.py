"""ledgerline: point-of-sale analytics on Apache Spark.

Landed REST pages of orders, checks, line items, time entries and employees are
flattened into staging tables; curated ticket, line-item and labour tables,
gap-filled daily summaries and per-brand marts are rebuilt from staging; and a
set of sales, labour, data-quality and forecasting reports is built on top.
Everything is a DataFrame function, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
