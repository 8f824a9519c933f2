"""Fetching API pages on the executors.

``fetch_pages`` turns request windows (see ``sources.windows``) into landed
page rows, calling an injected ``fetch(request, page) -> (status, body)``
function inside ``mapInPandas`` tasks, so requests run in parallel across the
cluster, one task per partition of the windows. Paginated feeds are read page
by page until the first empty JSON array; a status other than 200 or a body
that is not a JSON array ends the request and is landed as it is (the landed
page reader then rejects the whole request). A request may have any number of
pages; one that gets the same page twice in a row is going round in circles and
fails its task. Each page is handed on as it arrives.

``page_source`` offers the same as a Spark data source with one partition per
window and a time limit per page.

Request ids are a hash of the window and a caller-chosen run label, so a task
retried after a lost executor lands the same ids again.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerline.specs import PAGINATED_FEEDS

Fetch = Callable[[dict, int], tuple[int, str]]

# Ship this module's functions to Python workers by value, so the fetching
# task also runs where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = (
    "request_id bigint, business_id string, feed string, extract_date date, page int, "
    "http_status int, fetched_at timestamp_ntz, payload string"
)


class RepeatedPage(RuntimeError):
    """A paginated request returned the same documents for two pages in a row."""


def _is_empty_array(body: str) -> bool | None:
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    return parsed == [] if isinstance(parsed, list) else None


def request_pages(request: dict, fetch: Fetch, paginated: bool) -> Iterator[tuple]:
    """Landed page rows of one request, page by page until it ends."""
    page, previous = 1, None
    while True:
        status, body = fetch(request, page)
        yield (request["request_id"], request["business_id"], request["feed"], request["request_date"],
               page, int(status), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)
        if int(status) != 200 or not paginated:
            return
        empty = _is_empty_array(body)
        if empty is None or empty:
            return
        if body == previous:
            raise RepeatedPage(f"request {request['request_id']} of feed {request['feed']} repeats page {page - 1}")
        page, previous = page + 1, body


def fetch_pages(windows: DataFrame, fetch: Fetch, run_label: str = "",
                paginated: tuple[str, ...] = PAGINATED_FEEDS, parallelism: int | None = None) -> DataFrame:
    """Landed page rows for every request window.

    ``windows`` needs ``business_id``, ``feed`` and ``request_date``; other
    columns (such as the formatted window bounds) are passed to ``fetch`` in
    the request dict. ``parallelism`` caps concurrent tasks to spare the API.
    """
    requests = _with_ids(windows, run_label)
    if parallelism:
        requests = requests.repartition(parallelism)
    paged = set(paginated)

    def run(batches):
        for pdf in batches:
            for req in pdf.to_dict("records"):
                for row in request_pages(req, fetch, req["feed"] in paged):
                    yield pd.DataFrame([row], columns=[c.split()[0] for c in PAGE_SCHEMA.split(", ")])

    return requests.mapInPandas(run, PAGE_SCHEMA)


def _with_ids(windows: DataFrame, run_label: str) -> DataFrame:
    return windows.withColumn("request_id", F.xxhash64("business_id", "feed", "request_date", F.lit(run_label)))


def within(seconds: float, fetch: Fetch) -> Fetch:
    """``fetch``, failing with ``TimeoutError`` if a page takes longer; Spark then runs the task again."""
    def timed(request: dict, page: int) -> tuple[int, str]:
        worker = ThreadPoolExecutor(1)
        try:
            return worker.submit(fetch, request, page).result(timeout=seconds)
        except TimeoutError:
            raise TimeoutError(f"page {page} of request {request['request_id']} took over {seconds} s") from None
        finally:
            worker.shutdown(wait=False)

    return timed


@dataclass
class Window(InputPartition):
    """One request window: a partition of its own."""

    request: dict


def page_source(windows: DataFrame, fetch: Fetch, name: str = "api_pages", run_label: str = "",
                paginated: tuple[str, ...] = PAGINATED_FEEDS, timeout: float = 60.0) -> str:
    """Register a data source that fetches the pages of ``windows`` when it is read; returns its name.

    ``spark.read.format(name).load()`` gives landed page rows. Each window is one
    partition, so a lost or slow request is fetched again alone. The windows, one
    small row per business, feed and day, are planned on the driver. A page has
    ``timeout`` seconds to arrive.
    """
    requests = [r.asDict() for r in _with_ids(windows, run_label).collect()]
    timed, paged = within(timeout, fetch), set(paginated)

    class Pages(DataSourceReader):
        def partitions(self) -> list[Window]:
            return [Window(r) for r in requests]

        def read(self, partition: Window) -> Iterator[tuple]:
            return request_pages(partition.request, timed, partition.request["feed"] in paged)

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Pages()

    windows.sparkSession.dataSource.register(Source)
    return name
