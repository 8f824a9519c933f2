"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter


def norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def norm_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(norm_value(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same(actual, expected, digits: int = 6):
    a, e = norm_rows(actual, digits), norm_rows(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"missing: {missing}\nunexpected: {extra}"
        )


def same_json(a: str, b: str) -> bool:
    return json.loads(a) == json.loads(b)
