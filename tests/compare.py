"""Comparing a Spark result with rows from DuckDB as multisets of normalised tuples."""

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, Decimal):
        return ("num", value.normalize() if value == value else "nan")
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        return ("num", Decimal(repr(round(value, 9))).normalize())
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", Decimal(value).normalize())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in row) for row in con.sql(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"


def json_equal(a: str, b: str) -> bool:
    return json.loads(a) == json.loads(b)
