"""Order-insensitive comparison of query results with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


def diff(spark_rows, reference_rows, limit: int = 5) -> str:
    left, right = rows_of(spark_rows), rows_of(reference_rows)
    if left == right:
        return ""
    only_left = [r for r in left if r not in set(right)][:limit]
    only_right = [r for r in right if r not in set(left)][:limit]
    return f"{len(left)} vs {len(right)} rows; only in query: {only_left}; only in reference: {only_right}"
