"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalize(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def canonical(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def same_rows(a, b) -> tuple[bool, str]:
    ca, cb = canonical(a), canonical(b)
    if ca == cb:
        return True, ""
    sa, sb = set(ca), set(cb)
    only_a = [r for r in ca if r not in sb][:3]
    only_b = [r for r in cb if r not in sa][:3]
    return False, f"{len(ca)} vs {len(cb)} rows; only left {only_a}; only right {only_b}"
