"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows, columns):
    """Counter of normalised tuples; rows are dicts or Spark Rows."""
    out = Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def assert_same_rows(actual, expected, columns):
    a, e = as_multiset(actual, columns), as_multiset(expected, columns)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} unexpected;\n"
        f"missing sample: {list(missing)[:3]}\nunexpected sample: {list(extra)[:3]}"
    )
