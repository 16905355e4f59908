"""Where the test data lies, and rows in a form that can be compared."""

from __future__ import annotations

import datetime
import math
import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _order(v):
    if isinstance(v, tuple):
        return (False, "tuple", tuple(_order(x) for x in v))
    return (v is None, str(type(v)), v if v is not None else 0)


def normalized(rows) -> list:
    """Rows as tuples of comparable values, in a fixed order."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_order)
