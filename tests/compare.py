"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, duck_rows, rel=1e-9):
    """True when both row multisets match, floats within ``rel``; else a message."""
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs sql {len(right)}"
    ls, rs = _rounded_sort(left), _rounded_sort(right)
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"first differing row: spark {a} vs sql {b}"
    return True


def _rounded_sort(rows):
    def k(row):
        out = []
        for v in row:
            v = _norm(v)
            if v is None:
                out.append((0, ""))
            elif isinstance(v, float):
                out.append((1, f"{round(v, 6):.6f}"))
            else:
                out.append((1, str(v)))
        return tuple(out)

    return sorted((tuple(_norm(v) for v in r) for r in rows), key=k)
