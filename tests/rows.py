"""Order-free comparison of query results with tolerance for floating point."""

import math
from datetime import date, datetime, timezone


def _value(v):
    if v is None:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool) or isinstance(v, (str, date, bytes)):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "__float__"):
        f = float(v)
        return None if math.isnan(f) else f
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6f}") if isinstance(v, float) else (2, str(v)) for v in row
    )


def normalise(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=_sort_key)


def spark_rows(df):
    """Rows of a Spark DataFrame, timestamps in the session time zone."""
    pdf = df.toPandas()
    return [tuple(None if (x is not None and not isinstance(x, str) and _is_nat(x)) else x for x in r)
            for r in pdf.itertuples(index=False)]


def _is_nat(x):
    try:
        return bool(x != x)
    except (TypeError, ValueError):
        return False


def assert_same_rows(actual, expected, rel=1e-9):
    a, b = normalise(actual), normalise(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} expected"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
