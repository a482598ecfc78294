"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, places=6):
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=10 ** -places), (x, y)
            elif isinstance(u, tuple) and isinstance(v, tuple):
                assert len(u) == len(v), (x, y)
                for p, q in zip(u, v):
                    if isinstance(p, float) and isinstance(q, float):
                        assert math.isclose(p, q, rel_tol=1e-6, abs_tol=10 ** -places), (x, y)
                    else:
                        assert p == q, (x, y)
            else:
                assert u == v, (x, y)
