"""Comparing Spark results with expected rows, as multisets of rows."""

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Spark rows equal the expected rows as a multiset, after normalizing floats and times."""
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected_rows)
    if columns is not None:
        assert spark_df.columns == list(columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: got {g}, expected {w}"


def duck_rows(con, sql):
    return con.execute(sql).fetchall()
