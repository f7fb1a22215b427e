"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (1, round(f, 6) if abs(f) < 1e9 else float(f"{f:.12g}"))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_rel, check_names: bool = True) -> None:
    got = spark_df.collect()
    want = duck_rel.fetchall()
    if check_names:
        assert [c.lower() for c in spark_df.columns] == [c[0].lower() for c in duck_rel.description]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = normalize(got), normalize(want)
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
