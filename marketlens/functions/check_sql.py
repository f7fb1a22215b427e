"""Fragments for the DuckDB statements that state, independently of Spark, what each query
returns. The statements run over views named like the raw tables (``shop_orders``, ...).

Exact rounding is done on whole numbers: for whole ``n`` and positive ``d``,
``round(k * n / d / 100, 2)`` with halves away from zero is
``sign(n) * ((2 * k * abs(n) + d) // (2 * d)) / 100``.
"""

from __future__ import annotations

from marketlens.functions.states import STATE_NAMES

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def valid_time(col: str) -> str:
    """A stored time text as a timestamp, NULL when it is not a valid time."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_TIME_RE}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def scaled_round(n: str, d: str, k: int) -> str:
    """``k * n / d`` in hundredths, rounded half away from zero, as a double in units."""
    return (
        f"(sign({n}) * ((2 * {k} * abs(CAST({n} AS HUGEINT)) + CAST({d} AS HUGEINT)) "
        f"// nullif(2 * CAST({d} AS HUGEINT), 0)) / 100.0)"
    )


def pct(n: str, d: str) -> str:
    """Exact ``100 * n / d`` to 2 places for whole numbers (counts or cents)."""
    return scaled_round(n, d, 10_000)


def cents(x: str) -> str:
    """Money as a whole number of cents."""
    return f"CAST({x} * 100 AS HUGEINT)"


def expand_states(col: str) -> str:
    """The state-name mapping as a CASE expression."""
    whens = " ".join(f"WHEN '{c}' THEN '{n}'" for c, n in STATE_NAMES.items())
    return f"(CASE {col} {whens} ELSE {col} END)"


def kept_reviews() -> str:
    """Complete reviews, first stored row per review id (a sub-select)."""
    return (
        "(SELECT * EXCLUDE (rn, first_rn) FROM (SELECT *, min(rn) OVER (PARTITION BY review_id) "
        "AS first_rn FROM (SELECT *, row_number() OVER () AS rn FROM shop_order_reviews) "
        "WHERE review_score IS NOT NULL AND order_id IS NOT NULL) WHERE rn = first_rn)"
    )


def active(status: str = "order_status") -> str:
    return f"({status} IS NOT NULL AND {status} NOT IN ('canceled', 'unavailable'))"
