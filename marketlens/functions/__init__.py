"""Column-level helpers shared by the operators: time parsing, exact rounding, state names."""

from marketlens.functions.numbers import completed_years, money, pct, ratio, round_ratio
from marketlens.functions.states import STATE_NAMES, expand_states
from marketlens.functions.times import VALID_TIME_PATTERN, parse_time

__all__ = [
    "STATE_NAMES",
    "VALID_TIME_PATTERN",
    "completed_years",
    "expand_states",
    "money",
    "parse_time",
    "pct",
    "ratio",
    "round_ratio",
]
