"""Shared column expressions."""

from shoplens.functions.numeric import (
    MONEY,
    WIDE_MONEY,
    mean_half_up,
    money,
    ratio_half_up,
    round_half_up,
    to_double,
)
from shoplens.functions.dates import as_of_ts, day_start, months_back, next_day_start

__all__ = [
    "MONEY",
    "WIDE_MONEY",
    "as_of_ts",
    "day_start",
    "mean_half_up",
    "money",
    "months_back",
    "next_day_start",
    "ratio_half_up",
    "round_half_up",
    "to_double",
]
