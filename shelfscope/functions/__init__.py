"""Column expressions shared by the jobs; all are built-in Spark functions."""

from shelfscope.functions.expressions import (
    age_band_flags,
    daypart_flag,
    daypart_name,
    gender_flags,
    in_window,
    is_weekend,
    line_amount,
    member_days,
    round_ratio,
    ts_literal,
)

__all__ = [
    "age_band_flags", "daypart_flag", "daypart_name", "gender_flags", "in_window",
    "is_weekend", "line_amount", "member_days", "round_ratio", "ts_literal",
]
