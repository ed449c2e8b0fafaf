"""Column expressions and statistical helpers."""

from churnwatch.functions.scalar import (
    count_flags,
    day_start,
    day_window,
    encode_label,
    hashed_uniform,
    model_version,
    price_ratio,
    register_sql_functions,
    round_half_up,
    utc_day,
)

__all__ = [
    "count_flags",
    "day_start",
    "day_window",
    "encode_label",
    "hashed_uniform",
    "model_version",
    "price_ratio",
    "register_sql_functions",
    "round_half_up",
    "utc_day",
]
