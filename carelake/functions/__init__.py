"""Column expressions shared by the jobs; all are built-in Spark functions."""

from carelake.functions.exprs import (
    age_years,
    canon,
    code_key,
    is_weekend,
    month_start,
    parse_time,
    percent_3,
    status_key,
    status_label,
)

__all__ = [
    "age_years", "canon", "code_key", "is_weekend", "month_start",
    "parse_time", "percent_3", "status_key", "status_label",
]
