"""Column expressions shared by the jobs; all are built-in Spark functions."""

from orderlens.functions.expressions import (
    bias_corrected_skew,
    days_between,
    haversine_km,
    right_closed_bucket,
    safe_div,
    three_valued_equal,
    whole_days,
)

__all__ = [
    "bias_corrected_skew", "days_between", "haversine_km", "right_closed_bucket",
    "safe_div", "three_valued_equal", "whole_days",
]
