"""Column helpers shared by the analyses (names, rounding, dates, text keys)."""

from cadenza.functions.columns import (
    day_of,
    days_between,
    full_name,
    month_start,
    paid_amount,
    rounded_ratio,
    whole_months,
)

__all__ = [
    "day_of",
    "days_between",
    "full_name",
    "month_start",
    "paid_amount",
    "rounded_ratio",
    "whole_months",
]
