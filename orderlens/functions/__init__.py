"""Column expressions shared by the operators."""

from orderlens.functions.expressions import (
    MONEY,
    ORDER_VALUE_TYPE,
    WHITESPACE_CLASS,
    figure_needle,
    inr,
    month_label,
    month_name,
    normalize_text,
    order_value,
    rate_pct,
    round_money,
    year_month,
)

__all__ = [
    "MONEY", "ORDER_VALUE_TYPE", "WHITESPACE_CLASS", "figure_needle", "inr",
    "month_label", "month_name", "normalize_text", "order_value", "rate_pct",
    "round_money", "year_month",
]
