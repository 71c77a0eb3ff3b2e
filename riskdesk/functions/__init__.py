"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from riskdesk.functions.columns import (
    RATING_BANDS,
    classify,
    fico_rating,
    holdout_is_test,
    is_month_end,
    month_ends_between,
    months_since,
    parse_quote_date,
    parse_quote_price,
    round_half_even,
    safe_ratio,
    trim_space,
)

__all__ = [
    "RATING_BANDS", "classify", "fico_rating", "holdout_is_test", "is_month_end",
    "month_ends_between", "months_since", "parse_quote_date", "parse_quote_price",
    "round_half_even", "safe_ratio", "trim_space",
]
