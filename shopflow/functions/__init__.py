"""Column expressions used by the operators: all built-in Spark SQL functions."""

from shopflow.functions.columns import (
    calendar_parts,
    category_top,
    event_timestamp,
    is_weekend,
    money,
    money_sum,
    period_label,
    price_bucket,
    round_half_up,
    segment_label,
)

__all__ = [
    "calendar_parts",
    "category_top",
    "event_timestamp",
    "is_weekend",
    "money",
    "money_sum",
    "period_label",
    "price_bucket",
    "round_half_up",
    "segment_label",
]
