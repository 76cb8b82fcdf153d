"""Column expressions shared by the operators (rounding, safe ratios, correlation, order, labels)."""

from barstats.functions.expr import (
    bar_order,
    direction,
    first_value,
    last_value,
    ordinal,
    pct,
    pearson,
    percentile_at,
    rnd,
    session_of,
    weekday_name,
)

__all__ = [
    "bar_order", "direction", "first_value", "last_value", "ordinal", "pct", "pearson", "percentile_at", "rnd",
    "session_of", "weekday_name",
]
