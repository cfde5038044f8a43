"""Column expressions shared by the cleaners, checks and indicators."""

from emporium.functions.measures import (
    exact_sum, half_up, lead_days, is_late, month_start, month_text, percent,
    round_mean, lenient_int, money,
)
from emporium.functions.ordering import first_per_key, ordering_columns

__all__ = [
    "exact_sum", "half_up", "lead_days", "is_late", "month_start", "month_text",
    "percent", "round_mean", "lenient_int", "money", "first_per_key", "ordering_columns",
]
