"""Column expressions shared by the operators (JVM-side, codegen friendly)."""

from patronage.functions.numeric import exact_sum, finite_or_null, parse_number, round_half_even
from patronage.functions.timecols import (
    floor_days_between,
    month_start,
    months_between_calendar,
    week_ending_sunday,
)

__all__ = [
    "exact_sum", "finite_or_null", "parse_number", "round_half_even",
    "floor_days_between", "month_start", "months_between_calendar", "week_ending_sunday",
]
