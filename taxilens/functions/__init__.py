"""Column expressions shared by the reports: labels, presence tests, exact means."""

from taxilens.functions.labels import (
    present,
    hour_of_day,
    hour_label,
    weekday,
    month_number,
    month_key,
    am_pm,
    two_digit_hour12,
    floor_minutes,
)
from taxilens.functions.measures import (
    half_up_quotient,
    rounded_mean,
    money_text,
)

__all__ = [
    "present",
    "hour_of_day",
    "hour_label",
    "weekday",
    "month_number",
    "month_key",
    "am_pm",
    "two_digit_hour12",
    "floor_minutes",
    "half_up_quotient",
    "rounded_mean",
    "money_text",
]
