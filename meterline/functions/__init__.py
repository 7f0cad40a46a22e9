"""Column expressions shared by the models."""

from meterline.functions.columns import (
    MONEY,
    PAYMENT_TYPE_LABELS,
    cents_to_dollars,
    duration_hours,
    duration_seconds,
    minute_boundaries,
    payment_type_label,
    percent_change,
    round_half_away_int,
    safe_cast_int,
    surrogate_key,
    to_money,
    trip_id,
    utc_key_text,
    year_month_label,
    year_quarter_label,
)

__all__ = [
    "MONEY",
    "PAYMENT_TYPE_LABELS",
    "cents_to_dollars",
    "duration_hours",
    "duration_seconds",
    "minute_boundaries",
    "payment_type_label",
    "percent_change",
    "round_half_away_int",
    "safe_cast_int",
    "surrogate_key",
    "to_money",
    "trip_id",
    "utc_key_text",
    "year_month_label",
    "year_quarter_label",
]
