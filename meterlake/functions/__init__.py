"""Column expressions and join helpers shared by the operators."""

from meterlake.functions.columns import (
    EXACT_DECIMAL,
    base_name,
    day_of_week_sunday0,
    day_type,
    duration_minutes,
    epoch_seconds,
    exact_seconds,
    exact_sum,
    file_name_month,
    file_name_year,
    mean_half_away,
    mean_minutes_half_away,
    ratio_half_away,
    speed_mean,
    speed_sum,
    round_half_away,
    safe_ratio,
    sum_half_away,
    year_start,
)
from meterlake.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

__all__ = [
    "DEFAULT_BROADCAST_ROWS",
    "EXACT_DECIMAL",
    "exact_seconds",
    "exact_sum",
    "mean_half_away",
    "mean_minutes_half_away",
    "ratio_half_away",
    "speed_mean",
    "speed_sum",
    "sum_half_away",
    "base_name",
    "broadcast_if_small",
    "day_of_week_sunday0",
    "day_type",
    "duration_minutes",
    "epoch_seconds",
    "file_name_month",
    "file_name_year",
    "round_half_away",
    "safe_ratio",
    "year_start",
]
