"""Column expressions shared by the operators (all built-in Spark functions)."""

from tillroll.functions.columns import (
    date_key,
    day_number,
    fiscal_week_parts,
    full_match,
    is_month_day,
    pct,
    period_bucket,
    wday_of,
)
from tillroll.functions.csv import csv_fields

__all__ = [
    "csv_fields",
    "date_key",
    "day_number",
    "fiscal_week_parts",
    "full_match",
    "is_month_day",
    "pct",
    "period_bucket",
    "wday_of",
]
