"""Column expressions: lead time, size buckets, period keys, keys and text forms."""

from orderlake.functions.columns import (
    day_of,
    elapsed_days,
    flatten_rating,
    format_count,
    format_currency,
    lead_time_days,
    mean_of,
    money_sum,
    month_start,
    normal_text,
    normalize_columns,
    normalize_name,
    order_size_bucket,
    parse_timestamps,
    surrogate_key,
    year_of,
)

__all__ = [
    "day_of",
    "elapsed_days",
    "flatten_rating",
    "format_count",
    "format_currency",
    "lead_time_days",
    "mean_of",
    "money_sum",
    "month_start",
    "normal_text",
    "normalize_columns",
    "normalize_name",
    "order_size_bucket",
    "parse_timestamps",
    "surrogate_key",
    "year_of",
]
