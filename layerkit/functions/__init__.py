"""Column functions built from Spark built-ins (no Python UDFs on the hot path)."""

from layerkit.functions.counters import (
    WHITESPACE,
    counter_parses,
    is_blank,
    is_counter_like,
    parse_grouped_int,
    row_total,
)
from layerkit.functions.dates import (
    age_seconds,
    as_of_date,
    epoch_seconds,
    normalize_date,
    parse_date,
    valid_month_day_year,
)
from layerkit.functions.text import empty_to_null, nfc_lower_trim

__all__ = [
    "WHITESPACE",
    "age_seconds",
    "as_of_date",
    "counter_parses",
    "empty_to_null",
    "epoch_seconds",
    "is_blank",
    "is_counter_like",
    "nfc_lower_trim",
    "normalize_date",
    "parse_date",
    "parse_grouped_int",
    "row_total",
    "valid_month_day_year",
]
