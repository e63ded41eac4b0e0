"""Column-expression helpers: pure ``Column -> Column`` builders, all JVM-side."""

from loadline.functions.text import (
    decimal_text_to_double,
    is_decimal_text,
    null_missing_tokens,
    parse_day_timestamp,
)
from loadline.functions.time import micros_to_timestamp, seconds_between, timestamp_to_micros
from loadline.functions.values import clamp, keyed, nan_to_null

__all__ = [
    "clamp",
    "decimal_text_to_double",
    "is_decimal_text",
    "keyed",
    "micros_to_timestamp",
    "nan_to_null",
    "null_missing_tokens",
    "parse_day_timestamp",
    "seconds_between",
    "timestamp_to_micros",
]
