"""Scalar column functions: number parsing, day keys, header and text normalisation."""

from carteira.functions.dates import check_day, day_key_to_date, local_day_key, month_of
from carteira.functions.headers import has_collision, normalize_header, normalize_header_array
from carteira.functions.numbers import parse_decimal_comma, parse_grouped_integer

__all__ = [
    "check_day",
    "day_key_to_date",
    "has_collision",
    "local_day_key",
    "month_of",
    "normalize_header",
    "normalize_header_array",
    "parse_decimal_comma",
    "parse_grouped_integer",
]
