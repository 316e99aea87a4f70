"""Parsing of pt-BR number text as native column expressions.

Both parsers never raise: text that is not a number gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional sign then digits, the only shape a grouped integer may take once its dots are gone
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# a plain decimal number: optional sign, digits with an optional fraction, or a bare fraction
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_EDGE_SPACE = r"^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_grouped_integer(c: Column | str) -> Column:
    """``4.394.835.131`` -> 4394835131 as bigint.

    Every double quote and every dot is removed and the rest trimmed; what is
    left must be an optional sign and digits that fit a signed 64-bit integer.
    Grouping is not validated, so ``12.5`` gives 125 while ``12,5`` gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = _strip(F.translate(c, '".', ""))
    return F.when(s.rlike(_SIGNED_DIGITS), s.try_cast("bigint"))


def parse_decimal_comma(c: Column | str, to_type: str = "double") -> Column:
    """``2,875`` -> 2.875.

    Every comma becomes a dot; the trimmed result must be a plain decimal
    number.  Thousands separators and ``%`` are not removed, so ``1.234,5``
    and ``2,5%`` give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = _strip(F.translate(c, ",", "."))
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast(to_type))


def parse_plain_decimal(c: Column | str, to_type: str) -> Column:
    """Text that is already a plain decimal (dot separator) cast to ``to_type``;
    anything else, or a value that does not fit, gives null."""
    c = F.col(c) if isinstance(c, str) else c
    s = _strip(c)
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast(to_type))
