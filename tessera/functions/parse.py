"""Strict typing of text cells, as column expressions.

Every rule returns null for a cell it cannot type instead of raising, so a
bad cell never fails a job and never affects the other cells of its row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Digits with an optional decimal point and at most four decimals.
MONEY_PATTERN = r"^[0-9]+(\.[0-9]{0,4})?\z"
# A decimal number (optional sign, digits, optional fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: Column | str, trim: bool = True) -> Column:
    """Signed 64-bit integer from an optional sign and digits, else null.

    Surrounding spaces are removed first when ``trim`` is set; leading zeros
    are allowed; a value outside the 64-bit range is null.
    """
    t = _col(text)
    if trim:
        t = F.trim(t)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_money(text: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Amount after a one-character currency sign, as ``decimal(precision, scale)``.

    The first character is dropped whatever it is; the rest must be digits
    with an optional point and at most ``scale`` decimals.
    """
    body = F.substring(_col(text), 2, 1 << 30)
    return F.when(body.rlike(MONEY_PATTERN), body.try_cast(f"decimal({precision},{scale})"))


def parse_iso_date(text: Column | str) -> Column:
    """A valid calendar date written YYYY-MM-DD, else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_fraction(text: Column | str) -> Column:
    """A decimal number or ``a/b`` (decimals a, b; b not 0) as a double, else null.

    Surrounding spaces are removed first.
    """
    t = F.trim(_col(text))
    parts = F.split(t, "/", -1)
    num = F.get(parts, 0)
    den = F.get(parts, 1)
    as_fraction = F.when(
        (F.size(parts) == 2) & num.rlike(DECIMAL_PATTERN) & den.rlike(DECIMAL_PATTERN),
        F.try_divide(num.try_cast("double"), den.try_cast("double")),
    )
    as_number = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.size(parts) == 1, as_number).otherwise(as_fraction)
