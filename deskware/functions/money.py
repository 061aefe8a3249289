"""Amounts written in the call log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that doesn't match gives an empty extract, which casts to NULL.
# ASCII digits with an optional fraction (no sign, exponent or separators),
# surrounding white space allowed.
_PLAIN_DECIMAL = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*\z"
# A share count: one optional leading '-', then the plain number itself.
_SIGNED_SHARES = r"^-?([0-9]+(?:\.[0-9]+)?)\z"
# A dollar amount: one optional leading '-', the number (white space around it
# allowed), and a final '$'.
_SIGNED_DOLLARS = r"^-?\s*([0-9]+(?:\.[0-9]+)?)\s*\$\z"

# Dollar amounts are kept to a hundredth of a cent.
MONEY_TYPE = "decimal(18,4)"
# Share counts: whole or fractional shares, to ten decimal places.
SHARES_TYPE = "decimal(24,10)"


def parse_plain_decimal(c, dtype: str = SHARES_TYPE) -> Column:
    """A plain decimal number (surrounding white space ignored) as ``dtype``, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, _PLAIN_DECIMAL, 1).try_cast(dtype)


def dollar_amount(c) -> Column:
    """Unsigned amount of a ``[-]N[.NN]$`` text, rounded half up to a hundredth of a cent.

    The cast itself rounds half up; an amount too large for the money type is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, _SIGNED_DOLLARS, 1).try_cast(MONEY_TYPE)


def share_count(c) -> Column:
    """Unsigned share count of a ``[-]N[.N]`` text (nothing around it), else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, _SIGNED_SHARES, 1).try_cast(SHARES_TYPE)
