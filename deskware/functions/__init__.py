"""Column-level helpers: every function takes and returns Spark Columns."""

from deskware.functions.text import (
    email_provider,
    first_name,
    integer_text,
    is_integer_text,
    last_name,
    match_key,
    strip_ws,
)
from deskware.functions.dates import parse_day
from deskware.functions.money import dollar_amount, parse_plain_decimal, share_count

__all__ = [
    "email_provider",
    "dollar_amount",
    "first_name",
    "integer_text",
    "is_integer_text",
    "last_name",
    "match_key",
    "parse_day",
    "parse_plain_decimal",
    "share_count",
    "strip_ws",
]
