"""Text rules of the desk: matching keys, integers in text, names and emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional sign, surrounding white space allowed: the only
# text the desk reads as an id.
_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c) -> Column:
    """Key for comparing names: lower case, trailing spaces removed.

    The desk's names match regardless of case and trailing spaces, while
    leading and inner spaces still count.
    """
    return F.lower(F.rtrim(_col(c)))


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_integer_text(c) -> Column:
    """Whether ``c`` is written as an integer, however large."""
    return F.regexp_extract(_col(c), _INTEGER, 1) != ""


def integer_text(c) -> Column:
    """The integer written in ``c`` (surrounding white space ignored), else NULL.

    Only ASCII digits with an optional sign count; a number too large for a
    long is NULL as well.
    """
    # Other text gives no digits, and an empty text casts to NULL.
    return F.regexp_extract(_col(c), _INTEGER, 1).try_cast("bigint")


def first_name(c) -> Column:
    """Text before the first space, or the whole name when it has none."""
    return F.substring_index(_col(c), " ", 1)


def last_name(c) -> Column:
    """Everything after the first space (may be empty); NULL without a space."""
    name = _col(c)
    pos = F.instr(name, " ")
    return F.when(pos > 0, name.substr(pos + 1, F.length(name)))


def email_provider(c) -> Column:
    """Provider of an email: after the last '@', up to the next '.', lower case.

    NULL when there is no '@', no '.' after it, or the provider is empty.
    """
    email = _col(c)
    after_at = F.substring_index(email, "@", -1)
    dot = F.instr(after_at, ".")
    provider = F.lower(F.substring(after_at, 1, dot - 1))
    return F.when((F.instr(email, "@") > 0) & (dot > 1), provider)
