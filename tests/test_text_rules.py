"""The column rules against plain Python statements of the same rules, on generated odd text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskware.functions import dollar_amount, email_provider, first_name, integer_text, last_name, match_key, share_count

ALPHABET = list("0123456789-+$.@ aZ\t") + ["٣", "é", "İ", " "]
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=60)

WS = " \t\n\r\f\x0b"
PLAIN = re.compile(r"[0-9]+(\.[0-9]+)?")


def py_integer(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def py_dollars(s):
    if s is None or not s.endswith("$"):
        return None
    body = s[1:] if s.startswith("-") else s
    body = body[:-1].strip(WS)
    if not PLAIN.fullmatch(body):
        return None
    v = Decimal(body).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 14 else None


def py_shares(s):
    if s is None or s.endswith("$"):
        return None
    body = s[1:] if s.startswith("-") else s
    if not PLAIN.fullmatch(body):
        return None
    v = Decimal(body)
    return v if v == v.quantize(Decimal("0.000001")) and v < Decimal(10) ** 12 else None


def py_provider(s):
    if s is None or "@" not in s:
        return None
    after = s.rsplit("@", 1)[1]
    dot = after.find(".")
    return after[:dot].lower() if dot > 0 else None


def _run(spark, values, *cols):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return df.select(*[c(F.col("x")) for c in cols]).collect()


@settings(max_examples=15, deadline=None)
@given(texts)
def test_ids_and_amounts(spark, values):
    rows = _run(spark, values, integer_text, dollar_amount, share_count)
    for v, (i, d, s) in zip(values, rows):
        assert i == py_integer(v), v
        assert d == py_dollars(v), v
        expected = py_shares(v)
        assert (s is None and expected is None) or (s is not None and expected is not None and s == expected), v


@settings(max_examples=15, deadline=None)
@given(texts)
def test_names_keys_and_providers(spark, values):
    rows = _run(spark, values, match_key, first_name, last_name, email_provider)
    for v, (k, fn, ln, p) in zip(values, rows):
        if v is None:
            assert (k, fn, ln, p) == (None, None, None, None)
            continue
        assert k == v.rstrip(" ").lower(), v
        assert fn == v.split(" ", 1)[0], v
        assert ln == (v.split(" ", 1)[1] if " " in v else None), v
        assert p == py_provider(v), v
