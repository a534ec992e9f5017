"""Lenient parsers against a plain-Python model, on generated and hand-picked text."""

import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from transitlake.functions import compact_date, coordinate, lenient_int, lenient_smallint
from transitlake.functions.labels import route_type_label

NUMERAL = re.compile(r"([+-]?)([0-9]*)(?:\.([0-9]*))?", re.ASCII)


def is_pad(ch):
    """Whitespace and control characters, as Java's trim for number casts sees them."""
    if ord(ch) <= 0x20 or 0x7F <= ord(ch) <= 0x9F:
        return True
    return unicodedata.category(ch) in ("Zs", "Zl", "Zp") and ch not in "\u00a0\u2007\u202f"


def strip_pad(v):
    i, j = 0, len(v)
    while i < j and is_pad(v[i]):
        i += 1
    while j > i and is_pad(v[j - 1]):
        j -= 1
    return v[i:j]


def model_int(v, lo, hi):
    if v is None:
        return None
    m = NUMERAL.fullmatch(strip_pad(v))
    if not m or (m.group(2) == "" and not m.group(3)):
        return None
    n = int(m.group(2) or "0") * (-1 if m.group(1) == "-" else 1)
    return n if lo <= n <= hi else None


def model_coordinate(v):
    if v is None:
        return None
    v = strip_pad(v)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v, re.ASCII):
        return None
    try:
        d = Decimal(v).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < 1000 else None


HAND_PICKED = [
    "4.0", "-3.7", " 3", "03", "3.0", "1.0", "x", "", None, "99999999999", "1e2", "+5", "-0.5", ".5", "5.",
    ".", "-", " 0", "2147483647", "2147483648", "-2147483648", "\t7\n", "3 min", "120.0", "0x1F", "32767",
    "32768", "-32769", "oui", "1,5",
]

text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. eE,x\t", max_size=12),
    st.from_regex(r"\s?[+-]?[0-9]{0,12}(\.[0-9]{0,10})?\s?", fullmatch=True),
    st.text(alphabet="0123456789.-\x85\u2003\u00a0\x7f ", max_size=8),
)


def _evaluate(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select("v", *[e("v").alias(f"c{i}") for i, e in enumerate(exprs)]).collect()


def test_hand_picked_integers(spark):
    for r in _evaluate(spark, HAND_PICKED, lenient_int, lenient_smallint):
        assert r.c0 == model_int(r.v, -2**31, 2**31 - 1), r
        assert r.c1 == model_int(r.v, -2**15, 2**15 - 1), r


@settings(max_examples=15, deadline=None)
@given(st.lists(text, min_size=1, max_size=80))
def test_generated_integers_and_coordinates(spark, values):
    for r in _evaluate(spark, values, lenient_int, coordinate):
        assert r.c0 == model_int(r.v, -2**31, 2**31 - 1), r
        assert r.c1 == model_coordinate(r.v), r


def test_compact_dates(spark):
    values = ["20260230", "2026031", "2026-03-01", "", None, "20260301", " 20260301", "20240229"]
    got = {r.v: r.c0 for r in _evaluate(spark, values, compact_date)}
    assert got["20260301"].isoformat() == "2026-03-01"
    assert got["20240229"].isoformat() == "2024-02-29"
    assert all(got[v] is None for v in ["20260230", "2026031", "2026-03-01", "", None, " 20260301"])


def test_mode_labels(spark):
    values = ["0", "1", "2", "3", "7", "03", " 3", "3.0", "4", "700", "x", "", None]
    got = {r.v: r.c0 for r in _evaluate(spark, values, route_type_label)}
    assert [got[v] for v in values] == [
        "Tramway", "Métro", "Train", "Bus", "Funiculaire", "Bus", "Bus", "Bus", "", "", "", "", "",
    ]
