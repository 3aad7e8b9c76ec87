"""Column functions against golden cases and brute-force Python models."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions import (
    card_format_valid,
    equals_ignore_case,
    mask_card,
    parse_log_date,
    round_two_decimals,
    split_dropping_trailing,
    truncate_to_int,
    utf16_hash,
)


def java_split(s: str, sep: str) -> list[str]:
    """Split on a literal separator, dropping trailing empty parts."""
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if s else [""]


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


# All card numbers in these tests are made up.
@pytest.mark.parametrize("card, masked", [
    ("1111-2222-3333-4444", "xxxx-xxxx-xxxx-4444"),
    ("xxxx-xxxx-xxxx-4444", "xxxx-xxxx-xxxx-4444"),
    ("1111222233334444", "xxxx"),
    ("1111-222222-33333", "xxxx"),
    ("1-2-3-", "xxxx"),
    ("1-2-3-4-5", "xxxx-xxxx-xxxx-4"),
    ("1-2-3--5", "xxxx-xxxx-xxxx-"),
    ("", "xxxx"),
    ("1111 2222 3333 4444", "xxxx"),
    ("-1-2-3", "xxxx-xxxx-xxxx-3"),
])
def test_mask_card_golden(spark, card, masked):
    assert one_column(spark, [card]).select(mask_card("s")).first()[0] == masked


def test_mask_card_null_stays_null(spark):
    assert one_column(spark, [None]).select(mask_card("s")).first()[0] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="12-x ", max_size=12), min_size=1, max_size=20))
def test_split_and_mask_match_model(spark, cards):
    rows = one_column(spark, cards).select(
        "s", split_dropping_trailing("s", "-").alias("p"), mask_card("s").alias("m"),
        mask_card(mask_card("s")).alias("mm")).collect()
    for r in rows:
        parts = java_split(r.s, "-")
        assert r.p == parts
        expected = "xxxx" if len(parts) < 4 else "xxxx-xxxx-xxxx-" + parts[3]
        assert r.m == expected
        # Masking a masked card changes nothing, unless the kept group was
        # empty: then the trailing '-' is dropped on the second split.
        if not r.m.endswith("-"):
            assert r.mm == r.m
        else:
            assert r.mm == "xxxx"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=16), min_size=1, max_size=20))
def test_utf16_hash_matches_model(spark, texts):
    rows = one_column(spark, texts).select("s", utf16_hash("s").alias("h")).collect()
    for r in rows:
        assert r.h == java_hash(r.s)


def test_utf16_hash_golden(spark):
    rows = one_column(spark, ["", "a", "100-0000011", "\U0001F642", None]).select(
        utf16_hash("s")).collect()
    assert [r[0] for r in rows] == [0, 97, java_hash("100-0000011"), java_hash("\U0001F642"), None]


def test_truncate_to_int(spark):
    values = [4.35 * 100, -1.5, 1e20, -1e20, float("nan"), None, 2147483647.9, 0.0]
    rows = one_column(spark, values, "x double").select(truncate_to_int("x")).collect()
    assert [r[0] for r in rows] == [434, -1, 2147483647, -2147483648, 0, None, 2147483647, 0]


def test_round_two_decimals_half_even_on_binary_value(spark):
    values = [2.675, 10.125, 125.295, 0.005, 1.005, 21.689, -2.675]
    rows = one_column(spark, values, "x double").select(round_two_decimals("x")).collect()
    assert [r[0] for r in rows] == [2.67, 10.12, 125.3, 0.01, 1.0, 21.69, -2.67]


def test_parse_log_date_spellings_are_one_instant(spark):
    spellings = ["Jan 1, 2024 3:04:05 PM", "Jan 1, 2024, 3:04:05 PM",
                 "Jan 1, 2024, 3:04:05 PM", "Jan 1, 2024 12:00:00 AM", "not a date", None]
    rows = one_column(spark, spellings).select(
        F.unix_seconds(parse_log_date("s")).alias("t")).collect()
    first = 1704121445
    assert [r.t for r in rows] == [first, first, first, 1704067200, None, None]


def test_parse_log_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = one_column(spark, ["Jan 1, 2024 3:04:05 PM"]).select(
            F.unix_seconds(parse_log_date("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert t == 1704121445


@pytest.mark.parametrize("text, coffee", [
    ("Coffee", True), ("coffee", True), ("COFFEE", True), ("Coffee ", False), (" Coffee", False),
    ("Coffee Bar", False), ("Café", False), (None, None),
])
def test_equals_ignore_case(spark, text, coffee):
    got = one_column(spark, [text]).select(equals_ignore_case("s", "coffee")).first()[0]
    assert got == coffee


def test_equals_ignore_case_folds_like_char_comparison(spark):
    # Long s, dotless i and dotted capital I compare equal to s and i one
    # character at a time.
    values = ["electronicſ", "electronıcs", "ELECTRONİCS", "electronicss"]
    rows = one_column(spark, values).select(equals_ignore_case("s", "electronics")).collect()
    assert [r[0] for r in rows] == [True, True, True, False]


@pytest.mark.parametrize("card, valid", [
    ("1111-2222-3333-4444", True), ("1111 2222 3333 4444", False), ("1111222233334444", False),
    ("1111-2222-3333", False), ("1111-2222-3333-4444-", False), ("1111-2222-3333-4444-5555", False),
    ("1111-2222-3333-4444\n", False), ("١١١١-2222-3333-4444", False), (None, False),
])
def test_card_format(spark, card, valid):
    assert one_column(spark, [card]).select(card_format_valid("s")).first()[0] is valid


def test_nan_is_never_expensive(spark):
    from rillet.operators.retail import expensive
    rows = one_column(spark, [float("nan"), 5.0, 5.01], "price double").select(expensive()).collect()
    assert [r[0] for r in rows] == [False, False, True]
    assert math.isnan(float("nan"))
