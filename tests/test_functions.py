"""Tests for column expressions. All phone numbers, emails and malformed labels are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from strata.functions import identifiers, logic, money, text, times
from strata.operators.frames import from_rows


def assert_maps(spark, expression, expected, data_type="string"):
    df = from_rows(spark, [(value,) for value in expected], f"x {data_type}")
    assert dict(df.select("x", expression).collect()) == expected


def test_clean_text_capitalises_only_first_character(spark):
    expected = {
        "  bANK tRANSFER ": "Bank transfer",
        "A&B": "A&b",
        "éCLAIR": "Éclair",
        "\tPAID": "\tpaid",
        "🙂A": "🙂a",
    }
    assert_maps(spark, text.clean_text("x"), expected)


def test_clean_text_uses_one_to_one_case_mapping_and_is_idempotent(spark):
    expected = {
        "ßeta": "ßeta",
        "DİL": "Dil",
        "ΟΔΟΣ": "Οδοσ",
        "ﬁN": "ﬁn",
        "ᾳᾼ": "ᾼᾳ",
        "İİ": "İi",
        "ǆẞ": "Ǆß",
        "ᾲ": "ᾲ",
    }
    assert_maps(spark, text.clean_text("x"), expected)
    assert_maps(spark, text.clean_text(text.clean_text("x")), expected)


def test_clean_text_replaces_blanks_with_default_only_when_enabled(spark):
    assert_maps(spark, text.clean_text("x"), {None: "Unknown", "": "", "  ": ""})
    assert_maps(
        spark,
        text.clean_text("x", "none", blank_as_default=True),
        {None: "None", "  ": "None"},
    )


def test_matches_label_ignores_case_and_surrounding_spaces(spark):
    assert_maps(
        spark,
        text.matches_label("x", "Packed"),
        {" pACKED ": True, "Packed\n": False, None: False},
    )


def test_contains_ignore_case_matches_substring_in_any_ascii_case(spark):
    assert_maps(
        spark,
        text.contains_ignore_case("x", "pending"),
        {"a\nPENDING review": True, "PENDİNG": False, None: None},
    )


def test_truncate_text_counts_code_points(spark):
    assert_maps(
        spark, text.truncate_text("x", 2), {"🙂é!": "🙂é", "a": "a", None: None}
    )


def test_assert_max_length_raises_on_overlong_value(spark):
    assert_maps(spark, text.assert_max_length("x", 5), {"12345": "12345", None: None})
    with pytest.raises(SparkRuntimeException, match="longer than 5 characters: 123456"):
        assert_maps(spark, text.assert_max_length("x", 5), {"123456": None})


def test_normalise_phone_standardises_prefix_and_is_idempotent(spark):
    expected = {
        "0201": "+62201",
        "62201": "+62201",
        " +62201 ": "+62201",
        "(0) 1": "(0) 1",
        " ": "",
        None: None,
    }
    normalised = identifiers.normalise_phone("x")
    assert_maps(spark, normalised, expected)
    assert_maps(spark, identifiers.normalise_phone(normalised), expected)


def test_is_valid_phone_requires_ascii_digits_after_prefix(spark):
    expected = {
        "+621": True,
        "+62": False,
        "+621\n": False,
        "+62１": False,
        None: False,
    }
    assert_maps(spark, identifiers.is_valid_phone("x"), expected)


def test_normalise_email_converts_blank_to_null(spark):
    assert_maps(
        spark,
        identifiers.normalise_email("x"),
        {" A.b+C@Example.com ": "a.b+c@example.com", " ": None},
    )


def test_order_id_parse_and_format_round_trip(spark):
    parts = identifiers.parse_order_id("x")
    formatted = F.when(
        parts.isNotNull(),
        identifiers.format_order_id(parts.load_kind, parts.counter, parts.suffix),
    )
    malformed = dict.fromkeys(
        [
            "ORD-INIT-1-0a1b2c",
            "ORD-INIT-1-0A1B2C\n",
            f"ORD-INIT-{'9' * 19}-0A1B2C",
            "ORD",
            "",
        ]
    )
    assert_maps(
        spark, formatted, {"ORD-INCR-12-0A1B2C": "ORD-INCR-12-0A1B2C", **malformed}
    )


def test_null_condition_matches_no_label(spark):
    conditions = {"big": F.col("x") > 9, "positive": F.col("x") > 0}
    assert_maps(
        spark,
        logic.first_matching_label(conditions, "other"),
        {10: "big", 1: "positive", None: "other"},
        "int",
    )
    assert_maps(
        spark,
        logic.all_matching_labels(conditions),
        {10: ["big", "positive"], None: []},
        "int",
    )


def test_sums_treat_nulls_as_zero_or_propagate_them(spark):
    df = from_rows(
        spark, [(Decimal("0.10"),), (Decimal("0.20"),), (None,)], "x decimal(18,2)"
    )
    assert df.agg(
        money.sum_nulls_as_zero("x"), money.sum_propagating_nulls("x")
    ).first() == (Decimal("0.30"), None)


def test_time_functions_ignore_session_time_zone(session):
    before_dst = datetime(2026, 3, 8, 1)
    dst_gap_start = datetime(2026, 3, 8, 2)
    timestamp = dst_gap_start + timedelta(minutes=30, microseconds=1)
    seconds = times.seconds_between(times.timestamp_ntz_literal(before_dst), "x")
    assert_maps(session, seconds, {timestamp: Decimal("5400.000001")}, "timestamp_ntz")
    assert_maps(
        session,
        times.truncate_to_hour("x"),
        {timestamp: dst_gap_start},
        "timestamp_ntz",
    )
    assert_maps(
        session,
        times.truncate_to_month("x"),
        {datetime(2026, 4, 1): date(2026, 4, 1)},
        "timestamp_ntz",
    )

    tz_aware = datetime(2026, 3, 8, 9, tzinfo=timezone(timedelta(hours=7)))
    assert session.range(1).select(
        times.to_utc_timestamp_ntz(times.timestamp_literal(tz_aware))
    ).first() == (dst_gap_start,)
