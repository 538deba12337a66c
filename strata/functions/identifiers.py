"""Canonical forms of phone numbers, email addresses and order ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.logic import as_column
from strata.functions.text import normalise_for_comparison, is_blank

# Calling code of the shop's country.
COUNTRY_CODE = "62"

# An order id consists of the load type that created it, a counter and six hexadecimal digits.
ORDER_ID_FORMAT = "ORD-%s-%d-%s"
ORDER_ID_PATTERN = r"\AORD-(INIT|INCR)-([0-9]{1,18})-([0-9A-F]{6})\z"


def normalise_phone(phone: Column | str, country_code: str = COUNTRY_CODE) -> Column:
    """Trim a phone number and replace a leading ``0`` or bare country code with ``+<country code>``."""
    return F.regexp_replace(F.trim(phone), rf"\A(0|{country_code})", f"+{country_code}")


def classify_phone_format(
    phone: Column | str, country_code: str = COUNTRY_CODE
) -> Column:
    """Classify a phone number's format as local, country, international, missing or other."""
    trimmed = F.trim(phone)
    return (
        F.when(is_blank(phone), "missing")
        .when(trimmed.startswith("0"), "local")
        .when(trimmed.startswith(country_code), "country")
        .when(trimmed.startswith(f"+{country_code}"), "international")
        .otherwise("other")
    )


def is_valid_phone(
    normalised_phone: Column | str, country_code: str = COUNTRY_CODE
) -> Column:
    """Return whether a normalised number is ``+<country code>`` followed only by digits; false for null."""
    return F.coalesce(
        as_column(normalised_phone).rlike(rf"\A\+{country_code}[0-9]+\z"), F.lit(False)
    )


def normalise_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return F.nullif(normalise_for_comparison(email), F.lit(""))


def parse_order_id(order_id: Column | str) -> Column:
    """Parse an order id into a struct of ``load_kind``, ``counter`` and ``suffix``; null if malformed."""
    parts = F.split(order_id, "-")
    parsed = F.struct(
        parts[1].alias("load_kind"),
        parts[2].try_cast("bigint").alias("counter"),
        parts[3].alias("suffix"),
    )
    return F.when(as_column(order_id).rlike(ORDER_ID_PATTERN), parsed)


def format_order_id(
    load_kind: Column | str, counter: Column | str, suffix: Column | str
) -> Column:
    """Build an order id from its components."""
    return F.format_string(ORDER_ID_FORMAT, load_kind, counter, F.upper(suffix))
