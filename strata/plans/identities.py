"""Normalise contact details and business ids, and identify duplicate or linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.identifiers import (
    normalise_email,
    is_valid_phone,
    normalise_phone,
    parse_order_id,
    classify_phone_format,
)
from strata.functions.text import normalise_for_comparison
from strata.operators.components import group_linked_records
from strata.operators.constraints import flag_duplicates
from strata.operators.skew import lookup, with_group_stats
from strata.sources.base import Source
from strata.sources.shop import ADDRESSES, ORDERS, USERS


def normalise_phones(source: Source) -> DataFrame:
    """Return each user's ``phone`` in international format, its original format and whether the result is valid."""
    phones = source[USERS].select(
        USERS.key,
        normalise_phone("phone_number").alias("phone"),
        classify_phone_format("phone_number").alias("source_form"),
    )
    return phones.withColumn("is_valid", is_valid_phone("phone"))


def find_duplicate_emails(source: Source) -> DataFrame:
    """Return each user's normalised email, the number of accounts that share it and the first account's id."""
    emails = source[USERS].select(
        USERS.key, normalise_email("email").alias("canonical_email")
    )
    renames = {
        "copies": "accounts",
        "first_key": "first_user_id",
        "is_repeat": "is_duplicate",
    }
    return flag_duplicates(emails, USERS.key, "canonical_email").withColumnsRenamed(
        renames
    )


def group_linked_accounts(source: Source) -> DataFrame:
    """Group accounts into connected components, linked by a shared email or valid phone number."""
    email = normalise_email("email")
    phone = normalise_phone("phone_number")
    match_keys = [
        F.when(email.contains("@"), email),
        F.when(is_valid_phone(phone), phone),
    ]
    return group_linked_records(source[USERS], USERS.key, match_keys)


def collect_address_ids(source: Source) -> DataFrame:
    """Collect ``address_ids`` in ascending order for each user with at least one address.

    Each user's array is a single value, so it must fit in one task's memory. To limit its size, only the
    ids (eight bytes each) are collected, and addresses with no matching user are filtered out first.
    """
    addresses = source[ADDRESSES].select(USERS.key, ADDRESSES.key)
    matched = lookup(
        addresses,
        source[USERS].select(USERS.key),
        USERS.key,
        ADDRESSES.key,
        "left_semi",
    )
    sorted_ids = F.sort_array(F.collect_list(ADDRESSES.key))
    return matched.groupBy(USERS.key).agg(
        sorted_ids.alias("address_ids"), F.count("*").alias("address_count")
    )


def find_duplicate_addresses(source: Source) -> DataFrame:
    """Map each address to the same user's first matching address, ignoring case and surrounding whitespace."""
    text_columns = ("province", "city", "postal_code", "full_address")
    normalised = source[ADDRESSES].withColumns(
        {name: normalise_for_comparison(name) for name in text_columns}
    )
    flagged = flag_duplicates(normalised, ADDRESSES.key, USERS.key, text_columns)
    return flagged.drop(*text_columns).withColumnRenamed(
        "first_key", "first_address_id"
    )


def parse_order_ids(source: Source) -> DataFrame:
    """Return every known order id and, for valid ids, the parsed parts and the number of ids sharing the counter."""

    def parse_ids(ids: DataFrame) -> DataFrame:
        parsed = ids.select(ORDERS.key, parse_order_id(ORDERS.key).alias("parts"))
        # Give each malformed id its own grouping key to avoid one skewed null group.
        malformed_id = F.when(F.isnull("parts"), F.col(ORDERS.key)).alias("malformed")
        return parsed.select(
            ORDERS.key, F.isnotnull("parts").alias("is_valid"), "parts.*", malformed_id
        )

    with_counts = with_group_stats(
        parse_ids(source.known_keys(ORDERS)),
        ["load_kind", "counter", "malformed"],
        keys_like=parse_ids(source.keys_like(ORDERS)),
        counter_uses=F.count("*"),
    )
    return with_counts.drop("malformed").withColumn(
        "counter_uses", F.when(F.col("is_valid"), F.col("counter_uses"))
    )
