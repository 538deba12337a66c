"""Test duplicate account grouping against a Python set-merging reference. Emails and phone numbers are synthetic."""

import re
from random import Random

from strata.queries.cleaning import duplicate_account_groups
from tests.odd_shop import write_export
from tests.support import to_multiset, connect_duckdb


def expected_groups(export_dir):
    with connect_duckdb(export_dir) as connection:
        users = connection.execute(
            "SELECT user_id, email, phone_number FROM users"
        ).fetchall()
    groups = {user_id: {user_id} for user_id, _, _ in users}
    first_user_by_key = {}
    for user_id, email, phone in users:
        email = (email or "").strip(" ").lower()
        phone = re.sub("^(0|62)", "+62", (phone or "").strip(" "))
        for match_key, is_valid in (
            (email, "@" in email),
            (phone, re.fullmatch(r"\+62[0-9]+", phone)),
        ):
            if is_valid:
                merged_group = (
                    groups[user_id]
                    | groups[first_user_by_key.setdefault(match_key, user_id)]
                )
                groups.update(dict.fromkeys(merged_group, merged_group))
    return to_multiset(
        (user_id, min(group), len(group)) for user_id, group in groups.items()
    )


def test_groups_match_reference_for_all_shop_variants(shops):
    for session, export_dir in shops.values():
        assert to_multiset(
            duplicate_account_groups(session, export_dir)
        ) == expected_groups(export_dir)


def test_long_chain_in_random_order_forms_one_group(spark, tmp_path):
    linked_users = [
        dict(
            user_id=user_id,
            email=f"link{i // 2}@example.com",
            phone_number=f"08{(i + 1) // 2}",
        )
        for i, user_id in enumerate(Random(2).sample(range(2000), 2000))
    ]
    groups_df = duplicate_account_groups(
        spark, write_export(tmp_path, {"users": linked_users})
    )
    assert to_multiset(groups_df) == to_multiset(
        (user_id, 0, 2000) for user_id in range(2000)
    )
