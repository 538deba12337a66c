"""Tests that streaming jobs match a pure Python reference, regardless of interruptions or how rows arrive."""

from collections import defaultdict
from datetime import timedelta
from itertools import count
from operator import itemgetter
from random import Random

import pytest

from strata.lake.table import Table
from strata.operators.frames import from_rows
from strata.sources.export import Export
from strata.streaming.pairing import LineEnrichment
from tests.odd_shop import generate_edge_case_rows
from tests.support import to_multiset, day

SHOP_ROWS = generate_edge_case_rows()


def log(name):
    return sorted(
        {row["change_id"]: row for row in SHOP_ROWS[name]}.values(),
        key=itemgetter("change_id"),
    )


def clean_label(text):
    return "Unknown" if text is None else text.strip(" ").capitalize()


def expected_latest_orders():
    latest_orders = {
        row["order_id"]: row for row in SHOP_ROWS["shop_orders"] + log("order_changes")
    }
    return [
        (order_id, row.get("change_id"), row["order_status"])
        for order_id, row in latest_orders.items()
    ]


def expected_user_versions():
    emails = {
        (row["user_id"], row["updated_at"]): row["email"]
        for row in SHOP_ROWS["users"] + log("user_changes")
    }
    for (user_id, valid_from), email in emails.items():
        if valid_from:
            later_times = (
                time
                for other_id, time in emails
                if other_id == user_id and time and time > valid_from
            )
            yield user_id, valid_from, min(later_times, default=None), email


def shipping_changes():
    return [
        (row["change_id"], clean_label(row["courier_name"])[:15])
        for row in log("shipping_changes")
    ]


def expected_hourly_changes():
    amounts_by_group = defaultdict(list)
    for row in filter(itemgetter("updated_at"), log("order_changes")):
        hour = row["updated_at"].replace(minute=0, second=0, microsecond=0)
        amounts_by_group[hour, clean_label(row["order_status"])].append(
            row["total_amount"] or 0
        )
    return [
        (*group_key, len(amounts), sum(amounts))
        for group_key, amounts in amounts_by_group.items()
    ]


def expected_payment_matches():
    successful_payments = [
        row
        for row in SHOP_ROWS["payments"]
        if clean_label(row["payment_status"]) == "Success" and row["payment_date"]
    ]
    for order in SHOP_ROWS["shop_orders"]:
        order_payments = [
            (row["payment_date"], row["payment_id"])
            for row in successful_payments
            if row["order_id"] == order["order_id"]
        ]
        ordered_at = order["order_date"]
        matches = [
            (time, key)
            for time, key in order_payments
            if ordered_at and ordered_at < time <= ordered_at + timedelta(hours=1)
        ]
        yield order["order_id"], len(matches), *min(matches, default=(None, None))


def expected_enriched_lines():
    parents = {
        row["order_id"]: ("arrived", row["updated_at"])
        for row in reversed(log("order_changes"))
    }
    parents |= {
        row["order_id"]: ("known", row["updated_at"])
        for row in SHOP_ROWS["shop_orders"]
    }
    return [
        (line["item_id"], *parents.get(line["order_id"], ("orphan", None)))
        for line in SHOP_ROWS["order_items"]
    ]


def write_feeds_in_three_files(job, input_dir):
    for feed, schema in job.feeds.items():
        rows = [
            [row[name] for name in schema.names]
            for row in Random(feed).sample(SHOP_ROWS[feed], len(SHOP_ROWS[feed]))
        ]
        from_rows(job.lake.spark, rows, schema).repartition(3).write.parquet(
            f"{input_dir}/{feed}"
        )


def fail_after_commits(monkeypatch, commit_numbers):
    """Inject a failure right after each of the given commits, numbered from 1 across all tables."""
    original_publish = Table._publish
    commit_counter = count(1)

    def publish_and_fail(table, version):
        published = original_publish(table, version)
        if next(commit_counter) in commit_numbers:
            raise RuntimeError("stopped by the test")
        return published

    monkeypatch.setattr(Table, "_publish", publish_and_fail)


def test_line_is_buffered_until_order_arrives_and_uses_earliest_change(
    spark, lake, empty_export
):
    job = LineEnrichment(lake, Export(spark, empty_export))
    job.prepare()

    def apply_batch(**rows_by_feed):
        job.apply(
            **{
                feed: from_rows(spark, rows_by_feed.get(feed, []), schema)
                for feed, schema in job.feeds.items()
            }
        )
        return (
            to_multiset(job.provisional.read().select("item_id", "user_id")),
            job.held_back.read().count(),
        )

    def create_change(change_id, user_id):
        return change_id, day(1), "new", user_id, None, None, None, None, None

    assert apply_batch(order_items=[(1, "new", None, None, None)]) == (
        to_multiset([]),
        1,
    )
    assert apply_batch(order_changes=[create_change(5, user_id=50)]) == (
        to_multiset([(1, 50)]),
        0,
    )
    assert apply_batch(
        order_changes=[create_change(3, user_id=30), create_change(9, user_id=90)]
    ) == (to_multiset([(1, 30)]), 0)


def test_micro_batch_does_not_rescan_enriched_lines_or_source(
    spark, lake, odd_export, monkeypatch
):
    source = Export(spark, odd_export)
    job = LineEnrichment(lake, source)
    job.prepare()
    with monkeypatch.context() as patch:
        patch.setattr(job, "source", None)
        patch.setattr(job.enriched, "_scan", None)
        for _ in range(2):
            job.apply(**{feed: source.read(feed) for feed in job.feeds})
    assert to_multiset(
        job.result().select("item_id", "parent_state", "updated_at")
    ) == to_multiset(expected_enriched_lines())
