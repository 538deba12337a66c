"""Tests for merge, update and append operations."""

from random import Random

import pytest
from pyspark.sql import functions as F

from strata.errors import DuplicateKeyError, SchemaError
from strata.lake.statements import (
    append_new,
    append_with_surrogate_keys,
    get_max_key,
    merge_into,
    merge_latest,
    update_where,
)
from strata.operators.frames import from_rows
from tests.support import to_multiset

SCHEMA = "id string, colour string, size bigint"
TARGET_ROWS = [("a", "red", 1), ("b", "blue", 2), (None, "grey", 3)]


@pytest.fixture
def stored(table):
    table.replace(from_rows(table.spark, TARGET_ROWS, SCHEMA))
    return table


def merge(table, rows, schema=SCHEMA, keys="id", **options):
    return merge_into(table, from_rows(table.spark, rows, schema), keys, **options)


def test_merge_matches_keys_exactly_and_overwrites_with_nulls(stored):
    batch = [("a", None, 9), ("A", "red", 1), ("b ", "red", 1)]
    version = merge(stored, batch).version
    assert (version.inserted, version.updated, version.rows) == (2, 1, 5)
    merge(stored, batch)
    assert to_multiset(stored.read()) == to_multiset([*batch, *TARGET_ROWS[1:]])


def test_merge_never_matches_null_keys(stored):
    merge(stored, [(None, "white", 4)])
    assert to_multiset(stored.read()) == to_multiset([*TARGET_ROWS, (None, "white", 4)])


def test_merge_supports_composite_keys(stored):
    merge(stored, [("a", "red", 7), ("a", "pink", 8)], keys=["id", "colour"])
    assert to_multiset(stored.read()) == to_multiset(
        [("a", "red", 7), ("a", "pink", 8), *TARGET_ROWS[1:]]
    )


def test_merge_rejects_multiple_source_rows_per_target_row(stored):
    with pytest.raises(DuplicateKeyError, match="'id': 'b'"):
        merge(stored, [("a", "new", 0), ("b", "new", 0), ("b", "new", 0)])
    assert stored.version().number == 1


def test_merge_inserts_unmatched_duplicates_then_updates_all_of_them(stored):
    merge(stored, [("c", "one", 1), ("c", "two", 2)])
    assert merge(stored, [("c", "both", 3)]).version.updated == 2
    assert to_multiset(stored.read()) == to_multiset(
        [*TARGET_ROWS, ("c", "both", 3), ("c", "both", 3)]
    )


def test_merge_writes_only_listed_columns(stored):
    merge(stored, [("a", "new", 9), ("c", "new", 9)], columns=["colour"])
    assert to_multiset(stored.read()) == to_multiset(
        [("a", "new", 1), ("c", "new", None), *TARGET_ROWS[1:]]
    )


def test_merge_reports_schema_drift_and_rejects_it_unless_allowed(stored):
    batch = [(5.0, "new", "a"), (6.0, "new", "c")]
    schema = "weight double, colour string, id string"
    with pytest.raises(
        SchemaError, match="added columns: weight; absent columns: size"
    ):
        merge(stored, batch, schema)
    drift = merge(stored, batch, schema, allow_drift=True).drift
    assert (drift.added, drift.absent) == (("weight",), ("size",))
    unchanged_rows = [(*row, None) for row in TARGET_ROWS[1:]]
    assert to_multiset(stored.read()) == to_multiset(
        [("a", "new", 1, 5.0), ("c", "new", None, 6.0), *unchanged_rows]
    )


def test_merge_rejects_type_changes_even_when_drift_is_allowed(stored):
    with pytest.raises(SchemaError, match="retyped columns: size"):
        merge(
            stored,
            [("a", "red", "1")],
            "id string, colour string, size string",
            allow_drift=True,
        )


def test_merge_commits_inserts_updates_and_deletes_in_one_version(stored):
    source_keys_df = from_rows(stored.spark, [("c",)], "id string")
    version = merge(
        stored, [("a", "new", 1), ("c", "new", 1)], source_keys=source_keys_df
    ).version
    assert (version.number, version.inserted, version.updated, version.deleted) == (
        2,
        1,
        1,
        1,
    )
    assert to_multiset(stored.read(version)) == to_multiset(
        [("a", "new", 1), ("c", "new", 1), TARGET_ROWS[2]]
    )


def test_late_arriving_change_does_not_overwrite_newer_record(stored):
    for batch in (
        [("a", "newest", 7), ("a", "older", 5), ("a", "newest", 7)],
        [("a", "late", 6), ("c", "late", 1)],
    ):
        merge_latest(stored, from_rows(stored.spark, batch, SCHEMA), "id", "size")
    assert to_multiset(stored.read()) == to_multiset(
        [("a", "newest", 7), ("c", "late", 1), *TARGET_ROWS[1:]]
    )


@pytest.mark.parametrize(
    ("limit", "chosen"), [(None, {1, 3, 5}), (2, {1, 3}), (0, set())]
)
def test_update_applies_limit_in_key_order(table, limit, chosen):
    table.replace(
        from_rows(
            table.spark,
            [(row_id, "old") for row_id in (5, 0, 3, 2, 1)],
            "id int, state string",
        )
    )
    version = update_where(
        table, "id", F.col("id") % 2 == 1, {"state": F.lit("new")}, limit
    )
    assert version.updated == len(chosen)
    assert to_multiset(table.read()) == to_multiset(
        (row_id, "new" if row_id in chosen else "old") for row_id in (5, 0, 3, 2, 1)
    )


def test_update_rejects_key_changes_and_skips_null_keys(stored):
    with pytest.raises(SchemaError, match="key"):
        update_where(stored, "id", F.lit(True), {"id": F.lit("z")})
    update_where(stored, "id", F.lit(True), {"size": F.col("size") + 10})
    assert to_multiset(stored.read().select("size")) == to_multiset(
        [(11,), (12,), (3,)]
    )


def test_append_new_deduplicates_and_skips_existing_keys(table):
    for ids in ([5, 5, 6], [1, 6, 9, 9], [], [5]):
        append_new(
            table,
            from_rows(table.spark, [(row_id,) for row_id in ids], "id bigint"),
            "id",
        )
    assert to_multiset(table.read()) == to_multiset([(1,), (5,), (6,), (9,)])


def test_surrogate_keys_are_consecutive_and_stable(table):
    rng = Random(5)
    rows = [
        (f"row {i:03}", rng.choice([None, 0, 0, rng.randrange(50)])) for i in range(300)
    ]
    assert get_max_key(table, "key") == 0
    for batch in (rows[:200], rows[100:], rows):
        append_with_surrogate_keys(
            table,
            from_rows(table.spark, batch, "name string, rank int"),
            "name",
            "key",
            [F.col("rank")],
        )

    def sort_by_rank(batch):
        return sorted(batch, key=lambda row: (-1 if row[1] is None else row[1], row[0]))

    expected = enumerate(sort_by_rank(rows[:200]) + sort_by_rank(rows[200:]), start=1)
    assert to_multiset(table.read()) == to_multiset(
        (*row, key) for key, row in expected
    )
