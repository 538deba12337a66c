"""Tests for SCD Type 2 history tables: snapshots, deletes and late-arriving changes."""

from random import Random

import pytest
from strata.operators.history import build_initial_versions
from tests.support import to_multiset, day

SCHEMA = "id string, state string, changed timestamp_ntz"


def versions(table):
    return to_multiset(
        table.read().select("id", "state", "valid_from", "valid_to", "end_reason")
    )


def test_scd_id_is_independent_of_session_time_zone(spark, large):
    query = "SELECT 1 AS id, TIMESTAMP_LTZ '2026-03-01 00:00:00Z' AS changed"
    assert (
        len(
            {
                build_initial_versions(session.sql(query), "id", "changed")
                .first()
                .scd_id
                for session in (spark, large)
            }
        )
        == 1
    )
