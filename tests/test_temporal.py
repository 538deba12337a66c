"""Tests for temporal joins, checked against brute-force pairwise comparison."""

from random import Random

from strata.operators.frames import from_rows
from strata.operators.history import build_history_by_time
from strata.operators.history_audit import count_history_violations
from strata.operators.temporal import as_of_join, overlap_join
from tests.support import to_multiset, day

FAR_FUTURE = day(10_000)
STATE_SCHEMA = "key string, at timestamp_ntz, position bigint"


def random_rows(seed, num_rows, keys):
    """Generate (key, timestamp, unique ID) rows with many tied timestamps."""
    rng = Random(seed)
    return [
        (rng.choice(keys), day(1, rng.randrange(400)), row_id)
        for row_id in range(num_rows)
    ]


def test_as_of_join_returns_latest_state_at_or_before_event(session):
    states = [*random_rows(1, 300, ["hot", "hot", "b", "c", None]), ("b", None, 999)]
    events = random_rows(2, 300, ["hot", "hot", "b", "unknown", None])
    joined_df = as_of_join(
        from_rows(
            session, events + events[:50], "key string, time timestamp_ntz, id bigint"
        ),
        from_rows(session, states, STATE_SCHEMA),
        key="key",
        time="time",
        event_id="id",
        change_column="at",
        position="position",
    )

    def get_position_as_of(key, time):
        candidates = [
            (ts, position)
            for state_key, ts, position in states
            if key and state_key == key and ts and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = (
        (event_id, get_position_as_of(key, time)) for key, time, event_id in events
    )
    assert to_multiset(joined_df.select("id", "state.position")) == to_multiset(
        expected
    )


def test_overlap_join_splits_intervals_across_multi_block_histories(
    session, monkeypatch
):
    monkeypatch.setattr("strata.operators.temporal.BLOCKS_PER_TASK", 2)
    states = random_rows(3, 400, ["long"] * 12 + ["short"])
    history_df = build_history_by_time(
        from_rows(session, states, STATE_SCHEMA), "key", "at", "position"
    ).drop("at")
    end_times = (time for _, time, _ in random_rows(4, 120, ["any"]))
    intervals = [
        (key, row_id, start, end if end > start else None)
        for (key, start, row_id), end in zip(
            random_rows(5, 120, ["long", "short", "unknown", None]), end_times
        )
    ]
    schema = "key string, id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    joined_df = overlap_join(
        from_rows(session, intervals, schema), history_df, "key", "id"
    )

    intersections = (
        (
            row_id,
            max(start, version.valid_from),
            min(end or FAR_FUTURE, version.valid_to or FAR_FUTURE),
            version.position,
        )
        for version in history_df.collect()
        for key, row_id, start, end in intervals
        if key == version.key
    )
    expected = (
        (row_id, start, None if end == FAR_FUTURE else end, position)
        for row_id, start, end, position in intersections
        if start < end
    )
    assert to_multiset(joined_df.drop("key")) == to_multiset(expected)


def test_history_violation_counts_match_brute_force(session):
    rng = Random(6)
    keys = [*[0] * 15, *range(30)]
    times = [None, *map(day, range(1, 25))]
    versions = [
        (rng.choice(keys), rng.choice(times), rng.choice(times)) for _ in range(150)
    ]
    history_df = from_rows(
        session, versions, "key int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )

    def count_expected_violations(key):
        intervals = [
            (start, end) for version_key, start, end in versions if version_key == key
        ]
        with_start = [(start, end or FAR_FUTURE) for start, end in intervals if start]
        valid = [(start, end) for start, end in with_start if start < end]
        overlap_count = sum(
            sum(
                start < other_end and other_start < end
                for other_start, other_end in valid
            )
            > 1
            for start, end in valid
        )
        is_open = [end is None for _, end in intervals]
        return (
            key,
            len(intervals),
            sum(is_open),
            len(intervals) - len(with_start),
            len(with_start) - len(valid),
            overlap_count,
        )

    assert to_multiset(count_history_violations(history_df, "key")) == to_multiset(
        map(count_expected_violations, {key for key, _, _ in versions})
    )
