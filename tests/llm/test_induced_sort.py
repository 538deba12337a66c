import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.induced_sort import build_suffix_array
from strata.llm.spill import MemoryBudget, PagedPriorityQueue
from tests.llm.corpora import random_text


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    symbols=st.sampled_from([1, 2, 3, 200]).flatmap(
        lambda max_symbol: st.lists(st.integers(1, max_symbol), max_size=80)
    ),
    copies=st.integers(1, 4),
    limit=st.sampled_from([1, 3, 50, 254]),
    budget=st.sampled_from([64, 1 << 16, 1 << 28]),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, copies, limit, budget):
    text = bytes(symbols * copies + [0])
    expected_positions = sorted(range(len(text)), key=lambda i: text[i:])
    actual = build_suffix_array(
        np.frombuffer(text, np.uint8), 256, limit, MemoryBudget(budget)
    )
    assert actual.positions.tolist() == expected_positions
    expected_lcp = [
        min(len(commonprefix([text[a:], text[b:]])), limit)
        for a, b in pairwise(expected_positions)
    ]
    assert actual.commons.tolist() == [0, *expected_lcp, 0]


def test_sort_stays_within_memory_budget_when_arrays_exceed_it():
    text = np.frombuffer((random_text(1, 30_000) * 3).encode() + b"\0", np.uint8)
    budget = 2 << 20
    expected = build_suffix_array(text, 256, 50, MemoryBudget())
    tracemalloc.start()
    try:
        actual = build_suffix_array(text, 256, 50, MemoryBudget(budget))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < budget < actual.positions.nbytes
    assert all(map(np.array_equal, actual, expected))


def test_queue_pops_spilled_tuples_in_fifo_order_per_page():
    queue = PagedPriorityQueue(np.array([0, 5, 10]), 2, MemoryBudget(16 * 32))
    for i in range(3):
        queue.push(np.array([[4 - i, 7], [i, i]]))
    assert queue.pop(0, enough=2).tolist() == [[4, 3], [0, 1]]
    assert queue.pop(0).tolist() == [[2], [2]]
    assert queue.pop(1).tolist() == [[7, 7, 7], [0, 1, 2]]
    assert not queue.pop(1).size
    queue.close()
