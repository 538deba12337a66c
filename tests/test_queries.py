"""Tests that each query with reference SQL matches it on the typical, edge-case and empty shop datasets."""

import pytest

from strata.queries import (
    amounts,
    analysis,
    cleaning,
    histories,
    loads,
    merges,
    profiles,
    quality,
)
from tests.support import SHOP_VARIANTS, comparisons_ahead

QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (
        loads,
        merges,
        histories,
        amounts,
        analysis,
        cleaning,
        profiles,
        quality,
    )
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module")
def comparisons(request, shops):
    with comparisons_ahead(request, shops, QUERIES) as futures:
        yield futures


@pytest.mark.whole_tables
@pytest.mark.parametrize("shop", SHOP_VARIANTS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, shop):
    comparisons[name, shop].result()
