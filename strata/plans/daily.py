"""Daily job that loads all bronze tables, then all silver tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from strata.lake.layout import Lake
from strata.plans.bronze import Lookback, load_bronze
from strata.plans.entries import SHOP_TABLE_CONFIGS, TableConfig
from strata.plans.runs import LoadReport, is_already_loaded
from strata.plans.silver import SHOP_FACTS, Fact, SqlModel, load_silver
from strata.sources.base import Source

ONE_DAY = timedelta(days=1)

# Validates the loaded bronze layer and raises to block the silver load.
QualityGate = Callable[[Lake, datetime], object]


def run_daily_load(
    source: Source,
    lake: Lake,
    interval_start: datetime | Lookback,
    load_time: datetime,
    *,
    entries: Sequence[TableConfig] = SHOP_TABLE_CONFIGS,
    facts: Sequence[Fact | SqlModel] = SHOP_FACTS,
    gate: QualityGate | None = None,
) -> list[LoadReport]:
    """Load changes since ``interval_start`` into bronze, then add the new row versions to silver.

    Silver starts only after all bronze tables have loaded and the optional quality ``gate`` has passed.
    After a failure, retry with the same arguments: tables already completed by this load are skipped
    and the rest are loaded. A different interval start requires a later load time.
    """
    reports = load_bronze(source, lake, interval_start, load_time, entries)
    is_silver_loaded = facts and all(
        is_already_loaded(lake.silver(fact.name), load_time) for fact in facts
    )
    if gate and not is_silver_loaded:
        gate(lake, load_time)
    return reports + load_silver(lake, load_time, facts)


def backfill_daily_loads(
    get_source_as_of: Callable[[datetime], Source],
    lake: Lake,
    first_day: date,
    last_day: date,
    *,
    entries: Sequence[TableConfig] = SHOP_TABLE_CONFIGS,
    facts: Sequence[Fact | SqlModel] = SHOP_FACTS,
    gate: QualityGate | None = None,
) -> dict[date, list[LoadReport]]:
    """Run the midnight (UTC) load for each date in an inclusive range, each covering the previous day.

    ``get_source_as_of`` returns the source as of a timestamp. To resume an interrupted backfill, rerun the
    same range: completed days are reported without reloading, and loading resumes at the first incomplete day.
    """
    reports = {}
    for day_offset in range((last_day - first_day).days + 1):
        midnight = datetime.combine(first_day, time()) + day_offset * ONE_DAY
        reports[midnight.date()] = run_daily_load(
            get_source_as_of(midnight),
            lake,
            midnight - ONE_DAY,
            midnight,
            entries=entries,
            facts=facts,
            gate=gate,
        )
    return reports
