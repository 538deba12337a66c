"""The jobs as commands, for a scheduler to call. A refused job prints why and exits with status 1."""

from __future__ import annotations

import csv
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from strata.errors import StrataError
from strata.lake import catalog
from strata.lake.layout import Lake
from strata.lake.retention import find_obsolete_folders
from strata.plans.bronze import Lookback
from strata.plans.configuration import Configuration
from strata.plans.daily import ONE_DAY, backfill_daily_loads, run_daily_load
from strata.plans.erasure import erase_accounts
from strata.plans.models import EVALUATION_KEY
from strata.plans.quality import quality_gate
from strata.plans.runs import get_last_load_time, reports_to_dataframe
from strata.plans.selections import select, materialise_query
from strata.runtime.session import build_session
from strata.sources.database import open_source
from strata.sources.export import Export
from strata.sources.shop import SHOP_SYSTEM, SHOP_TABLES
from strata.streaming.changes import (
    HourlyOrderChanges,
    OrderUpsert,
    ShippingChangeLog,
    UserHistory,
)
from strata.streaming.pairing import LineEnrichment, PaymentMatch

STREAM_JOBS = {
    job.name: job
    for job in (
        OrderUpsert,
        UserHistory,
        ShippingChangeLog,
        HourlyOrderChanges,
        PaymentMatch,
        LineEnrichment,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    try:
        options.command(Lake(build_session(), options.lake), options)
    except StrataError as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0


def load(lake: Lake, options: Namespace) -> None:
    """Load bronze, then silver. After a failure, run it again with the same load time."""
    own_tables = vars(Configuration.read(options.entries)) if options.entries else {}
    declared = () if own_tables else SHOP_TABLES
    source = open_source(
        lake.spark, options.source, declared, options.system, **options.connection
    )
    start = options.lookback or options.interval_start or options.load_time - ONE_DAY
    gate = (
        partial(quality_gate, limits=options.gate) if options.gate is not None else None
    )
    reports = run_daily_load(
        source, lake, start, options.load_time, gate=gate, **own_tables
    )
    _show_report(
        reports_to_dataframe(
            lake.spark, "load_time string", {str(options.load_time): reports}
        )
    )


def replay(lake: Lake, options: Namespace) -> None:
    """Run the load of every midnight in a range of days, from an export and its change logs."""
    reports = backfill_daily_loads(
        Export(lake.spark, options.source).replayed,
        lake,
        options.first_day,
        options.last_day,
    )
    _show_report(reports_to_dataframe(lake.spark, "run_date date", reports))


def stream(lake: Lake, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in an inbox."""
    job = STREAM_JOBS[options.job](lake, Export(lake.spark, options.source))
    job.start(
        job.read_inbox(options.inbox, options.files_per_batch), options.every
    ).awaitTermination()


def sql(lake: Lake, options: Namespace) -> None:
    """Select from tables called <layer>_<name>, and store the whole result or print it as CSV."""
    source = (
        open_source(lake.spark, options.source, tables=(), **options.connection)
        if options.source
        else None
    )
    if options.into:
        table = materialise_query(options.statement, source, lake, options.into)
        print(f"{table.path}: {table.version().rows} rows")
    else:
        rows = select(options.statement, source, lake)
        printer = csv.writer(sys.stdout, lineterminator="\n")
        printer.writerow(rows.columns)
        printer.writerows(rows.toLocalIterator())


def erase(lake: Lake, options: Namespace) -> None:
    """Erase accounts from every table, and print the folders of earlier states, which you then have to delete."""
    for folder in erase_accounts(lake, lake.spark.read.parquet(options.ids)):
        print(folder)


def status(lake: Lake, _options: Namespace) -> None:
    """List the lake's tables."""
    for (layer, name), table in lake.tables().items():
        version = table.version()
        sizes = f"{version.rows} rows, {version.changed_rows} changed since it was compacted"
        print(
            f"{layer}/{name}: version {version.number}, {sizes}, last load {get_last_load_time(version) or 'none'}"
        )
        if EVALUATION_KEY in version.marks:
            print(
                "  tested by {metric}: {model}, against {baseline} for a guess".format(
                    **version.marks[EVALUATION_KEY]
                )
            )


def compact(lake: Lake, options: Namespace) -> None:
    """Compact every table, and print the data folders that may then be deleted."""
    for table in lake.tables().values():
        table.compact()
        for folder in find_obsolete_folders(table, options.keep_versions):
            print(folder)


def register(lake: Lake, _options: Namespace) -> None:
    """Compact every table, and enter it in the session's catalog as <layer>.<name>."""
    for (layer, name), table in lake.tables().items():
        catalog.register(table, layer, name)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="strata", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable[[Lake, Namespace], None]) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.add_argument("--lake", required=True, help="the lake's root folder")
        added.set_defaults(command=run)
        return added

    loading = command(load)
    loading.add_argument(
        "--source", required=True, help="a jdbc: URL, or the folder of a Parquet export"
    )
    loading.add_argument(
        "--connection",
        type=_json_file,
        default={},
        help="JSON file of database settings",
    )
    loading.add_argument(
        "--system", default=SHOP_SYSTEM, help="what loaded rows carry in _source_system"
    )
    loading.add_argument(
        "--load-time",
        required=True,
        type=datetime.fromisoformat,
        help="identifies the load; UTC",
    )
    start = loading.add_mutually_exclusive_group()
    start.add_argument(
        "--interval-start",
        type=datetime.fromisoformat,
        help="default: a day before the load time",
    )
    start.add_argument(
        "--lookback",
        type=_hours,
        help="start this many hours before the newest stored change",
    )
    tables = loading.add_mutually_exclusive_group()
    tables.add_argument(
        "--entries", help="JSON file that declares your own extracts and histories"
    )
    tables.add_argument(
        "--gate",
        type=_json_file,
        nargs="?",
        const={},
        help="check quality; takes a limits file",
    )

    replaying = command(replay)
    replaying.add_argument(
        "--source",
        required=True,
        help="the folder of a Parquet export with change logs",
    )
    replaying.add_argument("--first-day", required=True, type=date.fromisoformat)
    replaying.add_argument("--last-day", required=True, type=date.fromisoformat)

    streaming = command(stream)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--source", required=True, help="the Parquet export from before the feeds began"
    )
    streaming.add_argument(
        "--inbox", required=True, help="a folder with one subfolder per feed"
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--every",
        help="keep running, e.g. '1 minute'; default: stop when the inbox is read",
    )

    selecting = command(sql)
    selecting.add_argument("statement")
    selecting.add_argument(
        "--source", help="a jdbc: URL or an export, whose tables are then source_<name>"
    )
    selecting.add_argument(
        "--connection",
        type=_json_file,
        default={},
        help="JSON file of database settings",
    )
    selecting.add_argument(
        "--into",
        help="store the result as the table marts_<name>, instead of printing it",
    )

    command(erase).add_argument(
        "--ids", required=True, help="Parquet file or folder with a column user_id"
    )
    command(status)
    command(register)
    command(compact).add_argument("--keep-versions", type=int, default=10)
    return parser


def _show_report(report: DataFrame) -> None:
    report.show(report.count(), truncate=False)


def _json_file(path: str) -> Any:
    return json.loads(Path(path).read_text())


def _hours(number: str) -> Lookback:
    return Lookback(timedelta(hours=float(number)))
