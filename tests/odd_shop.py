"""A small edge-case shop dataset. It guarantees only that keys are unique and log rows sharing an ID are identical.

All values are synthetic, including the emails, phone numbers, password hashes and deliberately
garbled text. Most foreign keys are skewed so that a third of the rows reference one key, a tenth of
all values are null, timestamps include ties and boundary values, and commit times are out of log order.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from strata.sources.shop import MONEY, ORDER_JOURNAL, ORDERS, SHOP_TABLES, TIME

ROW_COUNTS = dict(
    users=40,
    user_addresses=60,
    brands=5,
    categories=5,
    products=12,
    shop_orders=90,
    payments=120,
    shipping=90,
)
ROW_COUNTS["order_items"] = 240
LOG_ROW_COUNT = 400
# Extra keys with no row in the table: some appear in its change log, and the rest are dangling references.
LOGGED_KEYS, DANGLING_KEYS = 12, 4

EDGE_CASE_ORDER_IDS = [
    "ord-init-1-00000a",
    "ORD-INIT-1-00000A ",
    "ORD-INIT-2-00000A\n",
    "",
    "O'x" * 20,
    "ORD-INCR-１-00000A",
]
TEXT_VALUES_BY_COLUMN = {
    "order_status": [
        "Completed",
        "Completed",
        "Pending",
        "Cancelled",
        "Pending Manual Review",
        "x" * 51,
    ],
    "shipping_status": ["Delivered", "Packed", "Returned To Sender Depot"],
    "payment_status": ["Success", "Success", "Failed"],
    "courier_name": ["Swift Parcel Express", "Swift Parcel Economy", "éclair"],
    "tracking_number": [
        "1234567890123",
        "12345678901234567890123456",
        "12345678901234567890000000",
    ],
    "email": [
        *(f"user{i}@example.com" for i in range(25)),
        "no-at-sign",
        "ÄB@example.com",
    ],
    "phone_number": [
        *(f"{prefix}80{i}" for prefix in ("0", "62", "+62") for i in range(12)),
        "0",
        "(0) 1-2",
    ],
}
DEFAULT_TEXT_VALUES = ["Bank Transfer", "Ñandú 🙂", 'a,"b"\nc', "ßeta", "DİL ΟΔΟΣ"]
AMOUNTS = [
    "0",
    "-5.25",
    "15000",
    "15000",
    "16000",
    "30000",
    "100000",
    "15500.50",
    "9999999999999.99",
]
AMOUNTS = [*AMOUNTS * 2, "99999999999999.99", "9999999999999999.99"]
TIMESTAMPS = [
    *(datetime(2026, 3, 27) + timedelta(days=days) for days in range(10)),
    datetime(2024, 12, 31, 23),
    datetime(2025, 6, 30, 23),
    datetime(2025, 6, 30, 23),
    # Falls in the daylight saving time gap in North American time zones.
    datetime(2026, 3, 8, 2),
    datetime(1969, 12, 31, 23, 30),
    datetime(2999, 1, 1),
]
DELAYS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
]


def generate_edge_case_rows(seed=1):
    """Generate rows as dictionaries for every table and change log, keyed by name."""
    rng = Random(seed)
    keys_by_column = {
        table.key: _keys(
            table.key, ROW_COUNTS[table.name] + LOGGED_KEYS + DANGLING_KEYS
        )
        for table in SHOP_TABLES
    }

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def generate_timestamp():
        return rng.choice(TIMESTAMPS) + rng.choice(
            [*DELAYS, timedelta(seconds=rng.randrange(86_400))]
        )

    def generate_value(column, data_type):
        if rng.random() < 0.1:
            return None
        if column in keys_by_column:
            return sample_skewed(keys_by_column[column])
        if data_type == TIME:
            return generate_timestamp()
        if data_type == MONEY:
            return Decimal(rng.choice(AMOUNTS))
        if column in ("quantity", "weight_grams"):
            return rng.choice([1, 1, 1, 2, 0, -1, 2**31 - 1])
        text = sample_skewed(TEXT_VALUES_BY_COLUMN.get(column, DEFAULT_TEXT_VALUES))
        return rng.choice(
            [
                *[text] * 6,
                text.upper(),
                text.swapcase(),
                f"  {text} ",
                f"\t{text}",
                "",
                "  ",
            ]
        )

    def generate_row(table, key):
        return {
            column: generate_value(column, data_type)
            for column, data_type in table.columns.items()
        } | {table.key: key}

    tables = {}
    for table in SHOP_TABLES:
        tables[table.name] = [
            generate_row(table, key)
            for key in keys_by_column[table.key][: ROW_COUNTS[table.name]]
        ]
        if table.log:
            logged_keys = keys_by_column[table.key][:-DANGLING_KEYS]
            log_rows = [
                generate_row(table, sample_skewed(logged_keys))
                | dict(change_id=n - 5, committed_at=generate_timestamp())
                for n in range(LOG_ROW_COUNT)
            ]
            log_rows += [sample_skewed(log_rows) for _ in range(LOG_ROW_COUNT // 4)]
            tables[table.log] = rng.sample(log_rows, len(log_rows))

    def generate_journal_row(change_id):
        key = sample_skewed(keys_by_column["order_id"][::3])
        operation = rng.choice(["insert", "update", "DELETE", *["delete"] * 2])
        payload = (
            {ORDERS.key: key} if operation == "delete" else generate_row(ORDERS, key)
        )
        committed_at = datetime(2026, 4, 4) + timedelta(
            days=change_id * 4 // LOG_ROW_COUNT + rng.choice([-1, 0, 0, 0.5, 1])
        )
        return payload | dict(
            change_id=change_id, committed_at=committed_at, operation=operation
        )

    journal_rows = [
        generate_journal_row(change_id) for change_id in range(LOG_ROW_COUNT)
    ]
    journal_rows += journal_rows[::7]
    return tables | {ORDER_JOURNAL.name: rng.sample(journal_rows, len(journal_rows))}


def _keys(column, count):
    if column == "order_id":
        valid_ids = [
            f"ORD-{('INIT', 'INCR')[n % 2]}-{n % 7}-{n:06X}"
            for n in range(count - len(EDGE_CASE_ORDER_IDS))
        ]
        return [valid_ids[0], *EDGE_CASE_ORDER_IDS, *valid_ids[1:]]
    return [7, -3, 0, 2**62, *(99_990 + 3 * i for i in range(count - 4))]


def write_export(export_dir, rows_by_table):
    """Write a Parquet export with the given rows; all other tables and change logs are empty."""
    schemas = {table.name: table.schema for table in (*SHOP_TABLES, ORDER_JOURNAL)}
    schemas |= {table.log: table.log_schema for table in SHOP_TABLES if table.log}
    export_dir.mkdir(exist_ok=True)
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), to_arrow_schema(schema)),
            export_dir / f"{name}.parquet",
        )
    return export_dir
