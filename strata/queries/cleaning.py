"""Queries that normalise text, contact details and ids, and detect duplicates in the normalised values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import identities, profiles
from strata.queries import sql
from strata.sources.export import Export
from strata.sources.shop import LABEL_COLUMNS

_LABELS = [
    (table, column) for table, columns in LABEL_COLUMNS.items() for column in columns
]


def conform_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned statuses, couriers, methods, locations and categories, counting the raw variants of each."""
    return profiles.profile_clean_labels(Export(spark, data_dir))


CONFORM_TEXT_VALUES_SQL = sql.union(
    f"""SELECT '{table}.{column}' AS column_name, clean_value, count(*) AS row_count,
        count(DISTINCT [raw]) AS spellings, count(*) FILTER (raw IS DISTINCT FROM clean_value) AS rewritten_rows
    FROM (SELECT {column} AS raw, {sql.clean_text(column)} AS clean_value FROM {table}) GROUP BY clean_value"""
    for table, column in _LABELS
)


def dirty_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each label column for null, blank, padded and inconsistently cased values."""
    return profiles.profile_dirty_labels(Export(spark, data_dir))


DIRTY_TEXT_PROFILE_SQL = sql.union(
    f"""SELECT '{table}.{column}' AS column_name,
        count(*) FILTER (raw IS NULL) AS null_rows,
        count(*) FILTER (trimmed = '') AS blank_rows,
        count(*) FILTER (trimmed != '' AND trimmed != raw) AS padded_rows,
        count(*) FILTER (trimmed = raw AND cleaned != raw) AS recased_rows,
        count(*) FILTER (trimmed != '' AND cleaned = raw) AS clean_rows,
        count(*) FILTER (cleaned != raw) / nullif(count(raw), 0) AS dirty_share
    FROM (SELECT {column} AS raw, trim({column}, ' ') AS trimmed, {sql.clean_text(column)} AS cleaned FROM {table})"""
    for table, column in _LABELS
)


def narrowing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where fixed column widths would truncate values or cause key collisions."""
    return profiles.profile_truncation(Export(spark, data_dir))


def _truncation_sql(table: str, column: str, width: int) -> str:
    text_expr = (
        sql.clean_text(column) if (table, column) in _LABELS else f"{column}::VARCHAR"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {width} AS width,
            max(length(whole))::INTEGER AS max_length, count(*) FILTER (length(whole) > {width}) AS rows_cut,
            count(DISTINCT whole) AS distinct_values, count(DISTINCT cut) AS distinct_after_cut,
            count(DISTINCT whole) FILTER (collides) AS colliding_values
        FROM (
            SELECT *, min(whole) OVER (PARTITION BY cut) != max(whole) OVER (PARTITION BY cut) AS collides
            FROM (SELECT {text_expr} AS whole, whole[:{width}] AS cut FROM {table}))"""


NARROWING_AUDIT_SQL = sql.union(
    _truncation_sql(table.name, column, width)
    for table, widths in profiles.DECLARED_WIDTHS.items()
    for column, width in widths.items()
)


def phone_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each user's phone number to international format and flag numbers that are still invalid."""
    return identities.normalise_phones(Export(spark, data_dir))


PHONE_NORMALISE_SQL = """
    SELECT user_id,
        CASE WHEN number LIKE '0%' THEN '+62' || number[2:] WHEN number LIKE '62%' THEN '+' || number
            ELSE number END AS phone,
        CASE WHEN coalesce(number, '') = '' THEN 'missing' WHEN number LIKE '0%' THEN 'local'
            WHEN number LIKE '62%' THEN 'country' WHEN number LIKE '+62%' THEN 'international'
            ELSE 'other' END AS source_form,
        coalesce(regexp_full_match(phone, '[+]62[0-9]+'), false) AS is_valid
    FROM (SELECT user_id, trim(phone_number, ' ') AS number FROM users)"""


def email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each account's email and flag duplicate accounts that share it."""
    return identities.find_duplicate_emails(Export(spark, data_dir))


EMAIL_DUPLICATES_SQL = f"""
    WITH emails AS (SELECT user_id, nullif({sql.folded("email")}, '') AS canonical_email FROM users),
    shared AS (SELECT canonical_email, count(*) AS holders, min(user_id) AS lowest FROM emails GROUP BY ALL)
    SELECT user_id, canonical_email, coalesce(holders, 1) AS accounts, coalesce(lowest, user_id) AS first_user_id,
        user_id != first_user_id AS is_duplicate
    FROM emails LEFT JOIN shared USING (canonical_email)"""


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by an email or a phone number."""
    return identities.group_linked_accounts(Export(spark, data_dir))


def order_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order id's format and parse it into load kind, counter and suffix."""
    return identities.parse_order_ids(Export(spark, data_dir).replayed())


ORDER_ID_PARTS_SQL = """
    WITH checked AS (
        SELECT order_id, regexp_full_match(order_id, 'ORD-(INIT|INCR)-[0-9]{1,18}-[0-9A-F]{6}') AS is_valid,
            if(is_valid, string_split(order_id, '-'), NULL) AS parts
        FROM (SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_changes))
    SELECT order_id, is_valid, parts[2] AS load_kind, parts[3]::BIGINT AS counter, parts[4] AS suffix,
        if(is_valid, count(*) OVER (PARTITION BY load_kind, counter), NULL) AS counter_uses
    FROM checked"""


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's address ids into an array."""
    return identities.collect_address_ids(Export(spark, data_dir))


ADDRESS_BOOK_SQL = """
    SELECT user_id, list(address_id ORDER BY address_id) AS address_ids, count(*) AS address_count
    FROM user_addresses JOIN users USING (user_id) GROUP BY user_id"""


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all addresses, mapping each user's duplicates to the first matching address id."""
    return identities.find_duplicate_addresses(Export(spark, data_dir))


DUPLICATE_ADDRESSES_SQL = f"""
    SELECT address_id, user_id, if(user_id IS NULL, 1, count(*) OVER alike) AS copies,
        if(user_id IS NULL, address_id, min(address_id) OVER alike) AS first_address_id,
        address_id != first_address_id AS is_repeat
    FROM user_addresses WINDOW alike AS (
        PARTITION BY user_id, {", ".join(map(sql.folded, ("province", "city", "postal_code", "full_address")))})"""
