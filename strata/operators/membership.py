"""Filter a large target by the keys in a batch. Comparisons are not null-safe, so null keys never match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from strata.operators.frames import Keys, as_column_names, key_hash_sql
from strata.runtime.sizing import fits_broadcast, estimate_input_bytes, is_small

# Prefiltering is only worthwhile when the target is at least this many times the size of the batch.
PREFILTER_MIN_SIZE_RATIO = 3

# Bloom filter sizing: one 64-bit word per this many bytes of the batch, capped at 8 MB.
BATCH_BYTES_PER_WORD = 64
MAX_BITMAP_WORDS = 2**20
BITS_PER_KEY = 3


def semi_join(
    rows: DataFrame, batch: DataFrame, keys: list[str], num_buckets: int
) -> DataFrame:
    """Return the rows of a bucketed table whose key is in the batch.

    The batch keys are repartitioned to match the buckets; otherwise Spark would shuffle whichever side has
    fewer partitions.
    """
    return _join_on_keys(
        rows,
        batch.select(*keys).distinct().repartition(num_buckets, *keys),
        keys,
        "left_semi",
    )


def anti_join(rows: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key is not in the batch."""
    return _join_on_keys(rows, batch, keys, "left_anti")


def prefilter_by_keys(target: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Semi-join a large enough target to the batch keys if they fit the broadcast limit; otherwise return all rows."""
    batch = batch.select(*as_column_names(keys))
    should_filter = estimate_input_bytes(
        target
    ) >= PREFILTER_MIN_SIZE_RATIO * estimate_input_bytes(batch) and fits_broadcast(
        batch
    )
    return _join_on_keys(target, batch, keys, "left_semi") if should_filter else target


def thinned(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` without shuffling them, using a broadcast Bloom filter of the batch keys.

    All matching rows are kept. The filter has a bounded size; saturating it only adds false positives.
    """
    key_type, batch_key_type = (
        df.select(key).schema[0].dataType for df in (rows, batch)
    )
    # Keys of other types can compare equal but hash differently.
    is_hash_compatible = key_type == batch_key_type and (
        isinstance(key_type, IntegralType) or key_type == StringType()
    )
    if is_small(rows) or not is_hash_compatible:
        return rows
    key_hash = key_hash_sql([key])
    num_words = min(
        estimate_input_bytes(batch) // BATCH_BYTES_PER_WORD + 1, MAX_BITMAP_WORDS
    )
    word_index = F.expr(f"({key_hash} >>> {6 * BITS_PER_KEY}) % {num_words}")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >>> {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def prefilter_by_key_range(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter the target to the batch's key range, unless the target is small.

    An alternative to :func:`prefilter_by_keys` for keys that increase over time, where Parquet statistics
    allow older files to be skipped.
    """
    if is_small(target):
        return target
    return target.where(
        F.col(key).between(
            batch.agg(F.min(key)).scalar(), batch.agg(F.max(key)).scalar()
        )
    )


def _join_on_keys(
    target: DataFrame, batch: DataFrame, keys: Keys, how: str
) -> DataFrame:
    join_condition = " AND ".join(
        f"target.`{key}` = batch.`{key}`" for key in as_column_names(keys)
    )
    return target.alias("target").join(
        batch.alias("batch"), F.expr(join_condition), how
    )
