"""Helpers for loading and normalizing the input documents of every operator."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_KEY = ["doc_id", "version"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def lowercase_words() -> Column:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )


def text_version() -> Column:
    return F.hash(text_or_empty()).alias("version")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, plus any ``extra_cols``."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull())


def nest_metadata(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the raw ``text``, nesting the other columns in a ``row`` struct to avoid name collisions."""
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", row
    )


def unnest_metadata(df: DataFrame, edited_text: Column | None = None) -> DataFrame:
    """Reverse :func:`nest_metadata`. A non-null ``edited_text`` replaces the text and updates ``n_chars``."""
    df = df.select("row", "text", F.lit(edited_text).cast("string").alias("edited"))
    schema = df.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce("edited", "text"))
    if "n_chars" in schema.names and isinstance(
        schema["n_chars"].dataType, NumericType
    ):
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length("edited").cast(schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return df.select(row.alias("row")).select("row.*")


def held_out(n_folds: int) -> Column:
    """Return a predicate that selects one in ``n_folds`` documents, based only on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0
