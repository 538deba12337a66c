"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
import re
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.llm.corpus import WORD_PATTERN
from strata.operators.frames import from_rows

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "version",
    "score",
    "words",
    "spans",
    "shared",
    "fingerprint",
    "secrets",
    "block",
    "candidates",
    "ids",
    "start",
    "end",
    "length",
    "count",
    "kept",
    "edited",
    "affected",
    "label",
    "shard",
    "copy",
    "whole",
    "a.b",
)


def random_text(seed, num_words):
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(ascii_lowercase + "äé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


EDGE_CASE_ROWS = [
    (None, random_text("no id", 70)),
    (None, None),
    (-(2**63), random_text("least id", 60)),
    (2**63 - 1, random_text("least id", 60)),
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "One"),
    (
        5,
        "ÄÖ İstanbul ß  日本語のテキスト 😀 ▁x y\x00z <s> <|endoftext|> it's  \n\n 12345 ",
    ),
    (6, random_text("repeated row", 80)),
    (6, random_text("repeated row", 80)),
    (7, random_text("one id", 70)),
    (7, random_text("two texts", 70)),
    (8, random_text("one id", 70)),
    (9, "again " * 400),
    (10, "a" * 3000),
    (11, "a" * 70),
]
LONG_ROW = (12, random_text("long", 200_000))


def create_docs_df(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, adding null metadata and columns that expose name collisions."""
    docs = from_rows(spark, rows, "doc_id long, text string").repartition(3)
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return docs.withColumns(
        metadata_columns | {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def normalize_rows(rows):
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def read_stored_rows(export_dir):
    table = pq.read_table(export_dir / "documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def split_words(text):
    return re.findall(WORD_PATTERN, text)


def split_lowercase_words(text):
    return split_words(text.encode().lower().decode())
