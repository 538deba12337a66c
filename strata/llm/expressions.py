"""Column expression helpers for per-row array operations that run in O(n log n) time in the row size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan(array: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            passes,
            array,
            lambda acc, exponent: scan_step(acc, F.pow(2, exponent).cast("int")),
        )

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(values, scan)


def split_into_chunks(text: Column, overlap: int = 0) -> Column:
    """Split text into chunks of ``CHUNK_CHARS`` code points, each extended by ``overlap`` into the next."""
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{1,{CHUNK_CHARS + overlap}}})).{{1,{CHUNK_CHARS}}}"), 1
    )


def between(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text. A plain ``substring`` would scan code points from the start each time."""
    first_chunk = F.floor(start / CHUNK_CHARS).cast("int")
    n_chunks = F.floor(end / CHUNK_CHARS).cast("int") - first_chunk + 1
    return F.substring(
        F.array_join(F.slice(chunks, first_chunk + 1, n_chunks), ""),
        start % CHUNK_CHARS + 1,
        end - start,
    )
