"""Detect and redact credentials using only Spark built-in functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. A rule
with no required trigrams runs on every document.

Rows with a null ``doc_id`` are dropped, extra columns never cause name conflicts, and empty input gives empty output.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.errors import ConfigurationError
from strata.llm.corpus import nest_metadata, unnest_metadata, text_or_empty
from strata.llm.expressions import between, split_into_chunks, let, prefix_scan
from strata.llm.trigrams import (
    MATCH_ALL,
    doc_id_bitmask,
    doc_id_block,
    build_index,
    regex_to_query,
    search,
)
from strata.operators.skew import lookup
from strata.runtime.scratch import stage

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_chars``.

    The pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    def __post_init__(self) -> None:
        if re.match(self.pattern, ""):
            raise ConfigurationError(
                f"the pattern of {self.kind} matches an empty text"
            )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row, with the ``kind``, ``start`` and ``end`` of every full match.

    Offsets are zero-based code point positions with an exclusive end. Matches are sorted by start, then by
    rule order, and matches from different rules may overlap. Empty and null texts have no matches.
    Duplicate rows are preserved.

    index: a precomputed ``trigrams.build_index`` result for the same documents.
    """
    return _with_secrets(docs.select("doc_id", "text"), rules, index).select(
        "doc_id", "secrets"
    )


def redact(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``placeholder``.

    Rows without secrets and null texts are unchanged.
    """
    text, secrets = text_or_empty(), F.col("secrets")

    def replace_secrets(chunks: Column, max_ends: Column) -> Column:
        def redact_segment(secret: Column, i: Column) -> Column:
            preceding_text = between(chunks, max_ends[i], secret["start"])
            return F.when(
                secret["start"] >= max_ends[i],
                F.concat(preceding_text, F.lit(placeholder)),
            )

        trailing_text = between(chunks, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(secrets, redact_segment), ""), trailing_text
        )

    running_max_ends = prefix_scan(
        F.concat(F.array(F.lit(0)), secrets["end"]), F.greatest
    )
    redacted = let(
        split_into_chunks(text),
        lambda chunks: let(
            running_max_ends, lambda max_ends: replace_secrets(chunks, max_ends)
        ),
    )
    return unnest_metadata(
        _with_secrets(docs, rules, index), F.when(F.size(secrets) > 0, redacted)
    )


def _with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {rule.kind: regex_to_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ConfigurationError("a scan needs rules, each of its own kind")
    nested_docs = nest_metadata(docs)
    text = F.col("whole")
    if indexed_queries := {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }:
        candidates = stage(
            search(build_index(docs) if index is None else index, indexed_queries)
        )
        nested_docs = lookup(
            nested_docs.select("*", doc_id_block()),
            candidates,
            "block",
            row_key="block",
        )

    def apply_rule(rule: SecretRule, rule_index: int) -> Column:
        has_match = text.rlike(rule.pattern)
        if rule.kind in indexed_queries:
            has_match = (
                F.col("candidates")[rule.kind].bitwiseAND(doc_id_bitmask()) != 0
            ).eqNullSafe(True) & has_match
        return F.when(has_match, _matches(text, rule, rule_index)).otherwise(F.array())

    matches = F.sort_array(
        F.concat(
            *(apply_rule(rule, rule_index) for rule_index, rule in enumerate(rules))
        )
    )
    secrets = F.transform(
        matches,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return nested_docs.withColumn("whole", text_or_empty()).select(
        "doc_id", "text", "row", secrets.alias("secrets")
    )


def _matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans matched by ``rule``.

    Spark's regex functions do not return offsets, so they are computed as cumulative sums of match and gap lengths.
    """
    pattern = F.lit(rule.pattern)

    def build_spans(extracted: Column) -> Column:
        segment_lengths = F.transform(
            extracted["matches"],
            lambda match, i: F.length(extracted["gaps"][i]) + F.length(match),
        )

        def build_span(end: Column, i: Column) -> Column:
            fields = {
                "start": end - F.length(extracted["matches"][i]),
                "order": rule_index,
                "end": end,
                "kind": rule.kind,
            }
            return F.struct(
                *(F.lit(value).alias(name) for name, value in fields.items())
            )

        spans = F.transform(
            prefix_scan(segment_lengths, lambda acc, length: acc + length), build_span
        )
        return F.filter(
            spans, lambda _, i: F.length(extracted["values"][i]) >= rule.min_chars
        )

    parts = F.struct(
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.regexp_extract_all(text, pattern, rule.group).alias("values"),
        F.split(text, pattern, -1).alias("gaps"),
    )
    return let(parts, build_spans)
