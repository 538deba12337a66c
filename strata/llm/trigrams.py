"""A trigram inverted index, and translation of regular expressions into Boolean queries over it.

The translation follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Only
lowercased ASCII trigrams are indexed, so a query can return false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import select_texts
from strata.llm.expressions import split_into_chunks

# A subpattern that matches more strings than this falls back to a less selective query.
MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )

    def matches(self, postings: Column) -> Column:
        """Return the bitmap of matching documents, given a map from trigram to bitmap."""
        bitmaps = [
            F.nvl(postings[p], F.lit(0)) if isinstance(p, str) else p.matches(postings)
            for p in self.parts
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = TrigramQuery(True, ())


def build_index(docs: DataFrame) -> DataFrame:
    """Build posting lists as bitmaps, with one ``bits`` value per ``trigram`` and ``block`` of 64 document ids.

    The index can be persisted and reused. If it is queried directly, Spark filters out unused trigrams
    before the shuffle. Frequent trigrams do not become hot keys because each block is a separate row.
    """
    chunks = select_texts(docs).select(
        "doc_id", F.explode(split_into_chunks(F.col("text"), overlap=2)).alias("chunk")
    )
    trigrams = F.regexp_extract_all(F.lower("chunk"), F.lit(r"(?=([\x00-\x7F]{3}))"), 1)
    postings = chunks.select(
        doc_id_block(),
        doc_id_bitmask().alias("bit"),
        F.explode(trigrams).alias("trigram"),
    )
    return postings.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bits"))


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return the blocks matching any query, with a ``candidates`` struct holding one bitmap per query name."""
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
        "postings"
    )
    bitmaps = [
        query.matches(F.col("postings")).alias(name) for name, query in queries.items()
    ]
    return (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
        .select("block", F.struct(*bitmaps).alias("candidates"))
        .where(
            F.exists(
                F.array(*(F.col("candidates")[name] for name in queries)),
                lambda bits: bits != 0,
            )
        )
    )


def doc_id_block() -> Column:
    return F.shiftright("doc_id", 6).alias("block")


def doc_id_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(doc_id & 63))")


def regex_to_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _required_trigrams(*_analyse_sequence(syntax.parse(pattern)))


def _analyse_sequence(nodes: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings a sequence of regex nodes matches if there are few, else None and a trigram query."""
    current_strings, required, is_exact = {""}, [], True
    for operator, argument in nodes:
        exact_strings, query = _analyse_node(operator, argument)
        if (
            exact_strings is None
            or len(current_strings) * len(exact_strings) > MAX_EXACT_STRINGS
        ):
            required += [_required_trigrams(current_strings), query]
            current_strings, is_exact = exact_strings or {""}, False
        else:
            current_strings = {
                left + right for left, right in product(current_strings, exact_strings)
            }
    return (
        (current_strings, MATCH_ALL)
        if is_exact
        else (
            None,
            _combine_queries(True, [*required, _required_trigrams(current_strings)]),
        )
    )


def _analyse_node(operator: int, argument) -> tuple[set[str] | None, TrigramQuery]:
    match operator:
        case syntax.LITERAL:
            return _expand_character_class([(operator, argument)]), MATCH_ALL
        case syntax.IN:
            return _expand_character_class(argument), MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyse_alternation(argument[1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyse_alternation([[], body])
            repeats = _analyse_sequence(list(body) * min(min_count, 3))
            return (
                repeats
                if min_count == max_count <= 3
                else (None, _required_trigrams(*repeats))
            )
    return None, MATCH_ALL


def _analyse_alternation(branches: list) -> tuple[set[str] | None, TrigramQuery]:
    results = [_analyse_sequence(branch) for branch in branches]
    if (
        all(strings for strings, _ in results)
        and sum(len(strings) for strings, _ in results) <= MAX_EXACT_STRINGS
    ):
        return set().union(*(strings for strings, _ in results)), MATCH_ALL
    return None, _combine_queries(
        False, [_required_trigrams(*branch) for branch in results]
    )


def _expand_character_class(members: list[tuple]) -> set[str] | None:
    """Expand a small class of ASCII literals and ranges into lowercase characters; return None for any other."""
    chars = set()
    for operator, argument in members:
        if operator not in (syntax.LITERAL, syntax.RANGE):
            return None
        first, last = argument if operator == syntax.RANGE else (argument, argument)
        if last > 0x7F:
            return None
        chars.update(chr(code).lower() for code in range(first, last + 1))
    return chars if len(chars) <= MAX_EXACT_STRINGS else None


def _required_trigrams(
    exact_strings: set[str] | None, fallback: TrigramQuery = MATCH_ALL
) -> TrigramQuery:
    if exact_strings is None:
        return fallback
    queries = [
        _combine_queries(True, [text[i : i + 3] for i in range(len(text) - 2)])
        for text in sorted(exact_strings)
    ]
    return _combine_queries(False, queries)


def _combine_queries(needs_all: bool, parts: list[TrigramQuery | str]) -> TrigramQuery:
    if MATCH_ALL in parts and not needs_all:
        return MATCH_ALL
    operands = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return (
        operands[0]
        if len(operands) == 1 and isinstance(operands[0], TrigramQuery)
        else TrigramQuery(needs_all, operands)
    )
