"""Text cleaning, comparison and truncation.

Trimming removes only spaces; tabs and line breaks are treated as ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.logic import as_column

# Default value for a missing label after cleaning.
UNKNOWN = "Unknown"

# Greek letters with an iota subscript: the full uppercase mapping is two letters; the simple mapping is title case.
_IOTA_SUBSCRIPT_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x1F80, 0x2000))
    if len(letter.upper()) > len(letter.title())
)


def sentence_case(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, using Unicode simple case mapping.

    Simple mapping converts each code point to exactly one, regardless of context. Spark's built-in mapping
    differs for multi-character uppercase forms, the dotted capital I and the final sigma.
    """
    first = F.substring(text, 1, 1)
    rest = F.substr(text, F.lit(2))
    titlecase_letters = "".join(map(str.title, _IOTA_SUBSCRIPT_LETTERS))
    first_upper = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(
        F.translate(first, _IOTA_SUBSCRIPT_LETTERS, titlecase_letters)
    )
    for char, replacement in ("İi", "Σσ"):
        rest = F.replace(rest, F.lit(char), F.lit(replacement))
    return F.concat(first_upper, F.lower(rest))


def clean_text(
    text: Column | str, default: str = UNKNOWN, blank_as_default: bool = False
) -> Column:
    """One spelling for a label: ``'  bANK tRANSFER '`` becomes ``'Bank transfer'``.

    Null becomes ``default``. Blank text stays empty unless ``blank_as_default`` is set.
    """
    trimmed = F.trim(text)
    if blank_as_default:
        trimmed = F.nullif(trimmed, F.lit(""))
    return sentence_case(F.coalesce(trimmed, F.lit(default)))


def normalise_for_comparison(text: Column | str) -> Column:
    """Trim and lowercase text so that comparisons ignore case and surrounding spaces."""
    return F.lower(F.trim(text))


def matches_label(text: Column | str, label: str) -> Column:
    """Return whether the trimmed text equals ``label``, ignoring case; false for null."""
    return normalise_for_comparison(text).eqNullSafe(label.lower())


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Return whether the text contains ``substring``, ignoring case for ASCII letters only."""
    return as_column(text).rlike(rf"(?i)\Q{substring}\E")


def truncate_text(text: Column | str, max_length: Column | int) -> Column:
    """Truncate to ``max_length`` characters. Spark's cast to ``varchar(n)`` does not truncate."""
    return F.substring(text, 1, max_length)


def assert_max_length(text: Column | str, max_length: int) -> Column:
    """Return the text unchanged, or fail the job if it exceeds ``max_length``. Intended for key columns."""
    length_error = F.raise_error(
        F.concat(F.lit(f"longer than {max_length} characters: "), text)
    )
    return F.when(F.length(text) > max_length, length_error).otherwise(as_column(text))
