"""Helpers for the string columns of pins: the error marker, saved paths, tag lists and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that producers write when they fail to fetch a field's value.
ERROR_MARKER = "User Info Error"

# A path starts at a slash and ends at the next whitespace.
_PATH_PATTERN = r"/\S+"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def first_path(text: Column) -> Column:
    """Extract the first path in ``text``, or an empty string if there is none."""
    return F.regexp_extract(text, _PATH_PATTERN, 0)


def split_tags(tag_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase, non-empty tags."""
    return F.array_remove(
        F.array_distinct(F.split(F.trim(F.lower(tag_list)), " *, *")), ""
    )


def split_words(*columns: Column | str) -> Column:
    """Tokenize ``columns`` into a single array of lowercase words, skipping nulls."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *columns)), F.lit(_WORD_PATTERN), 0
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 digest of string and integer columns, to shuffle or store in place of a wide row."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
