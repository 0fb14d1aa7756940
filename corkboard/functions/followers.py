"""Parsers for follower counts as displayed on profiles: ``12``, ``5k``, ``1.5k``, ``2M``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each magnitude suffix to the zeros it expands to.
SUFFIX_ZEROS = {"k": "000", "M": "000000"}

_DIGITS_PATTERN = r"^\d+\z"
_DECIMAL_PATTERN = r"^\s*(?<sign>[+-]?)(?=\.?\d)(?<whole>\d*)(?:\.\d*)?\s*\z"
_ABBREVIATED_PATTERN = r"^ *([+-]?\d+)(?:\.(\d+))?([kKmM]?) *\z"


def literal_follower_count(text: Column) -> Column:
    """Parse a follower count by replacing each suffix with zeros and truncating any fraction.

    This is a string replacement, so ``5k`` is 5000 but ``1.5k`` is 1. All reports are defined on this value;
    ``true_follower_count`` multiplies instead. Returns null for invalid input or 32-bit overflow.
    """
    for suffix, zeros in SUFFIX_ZEROS.items():
        text = F.replace(text, F.lit(suffix), F.lit(zeros))
    integer_part = F.regexp_replace(text, _DECIMAL_PATTERN, "${sign}0${whole}")
    # Fast path: most values are plain digits at this point, and checking for those first halves the work.
    return (
        F.when(text.rlike(_DIGITS_PATTERN), text)
        .when(text.rlike(_DECIMAL_PATTERN), integer_part)
        .try_cast("int")
    )


def true_follower_count(text: Column) -> Column:
    """Parse a follower count, scaling by its suffix so that ``1.5k`` is 1500.

    The decimal point is shifted in the string, which avoids precision loss for any number of digits.
    Returns null for invalid input or 64-bit overflow.
    """
    integer_part, fraction, suffix = (
        F.regexp_extract(text, _ABBREVIATED_PATTERN, group) for group in (1, 2, 3)
    )
    exponent = F.lit(0)
    for letter, zeros in SUFFIX_ZEROS.items():
        exponent = F.when(
            suffix.isin(letter.lower(), letter.upper()), len(zeros)
        ).otherwise(exponent)
    return F.when(
        integer_part != "", F.concat(integer_part, F.rpad(fraction, exponent, "0"))
    ).try_cast("bigint")
