"""The holdout set: posts excluded from training so that model accuracy can be evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(modulus: int = 5) -> Column:
    """Return true for posts whose id is divisible by ``modulus``, so the split is stable as the tables grow."""
    return F.col("ind") % modulus == 0
