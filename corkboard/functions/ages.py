"""Age bucketing for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (label, min age, max age) for each group, with inclusive bounds. All other ages get the default label.
AGE_GROUPS = (("18-24", 18, 24), ("25-35", 25, 35), ("36-50", 36, 50))
DEFAULT_AGE_GROUP = "50+"
AGE_LABELS = (*(label for label, _, _ in AGE_GROUPS), DEFAULT_AGE_GROUP)


def age_group(age: Column) -> Column:
    """Map an age to its group label. ``50+`` is the fallback, so it also covers minors and null ages."""
    labels = [
        F.when(age.between(min_age, max_age), label)
        for label, min_age, max_age in AGE_GROUPS
    ]
    return F.coalesce(*labels, F.lit(DEFAULT_AGE_GROUP))
