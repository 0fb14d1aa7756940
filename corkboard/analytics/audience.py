"""Approximate distinct poster counts per country and year, using persistable, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.posts import filter_pins_with_poster, busy_posts
from corkboard.functions.times import utc_year

# A sketch has 2 ** 14 registers: 16 KiB at most, and a standard error of 0.8%.
SKETCH_BITS = 14


def poster_sketches(
    pins: DataFrame, geo: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of poster names for each ``country`` and ``post_year``."""
    pins = filter_pins_with_poster(pins)
    # Hash the names to reduce shuffle size, and because the sketch would ignore empty strings.
    posters = pins.select("ind", F.xxhash64("poster_name").alias("poster")).distinct()
    locations = (
        geo.select("ind", "country", utc_year(F.col("timestamp")).alias("post_year"))
        .dropna()
        .distinct()
    )
    grouped = busy_posts(pins).join(posters, locations).groupBy("country", "post_year")
    return grouped.agg(F.hll_sketch_agg("poster", sketch_bits).alias("sketch"))


def estimate_distinct_posters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``posters`` per country and year, with a per-country total where ``post_year`` is null.

    Multiple sketches for a country and year (e.g. one per load) are merged without double-counting posters.
    """
    grouped = sketches.groupingSets(
        [["country", "post_year"], ["country"]], "country", "post_year"
    )
    return grouped.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("posters")
    )
