"""Suggested corrections for dirty records. They are returned for review; no stored record is changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.places import filter_valid_locations, grid_cell_columns
from corkboard.functions.text import ERROR_MARKER
from corkboard.operators.decoding import validate_stream
from corkboard.operators.joins import HotKeys, union_all, with_group_aggregates
from corkboard.operators.ranking import argmax
from corkboard.records import KINDS
from corkboard.sources.scratch import materialize

_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _unquote_numeric_field(text: Column, field: str) -> Column:
    """Convert a top-level JSON ``field`` from a quoted integer to a number, leaving the rest of the text unchanged."""
    key_pattern = rf'"{field}"\s*:\s*'
    parts = F.split(text, rf'(?={key_pattern}"-?\d+")')

    def unquote_if_top_level(part: Column, index: Column) -> Column:
        stripped_prefix = F.regexp_replace(
            F.array_join(F.slice(parts, 1, index), ""), _JSON_STRING_PATTERN, ""
        )
        depth = F.regexp_count(stripped_prefix, F.lit(r"[{\[]")) - F.regexp_count(
            stripped_prefix, F.lit(r"[}\]]")
        )
        is_top_level = (depth == 1) & ~stripped_prefix.contains('"')
        return F.when(
            is_top_level,
            F.regexp_replace(part, rf'^({key_pattern})"(-?)0*(\d+)"', "$1$2$3"),
        ).otherwise(part)

    return F.array_join(F.transform(parts, unquote_if_top_level), "")


def recover_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return the dead letters that pass validation after trimming and lowercasing the route and unquoting the id.

    Only the top-level id field for the record's kind is modified. Rows have the corrected ``partition_key``
    and ``data``, ready to be republished, and the original rejection ``reason``.
    """
    text = F.try_validate_utf8(F.col("data").cast("string"))
    route = F.lower(F.trim("partition_key"))
    data = F.coalesce(
        *(
            F.when(route == kind.route, _unquote_numeric_field(text, kind.id_field))
            for kind in KINDS
        )
    )
    corrected = dead_letters.select(
        "sequence_number",
        route.alias("partition_key"),
        F.col("reason").alias("rejected_for"),
        data.cast("binary").alias("data"),
    )
    valid = validate_stream(corrected).filter(F.col("reason").isNull())
    return valid.drop("reason").withColumnRenamed("rejected_for", "reason")


def spelling_variants(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Find categories, posters and countries that differ from a more common value only in case or surrounding spaces.

    Reports match text exactly, so the ``records`` of each ``variant`` are not counted under its ``usual_spelling``.
    """
    values = union_all(
        df.unpivot([], columns, "column_name", "variant")
        for df, columns in ((pins, ["category", "poster_name"]), (geo, ["country"]))
    )
    spelling_counts = (
        values.dropna()
        .groupBy("column_name", "variant")
        .agg(F.count("*").alias("records"))
    )
    with_canonical = with_group_aggregates(
        materialize(spelling_counts.withColumn("folded", F.lower(F.trim("variant")))),
        ["column_name", "folded"],
        argmax("variant", "records").alias("usual_spelling"),
    )
    variants = with_canonical.filter(F.col("variant") != F.col("usual_spelling"))
    return variants.select("column_name", "variant", "usual_spelling", "records")


def infer_countries(geo: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Impute each location's missing country with the most common country among the posts in its grid cell.

    ``agreement`` is that country's share of the cell's posts with a country. Both are null if there are none.
    """
    locations = filter_valid_locations(geo, "country").withColumn(
        "cell", F.struct(*grid_cell_columns(cells_per_degree))
    )
    has_country = (
        (F.trim("country") != "") & (F.col("country") != ERROR_MARKER)
    ).eqNullSafe(True)

    country_counts = (
        locations.filter(has_country)
        .groupBy("cell", "country")
        .agg(F.count_distinct("ind").alias("posts"))
    )
    top_countries = country_counts.groupBy("cell").agg(
        argmax("country", "posts").alias("inferred_country"),
        (F.max("posts") / F.sum("posts")).alias("agreement"),
    )
    missing_country = locations.filter(~has_country).drop("country")
    inferred = HotKeys.of(missing_country, ["cell"]).join(
        missing_country.distinct(), top_countries, "left"
    )
    return inferred.select(
        "ind", "latitude", "longitude", "inferred_country", "agreement"
    )
