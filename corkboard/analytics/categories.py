"""Category rankings by country and age group, and category trends over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.analytics.pairs import pin_geo_pairs, summed_over_posts
from corkboard.analytics.posts import (
    busy_posts,
    filter_pins_with_category,
    identified,
    post_years,
    with_post_time,
)
from corkboard.analytics.reports import POST_YEARS
from corkboard.functions.ages import AGE_LABELS, DEFAULT_AGE_GROUP, age_group
from corkboard.functions.text import ERROR_MARKER
from corkboard.functions.times import YearRange, in_year_range, month_index, utc_date
from corkboard.operators.joins import union_all
from corkboard.operators.ranking import argmax, top_n_per_key
from corkboard.operators.sampling import SEED, sample_posts


def top_category_by_country(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Return each country's top category and its share, counting pin-geo pairs as the standard reports do."""
    counts = summed_over_posts(
        pin_geo_pairs(
            pins.filter(F.col("category").isNotNull()), geo, "category", "country"
        )
    )
    return counts.groupBy("country").agg(
        argmax("category", "pairs").alias("category"),
        F.max("pairs").alias("category_count"),
        (F.max("pairs") / F.sum("pairs")).alias("share"),
    )


def top_categories_by_age_and_year(
    pins: DataFrame,
    geo: DataFrame,
    users: DataFrame,
    years: YearRange = POST_YEARS,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` categories per year and age group, ranked by distinct post count."""
    categories = filter_pins_with_category(pins).select("ind", "category").distinct()
    age_groups = users.select(
        "ind", age_group(F.col("age")).alias("age_group")
    ).distinct()
    posts = (
        categories.join(
            post_years(geo).filter(in_year_range("post_year", years)), "ind"
        )
        .join(age_groups, "ind", "left")
        .fillna({"age_group": DEFAULT_AGE_GROUP})
    )
    group_keys = ["post_year", "age_group"]
    counts = posts.groupBy(*group_keys, "category").agg(F.count("*").alias("posts"))
    top_categories = top_n_per_key(
        counts, group_keys, [F.desc("posts"), "category"], top_n
    )
    return top_categories.select(*group_keys, "position", "category", "posts")


def _count_distinct_by_grouping(
    df: DataFrame, id_col: str, count_col: str
) -> DataFrame:
    """Count distinct ``id_col`` values for each grouping set of country and category, split by age group flags."""
    grouping_sets = [
        [id_col, "country", "category"],
        [id_col, "country"],
        [id_col, "category"],
        [id_col],
    ]
    distinct_ids = df.groupingSets(grouping_sets, id_col, "country", "category").agg(
        (4 * F.grouping("country") + F.grouping("category")).alias("totalled"),
        *(F.bool_or(label).alias(label) for label in AGE_LABELS),
    )
    return distinct_ids.groupBy("totalled", "country", "category", *AGE_LABELS).agg(
        F.count(id_col).alias(count_col)
    )


def distinct_post_cube(pins: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Count distinct posts and posters by country, age group and category, including all subtotals.

    ``totalled`` is a grouping ID bitmask of the rolled-up dimensions: country (4), age group (2), category (1).

    A ``cube`` with two distinct counts would shuffle sixteen rows for each combination of a post's
    records. Instead, age groups are carried as boolean flags and exploded into rows only after counting.
    """
    countries = geo.select("ind", "country").distinct()
    age_flags = users.groupBy("ind").agg(
        *(
            F.bool_or(age_group(F.col("age")) == label).alias(label)
            for label in AGE_LABELS
        )
    )
    hot_keys = busy_posts(identified(pins))
    with_country = hot_keys.join(
        identified(pins).select("ind", "category", "poster_name").distinct(),
        countries,
        "left",
    )
    enriched = hot_keys.join(with_country, age_flags, "left").fillna(
        {DEFAULT_AGE_GROUP: True}
    )

    counts = union_all(
        [
            _count_distinct_by_grouping(enriched, "ind", "posts"),
            _count_distinct_by_grouping(enriched, "poster_name", "posters"),
        ]
    )
    age_labels = F.array_compact(
        F.array(*(F.when(F.col(label), label) for label in AGE_LABELS))
    )
    by_age = counts.withColumn(
        "age_group", F.explode(F.array_append(age_labels, F.lit(None).cast("string")))
    )
    grouping_id = F.col("totalled") + 2 * F.col("age_group").isNull().cast("int")
    return by_age.groupBy(
        grouping_id.alias("totalled"), "country", "age_group", "category"
    ).agg(F.sum("posts").alias("posts"), F.sum("posters").alias("posters"))


def media_mix(raw_pins: DataFrame) -> DataFrame:
    """Return image, video and other post counts, and the downloaded share, per category.

    A post counts once under each media type it has. Requires raw pins because cleaning drops ``downloaded``.
    """
    media_type = F.coalesce(F.lower(F.trim("is_image_or_video")), F.lit(""))
    flags = {
        "image_posts": media_type == "image",
        "video_posts": media_type == "video",
        "other_posts": ~media_type.isin("image", "video"),
        "downloaded_share": F.col("downloaded") == 1,
    }
    posts = (
        raw_pins.filter(F.col("index").isNotNull())
        .replace(ERROR_MARKER, None, "category")
        .groupBy("index", "category")
        .agg(*(F.bool_or(flag).alias(name) for name, flag in flags.items()))
    )
    counts = posts.groupBy("category").agg(
        F.count("*").alias("posts"), *(F.count_if(name).alias(name) for name in flags)
    )
    return counts.withColumn(
        "downloaded_share", F.col("downloaded_share") / F.col("posts")
    )


def monthly_posts(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Count distinct ``posts`` per ``category`` and ``month_start``, omitting months with no posts."""
    posts = with_post_time(filter_pins_with_category(pins), geo, "category").filter(
        F.col("posted_at").isNotNull()
    )
    month_start = F.trunc(utc_date(F.col("posted_at")), "month").alias("month_start")
    return posts.groupBy("category", month_start).agg(F.count("*").alias("posts"))


def monthly_trend(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Extend ``monthly_posts`` with a rolling three-month total and a year-over-year comparison."""
    month_window = Window.partitionBy("category").orderBy(
        month_index(F.col("month_start"))
    )

    def sum_posts_between(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("posts").over(month_window.rangeBetween(start_offset, end_offset)),
            F.lit(0),
        )

    trend = monthly_posts(pins, geo).withColumns(
        {
            "posts_3_months": sum_posts_between(-2, 0),
            "posts_year_before": sum_posts_between(-12, -12),
        }
    )
    return trend.withColumn("year_ratio", F.try_divide("posts", "posts_year_before"))


def estimate_category_counts_by_country(
    pins: DataFrame, geo: DataFrame, sampling_factor: int = 10, seed: int = SEED
) -> DataFrame:
    """Estimate distinct posts per country and category by sampling one in ``sampling_factor`` post IDs."""
    categories = (
        sample_posts(pins, sampling_factor, seed).select("ind", "category").distinct()
    )
    countries = (
        sample_posts(geo, sampling_factor, seed).select("ind", "country").distinct()
    )
    sampled = categories.join(countries, "ind", "left")
    return sampled.groupBy("country", "category").agg(
        (F.count("*") * sampling_factor).alias("estimated_posts")
    )
