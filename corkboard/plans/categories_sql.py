"""DuckDB reference queries for ``corkboard.plans.categories``."""

from corkboard.plans.common_sql import AGE_GROUP, build_query

TOP_CATEGORY_BY_COUNTRY = build_query(
    """SELECT country, category, count(*) AS category_count,
        count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
    FROM pins LEFT JOIN geo USING (ind) WHERE category IS NOT NULL GROUP BY country, category
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category) = 1"""
)

TOP_CATEGORIES_BY_AGE_AND_YEAR = build_query(
    """SELECT post_year, age_group,
        row_number() OVER (PARTITION BY post_year, age_group ORDER BY posts DESC, category)::INT AS position,
        category, posts
    FROM counted QUALIFY position <= 3""",
    counted=f"""SELECT year(timestamp)::INT AS post_year, {AGE_GROUP} AS age_group, category,
        count(DISTINCT ind) AS posts
        FROM pins JOIN geo USING (ind) LEFT JOIN users USING (ind)
        WHERE category IS NOT NULL AND post_year BETWEEN 2018 AND 2022 GROUP BY ALL""",
)

DISTINCT_POST_CUBE = build_query(
    """SELECT grouping(country, age_group, category)::INT AS totalled, country, age_group, category,
        count(DISTINCT ind) AS posts, count(DISTINCT poster_name) AS posters
    FROM combined GROUP BY CUBE (country, age_group, category) HAVING count(*) > 0""",
    combined=f"""SELECT ind, poster_name, country, {AGE_GROUP} AS age_group, category
        FROM pins LEFT JOIN geo USING (ind) LEFT JOIN users USING (ind) WHERE ind IS NOT NULL""",
)

MEDIA_MIX_BY_CATEGORY = build_query("""SELECT category, count(DISTINCT ind) AS posts,
        count(DISTINCT ind) FILTER (medium = 'image') AS image_posts,
        count(DISTINCT ind) FILTER (medium = 'video') AS video_posts,
        count(DISTINCT ind) FILTER (medium IS NULL OR medium NOT IN ('image', 'video')) AS other_posts,
        count(DISTINCT ind) FILTER (downloaded = 1) / count(DISTINCT ind) AS downloaded_share
    FROM (SELECT *, lower(trim(is_image_or_video, ' ')) AS medium FROM pins WHERE ind IS NOT NULL)
    GROUP BY category""")

CATEGORY_MONTHLY_TREND = build_query(
    """SELECT category, month_start, posts,
        (SELECT sum(posts)::BIGINT FROM monthly e WHERE e.category = m.category
            AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 2) AS posts_3_months,
        coalesce((SELECT posts FROM monthly e WHERE e.category = m.category
            AND date_diff('month', e.month_start, m.month_start) = 12), 0) AS posts_year_before,
        posts / (SELECT posts FROM monthly e WHERE e.category = m.category
            AND date_diff('month', e.month_start, m.month_start) = 12) AS year_ratio
    FROM monthly m""",
    monthly="""SELECT category, date_trunc('month', posted_at)::DATE AS month_start,
        count(DISTINCT ind) AS posts
        FROM pins JOIN post_times USING (ind)
        WHERE category IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL""",
)
