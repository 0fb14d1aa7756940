"""DuckDB reference queries for ``corkboard.plans.cleaning``."""

from corkboard.plans.common_sql import (
    AGE_GROUP,
    PIN_COLUMNS,
    follower_count,
    build_query,
)

CLEAN_PINS = build_query(f"SELECT {PIN_COLUMNS} FROM pins")

CLEAN_GEO = build_query("SELECT ind, country, coordinates, timestamp FROM geo")

CLEAN_USERS = build_query("SELECT ind, user_name, age, date_joined FROM users")

FOLLOWER_COUNT_MAGNITUDES = rf"""
    SELECT "index" AS ind, follower_count AS follower_text,
        {follower_count("follower_count")} AS literal_count,
        TRY_CAST(trunc(
            TRY_CAST(regexp_extract(follower_count, '^ *([+-]?\d+(\.\d+)?)[kKmM]? *$', 1) AS DECIMAL(30, 10))
            * CASE lower(trim(follower_count)[-1]) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END
        ) AS BIGINT) AS true_count
    FROM raw_pins"""

DEDUPE_PINS = build_query(
    "FROM best_pins JOIN counted USING (ind)",
    counted=f"SELECT ind, count(*) AS copies, count(DISTINCT ({PIN_COLUMNS})) AS versions FROM pins GROUP BY ind",
)

POST_WIDE_TABLE = build_query(
    f"""SELECT ind, unique_id, title, poster_name, follower_count, category, country, latitude, longitude,
        timestamp, year(timestamp)::INT AS post_year, user_name, age, {AGE_GROUP} AS age_group, date_joined
    FROM best_pins LEFT JOIN best_geo USING (ind) LEFT JOIN best_users USING (ind)""",
    best_geo="""FROM geo QUALIFY row_number() OVER (
        PARTITION BY ind ORDER BY timestamp DESC, country DESC, latitude DESC, longitude DESC) = 1""",
    best_users="""FROM users QUALIFY row_number() OVER (
        PARTITION BY ind ORDER BY date_joined DESC, age DESC, user_name DESC) = 1""",
)

READ_TABLE_BY_PATH = build_query(
    "SELECT ind, country, coordinates, timestamp FROM geo WHERE year(timestamp) BETWEEN 2018 AND 2022"
)
