"""DuckDB reference queries for ``corkboard.plans.landing``."""

from corkboard.plans.common_sql import (
    SHARED_CTES,
    PIN_COLUMNS,
    is_missing_id,
    build_query,
)
from corkboard.plans.reports_sql import REPORT_SELECTS

READ_PIN_TOPIC = build_query(
    """SELECT "index", unique_id, title, description, poster_name, follower_count, tag_list,
        is_image_or_video, image_src, downloaded, save_location, category
    FROM landed_raw_pins"""
)

READ_GEO_TOPIC = build_query(
    "SELECT ind, timestamp, latitude, longitude, country FROM landed_raw_geo"
)

READ_USER_TOPIC = build_query(
    "SELECT ind, first_name, last_name, age, date_joined FROM landed_raw_users"
)

_LONG_FORMAT_COLUMNS = {
    "category_by_country": "country, category, category_count",
    "category_by_year": "post_year, category, category_count",
    "followers_by_poster": "country, poster_name, follower_count",
    "category_by_age_group": "category, age_group, category_count",
    "median_followers_by_age_group": "age_group, NULL, median_follower_count",
    "users_joined_by_year": "date_joined, NULL, number_users_joined",
    "median_followers_by_join_year": "date_joined, NULL, median_follower_count",
    "median_followers_by_joiner_age": "age_group, NULL, median_follower_count",
}

_REPORTS_UNION = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, a::VARCHAR AS key_1, b::VARCHAR AS key_2, c::DOUBLE AS value
    FROM (SELECT {columns} FROM ({REPORT_SELECTS[name]})) AS report_rows(a, b, c)"""
    for name, columns in _LONG_FORMAT_COLUMNS.items()
)

DAILY_BATCH_RUN = build_query(
    _REPORTS_UNION,
    pins="FROM landed_pins",
    geo="FROM landed_geo",
    users="FROM landed_users",
)

_SECOND_RELEASE = build_query(
    _REPORTS_UNION.replace("2018 AND 2022", "2021 AND 2025").replace(
        "2015 AND 2020", "2018 AND 2023"
    ),
    **{
        name: f"{SHARED_CTES[name]} UNION ALL BY NAME FROM landed_{name}"
        for name in ("pins", "geo", "users")
    },
)

RELEASE_REPORTS = f"""SELECT coalesce(a.report, b.report) AS report, coalesce(a.key_1, b.key_1) AS key_1,
        coalesce(a.key_2, b.key_2) AS key_2, a.value AS value_before, b.value AS value_after,
        CASE WHEN a.report IS NULL THEN 'added' WHEN b.report IS NULL THEN 'removed'
            WHEN a.value IS DISTINCT FROM b.value THEN 'changed' ELSE 'same' END AS change
    FROM ({build_query(_REPORTS_UNION)}) a FULL JOIN ({_SECOND_RELEASE}) b
        ON a.report = b.report AND a.key_1 IS NOT DISTINCT FROM b.key_1 AND a.key_2 IS NOT DISTINCT FROM b.key_2"""

DAILY_INCREMENTAL_LOAD = build_query(
    """SELECT load_date, kind, count(*) AS rows_added,
        count(DISTINCT ind) FILTER (load_date = first_date) AS new_posts,
        sum(count(*)) OVER (PARTITION BY kind ORDER BY load_date)::BIGINT AS total_rows
    FROM loaded GROUP BY load_date, kind""",
    loaded="""SELECT kind, ind, landed_at::DATE AS load_date,
        min(landed_at::DATE) OVER (PARTITION BY kind, ind) AS first_date FROM landed_ids""",
)

REFRESH_CATEGORY_BY_COUNTRY = build_query(
    """SELECT as_of, country, category, count(*) AS category_count
    FROM dates JOIN landed_pins p ON p.landed_at::DATE <= as_of
        LEFT JOIN landed_geo g ON g.ind = p.ind AND g.landed_at::DATE <= as_of
    GROUP BY ALL""",
    dates="SELECT DISTINCT landed_at::DATE AS as_of FROM landed_ids WHERE kind <> 'user'",
)

MERGE_LANDED_PINS = build_query(
    """SELECT *, 'kept' AS action FROM best_pins ANTI JOIN changes USING (ind)
    UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN best_pins USING (ind)
    UNION ALL SELECT *, 'unchanged' FROM (FROM changes INTERSECT FROM best_pins)
    UNION ALL SELECT *, 'updated' FROM (FROM changes EXCEPT FROM best_pins) SEMI JOIN best_pins USING (ind)""",
    changes=f"""SELECT {PIN_COLUMNS} FROM landed_pins WHERE ind IS NOT NULL
        QUALIFY line_offset = max(line_offset) OVER (PARTITION BY ind)""",
)

QUARANTINE_TOPIC_LINES = build_query(f"""SELECT topic, partition_no, line_offset,
        CASE WHEN topic NOT IN ('posts.pin', 'posts.geo', 'posts.user') OR partition_no <> 0 THEN 'unread'
            WHEN is_blank THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN {is_missing_id("topic = 'posts.pin'")} THEN 'no_id' END AS reason,
        line
    FROM lines WHERE reason IS NOT NULL""")


def _declared_id(field: str) -> str:
    return f"""CASE WHEN json_type(doc, '{field}') LIKE '%BIGINT' OR regexp_full_match(doc ->> '{field}', '[0-9]+')
        THEN TRY_CAST(doc ->> '{field}' AS BIGINT) END"""


ERASE_POSTS = build_query(
    """SELECT table_name, ind, count(*) AS rows_before, count(*) FILTER (minors.ind IS NULL) AS rows_after
    FROM held LEFT JOIN minors USING (ind) GROUP BY table_name, ind""",
    minors="""SELECT DISTINCT ind FROM (SELECT ind, age FROM users UNION ALL SELECT ind, age FROM landed_users
        UNION ALL SELECT ind, age FROM streamed_users) WHERE age BETWEEN 1 AND 17""",
    held=f"""SELECT 'raw_pins' AS table_name, "index" AS ind FROM raw_pins
        UNION ALL SELECT 'raw_geo', ind FROM raw_geo UNION ALL SELECT 'raw_users', ind FROM raw_users
        UNION ALL SELECT 'topic_lines', coalesce({_declared_id("index")}, {_declared_id("ind")}) FROM lines
        UNION ALL SELECT 'stream_records', coalesce({_declared_id("index")}, {_declared_id("ind")}) FROM arrivals""",
)
