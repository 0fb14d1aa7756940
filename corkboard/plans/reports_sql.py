"""DuckDB SQL reference queries for ``corkboard.plans.reports``."""

from corkboard.plans.cleaning_sql import FOLLOWER_COUNT_MAGNITUDES
from corkboard.plans.common_sql import AGE_GROUP, build_query

_PIN_GEO_JOIN = "FROM pins LEFT JOIN geo USING (ind)"
_PIN_USER_JOIN = "FROM pins LEFT JOIN users USING (ind)"
_JOIN_YEAR_FILTER = "WHERE year(users.date_joined) BETWEEN 2015 AND 2020"
_MEDIAN = "median(follower_count) AS median_follower_count"

# SELECT statements for the eight standard reports. The enclosing query defines ``pins``, ``geo`` and ``users``.
REPORT_SELECTS = {
    "category_by_country": f"SELECT country, category, count(*) AS category_count {_PIN_GEO_JOIN} GROUP BY ALL",
    "category_by_year": f"""SELECT year(timestamp)::INT AS post_year, category, count(*) AS category_count
        {_PIN_GEO_JOIN} WHERE post_year BETWEEN 2018 AND 2022 GROUP BY ALL""",
    "followers_by_poster": f"""SELECT country, poster_name, sum(follower_count)::BIGINT AS follower_count
        {_PIN_GEO_JOIN} GROUP BY ALL""",
    "category_by_age_group": f"""SELECT category, {AGE_GROUP} AS age_group, count(*) AS category_count
        {_PIN_USER_JOIN} GROUP BY ALL""",
    "median_followers_by_age_group": f"SELECT {AGE_GROUP} AS age_group, {_MEDIAN} {_PIN_USER_JOIN} GROUP BY ALL",
    "users_joined_by_year": f"""SELECT year(date_joined)::INT AS date_joined, count(*) AS number_users_joined
        FROM users {_JOIN_YEAR_FILTER} GROUP BY ALL""",
    "median_followers_by_join_year": f"""SELECT year(date_joined)::INT AS date_joined, {_MEDIAN}
        {_PIN_USER_JOIN} {_JOIN_YEAR_FILTER} GROUP BY ALL""",
    "median_followers_by_joiner_age": f"""SELECT {AGE_GROUP} AS age_group, {_MEDIAN}
        {_PIN_USER_JOIN} {_JOIN_YEAR_FILTER} GROUP BY ALL""",
}

CATEGORY_BY_COUNTRY = build_query(REPORT_SELECTS["category_by_country"])
CATEGORY_BY_YEAR = build_query(REPORT_SELECTS["category_by_year"])
FOLLOWERS_BY_POSTER = build_query(REPORT_SELECTS["followers_by_poster"])
CATEGORY_BY_AGE_GROUP = build_query(REPORT_SELECTS["category_by_age_group"])
MEDIAN_FOLLOWERS_BY_AGE_GROUP = build_query(
    REPORT_SELECTS["median_followers_by_age_group"]
)
USERS_JOINED_BY_YEAR = build_query(REPORT_SELECTS["users_joined_by_year"])
MEDIAN_FOLLOWERS_BY_JOIN_YEAR = build_query(
    REPORT_SELECTS["median_followers_by_join_year"]
)
MEDIAN_FOLLOWERS_BY_JOINER_AGE = build_query(
    REPORT_SELECTS["median_followers_by_joiner_age"]
)

MEDIAN_TRUE_FOLLOWERS_BY_AGE_GROUP = build_query(
    REPORT_SELECTS["median_followers_by_age_group"],
    pins=f"SELECT ind, true_count AS follower_count FROM ({FOLLOWER_COUNT_MAGNITUDES})",
)

FOLLOWERS_BY_POSTER_FILLED = build_query(
    f"""SELECT country, poster_name, sum(coalesce(follower_count, 0))::BIGINT AS follower_count
    {_PIN_GEO_JOIN} GROUP BY ALL"""
)

MEDIAN_FOLLOWERS_BY_AGE_AND_JOIN_YEAR = build_query(
    f"""SELECT {AGE_GROUP} AS age_group, year(date_joined)::INT AS join_year,
        count(follower_count) AS known_counts, quantile_cont(follower_count, 0.25) AS lower_quartile,
        {_MEDIAN}, quantile_cont(follower_count, 0.75) AS upper_quartile
    {_PIN_USER_JOIN} {_JOIN_YEAR_FILTER} GROUP BY ALL"""
)

JOIN_PIN_GEO = build_query(
    f"SELECT ind, category, country, count(*) AS pairs {_PIN_GEO_JOIN} GROUP BY ALL"
)

JOIN_PIN_USER = build_query(
    f"SELECT ind, category, {AGE_GROUP} AS age_group, count(*) AS pairs {_PIN_USER_JOIN} GROUP BY ALL"
)
