"""DuckDB SQL reference queries for ``corkboard.plans.posters``."""

from corkboard.plans.common_sql import build_query

TOP_POSTER_BY_COUNTRY = build_query(
    "SELECT *, rank() OVER (ORDER BY follower_count DESC)::INT AS country_rank FROM leaders",
    leaders="""SELECT country, poster_name, follower_count FROM attributed_pins JOIN geo USING (ind)
        WHERE country IS NOT NULL AND follower_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY follower_count DESC, poster_name) = 1""",
)

POSTER_PROFILES = build_query(
    """SELECT poster_name, count(DISTINCT ind) AS posts, max(follower_count) AS max_followers, main_category,
        count(DISTINCT country) AS countries, min(timestamp) AS first_post_at, max(timestamp) AS last_post_at
    FROM attributed_pins LEFT JOIN geo USING (ind) LEFT JOIN favourites USING (poster_name) GROUP BY ALL""",
    favourites="""SELECT poster_name, category AS main_category FROM attributed_pins
        WHERE category IS NOT NULL GROUP BY poster_name, category
        QUALIFY row_number() OVER (PARTITION BY poster_name ORDER BY count(DISTINCT ind) DESC, category) = 1""",
)

POSTER_SESSIONS = build_query(
    """SELECT poster_name, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS posts
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY poster_name ORDER BY posted_at) AS burst
        FROM marked)
    GROUP BY poster_name, burst""",
    timed="""SELECT DISTINCT poster_name, ind, posted_at FROM attributed_pins JOIN post_times USING (ind)
        WHERE posted_at IS NOT NULL""",
    marked="""SELECT *, posted_at - INTERVAL 30 MINUTE
        > lag(posted_at) OVER (PARTITION BY poster_name ORDER BY posted_at) AS after_pause FROM timed""",
)

POSTER_FOLLOWER_HISTORY = build_query(
    """SELECT poster_name, version, follower_count, valid_from,
        lead(valid_from) OVER (PARTITION BY poster_name ORDER BY version) AS valid_to, records
    FROM (SELECT poster_name, version, follower_count, arg_min(arrived_at, sequence_number) AS valid_from,
        count(*) AS records FROM numbered GROUP BY ALL)""",
    marked="""SELECT *, follower_count IS DISTINCT FROM
            lag(follower_count) OVER (PARTITION BY poster_name ORDER BY sequence_number) AS changed
        FROM streamed_pins WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL""",
    numbered="""SELECT *,
        count(*) FILTER (changed) OVER (PARTITION BY poster_name ORDER BY sequence_number) AS version
        FROM marked""",
)

JOIN_COHORT_ACTIVITY = build_query(
    """SELECT join_year, (year(timestamp) - join_year)::INT AS years_after, cohort_people,
        count(DISTINCT person) AS active_people, count(DISTINCT person) / cohort_people AS active_share
    FROM people JOIN geo USING (ind) WHERE years_after >= 0 GROUP BY join_year, years_after, cohort_people""",
    people="""SELECT ind, (user_name, date_joined) AS person, year(date_joined)::INT AS join_year,
        count(DISTINCT person) OVER (PARTITION BY join_year) AS cohort_people
        FROM users WHERE user_name IS NOT NULL AND join_year BETWEEN 2015 AND 2020""",
)

REPOSTED_IMAGES = build_query(
    """SELECT image_src, count(DISTINCT ind) AS posts, count(DISTINCT poster_name) AS posters,
        first(ind ORDER BY posted_at NULLS LAST, ind) AS first_ind,
        first(poster_name ORDER BY posted_at NULLS LAST, ind, poster_name) AS first_poster,
        min(posted_at) AS first_post_at, max(posted_at) AS last_post_at
    FROM attributed_pins LEFT JOIN post_times USING (ind)
    WHERE image_src <> '' GROUP BY image_src HAVING posts >= 2"""
)
