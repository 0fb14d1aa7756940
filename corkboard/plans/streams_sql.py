"""DuckDB SQL equivalents of the plans in ``corkboard.plans.streams``."""

from corkboard.plans.common_sql import (
    AGE_GROUP,
    PIN_COLUMNS,
    is_missing_id,
    build_query,
    explode_tags,
)

STREAM_PINS_TO_TABLE = build_query(f"SELECT {PIN_COLUMNS} FROM streamed_pins")

STREAM_GEO_TO_TABLE = build_query(
    "SELECT ind, country, coordinates, timestamp FROM streamed_geo"
)

STREAM_USERS_TO_TABLE = build_query(
    "SELECT ind, user_name, age, date_joined FROM streamed_users"
)

STREAM_INGEST_ALL = build_query(
    """SELECT ind, count(*) FILTER (kind = 'pin') AS pin_rows, count(*) FILTER (kind = 'geo') AS geo_rows,
        count(*) FILTER (kind = 'user') AS user_rows
    FROM streamed_ids GROUP BY ind"""
)

_STORED_COLUMNS = {
    ("pin", "pins"): PIN_COLUMNS,
    ("geo", "geo"): "ind, country, coordinates, timestamp",
    ("user", "users"): "ind, user_name, age, date_joined",
}

BACKFILL_THEN_STREAM = build_query(
    " UNION ALL BY NAME ".join(
        f"SELECT '{kind}' AS kind, '{origin}' AS origin, {columns} FROM {prefix}{table}"
        for (kind, table), columns in _STORED_COLUMNS.items()
        for origin, prefix in (("archive", ""), ("stream", "streamed_"))
    )
)

STREAM_DEAD_LETTERS = build_query(f"""SELECT sequence_number, partition_key,
        CASE WHEN partition_key NOT IN ('df_pin', 'df_geo', 'df_user') THEN 'unknown_route'
            WHEN coalesce(octet_length(data), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN {is_missing_id("partition_key = 'df_pin'")} THEN 'no_id' END AS reason,
        data
    FROM arrivals WHERE reason IS NOT NULL""")

STREAM_DEDUPE_PINS = build_query(
    f"SELECT DISTINCT {PIN_COLUMNS} FROM streamed_pins WHERE ind IS NOT NULL"
)

STREAM_UPSERT_USERS = build_query(
    """SELECT ind, user_name, age, date_joined, sequence_number FROM streamed_users WHERE ind IS NOT NULL
    QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY ind)"""
)

STREAM_ROUTE_TRAFFIC = """
    SELECT date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AS hour_start, partition_key,
        count(*) AS records, coalesce(sum(octet_length(data)), 0)::BIGINT AS total_bytes,
        coalesce(max(octet_length(data)), 0) AS max_bytes
    FROM stream_records GROUP BY ALL"""

STREAM_HOURLY_POSTS_ON_TIME = build_query(
    """SELECT date_trunc('hour', timestamp) AS hour_start, country, count(*) AS records,
        count(DISTINCT ind) AS posts
    FROM streamed_geo
    WHERE timestamp BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 1 HOUR GROUP BY ALL"""
)

STREAM_TRENDING_TAGS = build_query(
    """SELECT window_start,
        row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag)::INT AS position, tag, posts
    FROM (SELECT window_start, tag, count(DISTINCT ind) AS posts FROM windowed GROUP BY ALL)
    QUALIFY position <= 10""",
    windowed=f"""SELECT ind, tag,
        time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM {explode_tags("streamed_pins")}""",
)

STREAM_POST_ASSEMBLY = build_query(
    """SELECT p.sequence_number AS pin_sequence, g.sequence_number AS geo_sequence,
        u.sequence_number AS user_sequence, ind, category, follower_count, country, timestamp, user_name, age
    FROM streamed_pins p JOIN streamed_geo g USING (ind) JOIN streamed_users u USING (ind)
    WHERE least(g.arrived_at, u.arrived_at) >= p.arrived_at - INTERVAL 10 MINUTE
        AND greatest(g.arrived_at, u.arrived_at) <= p.arrived_at + INTERVAL 10 MINUTE"""
)

STREAM_INCOMPLETE_POSTS = build_query(
    """SELECT ind, min(arrived_at) AS first_arrived_at, bool_or(kind = 'pin') AS has_pin,
        bool_or(kind = 'geo') AS has_geo, bool_or(kind = 'user') AS has_user
    FROM in_time GROUP BY ind HAVING count(DISTINCT kind) < 3""",
    in_time="""FROM streamed_ids WHERE ind IS NOT NULL
        QUALIFY arrived_at <= min(arrived_at) OVER (PARTITION BY ind) + INTERVAL 10 MINUTE""",
)

STREAM_CATEGORY_BY_COUNTRY = build_query(
    """SELECT country, category, count(*) AS category_count
    FROM streamed_pins LEFT JOIN streamed_geo USING (ind) GROUP BY ALL"""
)

STREAM_CATEGORY_BY_AGE_GROUP = build_query(
    f"""SELECT category, {AGE_GROUP} AS age_group, count(*) AS category_count
    FROM streamed_pins LEFT JOIN source_users USING (ind) GROUP BY ALL"""
)
