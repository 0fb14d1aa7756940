"""DuckDB SQL reference queries for ``corkboard.plans.quality``."""

from corkboard.plans.common_sql import (
    VALID_COORDINATES,
    PIN_COLUMNS,
    follower_count,
    iso_time,
    build_query,
)
from corkboard.records import KINDS
from corkboard.sources.dataset import raw_table_name

_COLUMN_PARSERS = {
    "follower_count": follower_count,
    "timestamp": iso_time,
    "date_joined": iso_time,
}


def _column_profile(table: str, column: str) -> str:
    parse_expr = (
        _COLUMN_PARSERS[column]("text") if column in _COLUMN_PARSERS else "text"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_rows,
        count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
        count(*) FILTER (text = 'User Info Error') AS marker_rows,
        count(DISTINCT cell) AS distinct_values,
        count(*) FILTER (trim(text, ' ') <> '' AND text <> 'User Info Error' AND {parse_expr} IS NULL)
            AS unreadable_rows
    FROM (SELECT "{column}" AS cell, "{column}"::VARCHAR AS text FROM {table})"""


COLUMN_QUALITY_PROFILE = " UNION ALL ".join(
    _column_profile(raw_table_name(kind), column)
    for kind in KINDS
    for column in kind.schema.names
)

VALIDATE_POSTS = build_query(f"""FROM (
        SELECT ind, 'no_category' AS rule FROM pins WHERE coalesce(category, '') = ''
        UNION SELECT ind, 'bad_followers' FROM pins WHERE follower_count IS NULL OR follower_count < 0
        UNION SELECT ind, 'bad_time' FROM geo WHERE timestamp IS NULL
        UNION SELECT ind, 'bad_coordinates' FROM geo WHERE {VALID_COORDINATES} IS NOT TRUE
        UNION SELECT ind, 'bad_age' FROM users WHERE age IS NULL OR age < 18
        UNION SELECT ind, 'bad_join_date' FROM users WHERE date_joined IS NULL
        UNION SELECT ind, 'posted_before_joining' FROM geo JOIN users USING (ind)
            WHERE timestamp < date_joined
    ) WHERE ind IS NOT NULL""")

KEY_COVERAGE_AND_FANOUT = build_query(
    """SELECT p > 0 AS has_pin, g > 0 AS has_geo, u > 0 AS has_user, count(*) AS posts,
        count(*) FILTER (p > 1 OR g > 1 OR u > 1) AS repeated_posts,
        sum(p)::BIGINT AS pin_rows, sum(g)::BIGINT AS geo_rows, sum(u)::BIGINT AS user_rows,
        sum(p * greatest(g, 1))::BIGINT AS pin_geo_pairs, sum(p * greatest(u, 1))::BIGINT AS pin_user_pairs
    FROM counted GROUP BY ALL""",
    counted="""SELECT coalesce(p, 0) AS p, coalesce(g, 0) AS g, coalesce(u, 0) AS u
        FROM (SELECT "index" AS ind, count(*) AS p FROM raw_pins GROUP BY ALL)
        FULL JOIN (SELECT ind, count(*) AS g FROM raw_geo GROUP BY ALL) USING (ind)
        FULL JOIN (SELECT ind, count(*) AS u FROM raw_users GROUP BY ALL) USING (ind)
        WHERE ind IS NOT NULL""",
)

TOPIC_SCHEMA_CENSUS = build_query(
    f"""SELECT topic, field,
        CASE value_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(value_type) END AS json_type,
        count(*) AS line_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
        {" OR ".join(f"topic = '{kind.topic}' AND field IN {kind.schema.names}" for kind in KINDS)}
            AS declared
    FROM cells GROUP BY ALL""",
    cells="SELECT topic, landed_at, item.key AS field, item.type AS value_type FROM lines, json_each(doc) item",
)

_CLEANED_TABLES = {
    "pin": ("pins", PIN_COLUMNS),
    "geo": ("geo", "ind, country, coordinates, timestamp"),
    "user": ("users", "ind, user_name, age, date_joined"),
}

LANE_RECONCILIATION = build_query(
    " UNION ALL ".join(
        f"""SELECT '{kind}' AS kind, ind, coalesce(b.n, 0) AS batch_rows, coalesce(s.n, 0) AS stream_rows,
            CASE WHEN s.n IS NULL THEN 'batch_only' WHEN b.n IS NULL THEN 'stream_only'
                WHEN b.versions IS NOT DISTINCT FROM s.versions THEN 'same' ELSE 'different' END AS status
        FROM (SELECT ind, count(*) AS n, list_sort(list(DISTINCT ({columns}))) AS versions
            FROM landed_{table} GROUP BY ind) b
        FULL JOIN (SELECT ind, count(*) AS n, list_sort(list(DISTINCT ({columns}))) AS versions
            FROM streamed_{table} GROUP BY ind) s USING (ind)
        WHERE ind IS NOT NULL"""
        for kind, (table, columns) in _CLEANED_TABLES.items()
    )
)


def _delivery_audit(
    pipeline: str, deliveries_table: str, kind: str, source_table: str
) -> str:
    return f"""SELECT '{pipeline}' AS lane, '{kind}' AS kind, count(id) AS source_rows,
        count(id) FILTER (n IS NULL) AS missing, count(id) FILTER (n = 1) AS delivered_once,
        count(id) FILTER (n > 1) AS repeated,
        coalesce(sum(n) FILTER (id IS NULL AND ind IS NOT NULL), 0)::BIGINT AS unknown_deliveries,
        coalesce(sum(n) FILTER (ind IS NULL), 0)::BIGINT AS idless_deliveries
    FROM {source_table} AS source(id)
    FULL JOIN (SELECT ind, count(*) AS n FROM {deliveries_table} WHERE kind = '{kind}' GROUP BY ind) ON id = ind"""


SOURCE_DELIVERY_AUDIT = build_query(
    " UNION ALL ".join(
        _delivery_audit(pipeline, deliveries_table, kind, f"source_{table}")
        for pipeline, deliveries_table in (
            ("batch", "landed_ids"),
            ("stream", "streamed_ids"),
        )
        for kind, (table, _) in _CLEANED_TABLES.items()
    )
)

CONFLICTING_FIELDS = build_query(
    " UNION ALL ".join(
        f"""SELECT '{kind}' AS kind, '{column}' AS column_name, count(*) FILTER (n > 1) AS repeated_posts,
            count(*) FILTER (different > 1) AS conflicting_posts
        FROM (SELECT count(*) AS n, count(DISTINCT [{column}]) AS different
            FROM {table} WHERE ind IS NOT NULL GROUP BY ind)"""
        for kind, (table, columns) in _CLEANED_TABLES.items()
        for column in columns.replace(",", " ").split()[1:]
    )
)

RECORD_ARRIVAL_LAG = build_query(
    """SELECT kind, wait_seconds, count(*) FILTER (lag <= to_seconds(wait_seconds)) AS posts,
        posts / nullif((SELECT count(DISTINCT ind) FROM lags), 0) AS share
    FROM (SELECT kind, unnest([1, 10, 60, 600, 3600, 86400, 604800]) AS wait_seconds
            FROM unnest(['pin', 'geo', 'user', 'all']) AS kinds(kind))
        LEFT JOIN (FROM lags UNION ALL SELECT ind, 'all', max(lag) FROM lags GROUP BY ind HAVING count(*) = 3)
            USING (kind)
    GROUP BY kind, wait_seconds""",
    lags="""SELECT ind, kind, min(arrived_at) - min(min(arrived_at)) OVER (PARTITION BY ind) AS lag
        FROM streamed_ids WHERE ind IS NOT NULL GROUP BY ind, kind""",
)

_DRIFT_COLUMNS = {
    "category": "pins",
    "country": "geo",
    "follower_count": "pins",
    "age": "users",
}

DAILY_VALUE_DRIFT = build_query(
    """SELECT landed_date, column_name, day_rows::BIGINT AS day_rows, archive_rows::BIGINT AS archive_rows,
        if(is_number, max(abs(gap_so_far)), sum(abs(gap)) / 2) / (day_rows * archive_rows) AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY landed_date, column_name ORDER BY TRY_CAST(value AS INT)) AS gap_so_far
        FROM (SELECT *, of_day * archive_rows - of_archive * day_rows AS gap FROM counts))
    WHERE archive_rows > 0 GROUP BY landed_date, column_name, is_number, day_rows, archive_rows""",
    all_cells=" UNION ALL ".join(
        f"""SELECT landed_at::DATE AS day, '{column}' AS column_name, {column}::VARCHAR AS value FROM landed_{table}
        UNION ALL SELECT NULL, '{column}', {column}::VARCHAR FROM {table}"""
        for column, table in _DRIFT_COLUMNS.items()
    ),
    cells="""SELECT *, column_name IN ('follower_count', 'age') AS is_number FROM all_cells
        WHERE value IS NOT NULL OR NOT is_number""",
    counts="""SELECT landed_date, column_name, is_number, value, count(day) AS of_day,
            count(*) - count(day) AS of_archive, sum(count(day)) OVER side AS day_rows,
            sum(count(*) - count(day)) OVER side AS archive_rows
        FROM cells JOIN (SELECT DISTINCT day AS landed_date, column_name FROM cells WHERE day IS NOT NULL)
            USING (column_name)
        WHERE day IS NULL OR day = landed_date GROUP BY landed_date, column_name, is_number, value
        WINDOW side AS (PARTITION BY landed_date, column_name)""",
)
