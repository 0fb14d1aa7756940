"""Shared DuckDB SQL for this package's reference queries: cleaning, parsing and common joins.

The queries are deliberately naive and compute joins in full, so that they verify the Spark code
independently rather than mirror it. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

import re

PIN_COLUMNS = """ind, unique_id, title, description, follower_count, poster_name, tag_list,
    is_image_or_video, image_src, save_location, category"""

AGE_GROUP = """CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 35 THEN '25-35'
    WHEN age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END"""

VALID_COORDINATES = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"


def iso_time(text: str) -> str:
    """Return SQL that parses an ISO-8601 string column as a timestamp."""
    date_regex = r"\d{4}-\d\d-\d\d"
    time_regex = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *{date_regex}({time_regex})? *') THEN TRY_CAST(trim({text}) AS TIMESTAMP)
        WHEN regexp_full_match({text}, ' *{date_regex}{time_regex}(Z|[+-]\d\d(:?\d\d)?) *')
            THEN TRY_CAST(trim({text}) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""


def follower_count(text: str) -> str:
    """Return SQL that parses a follower count using the standard cleaning rules."""
    expanded = f"replace(replace({text}, 'k', '000'), 'M', '000000')"
    return rf"""CASE WHEN regexp_full_match({expanded}, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
        THEN TRY_CAST(trunc(TRY_CAST({expanded} AS DOUBLE)) AS INTEGER) END"""


def _clean_pins(raw_table: str, *extra_text_cols: str) -> str:
    text_cols = (
        "unique_id",
        "title",
        "description",
        "poster_name",
        "tag_list",
        "is_image_or_video",
        "image_src",
    )
    nullif_exprs = ", ".join(
        f"nullif({name}, 'User Info Error') AS {name}"
        for name in (*text_cols, "category", *extra_text_cols)
    )
    return f"""SELECT "index" AS ind, * EXCLUDE ("index") REPLACE ({nullif_exprs},
        {follower_count("follower_count")} AS follower_count,
        regexp_extract(nullif(save_location, 'User Info Error'), '/[^[:space:]]+') AS save_location)
        FROM {raw_table}"""


def _clean_geo(raw_table: str) -> str:
    return f"""SELECT * REPLACE ({iso_time("timestamp")} AS timestamp), [latitude, longitude] AS coordinates
        FROM {raw_table}"""


def _clean_users(raw_table: str) -> str:
    return f"""SELECT * REPLACE ({iso_time("date_joined")} AS date_joined),
        first_name || '  ' || last_name AS user_name FROM {raw_table}"""


def _extract_fields(text: str, **numeric_fields: str) -> str:
    """Return SQL that extracts string fields and typed numeric fields from the JSON column ``doc``."""
    columns = [f"doc ->> '{name}' AS {name}" for name in text.split()]
    for name, sql_type in numeric_fields.items():
        accepted_types = (
            "'BIGINT', 'UBIGINT', 'DOUBLE'"
            if sql_type == "DOUBLE"
            else "'BIGINT', 'UBIGINT'"
        )
        columns.append(f"""CASE WHEN json_type(doc, '{name}') IN ({accepted_types})
            THEN TRY_CAST(doc ->> '{name}' AS {sql_type}) END AS "{name}" """)
    return ", ".join(columns)


def json_object(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, yielding null unless it is a single object."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


_PIN_FIELDS = _extract_fields(
    """unique_id title description poster_name follower_count tag_list is_image_or_video image_src
    save_location category board_name""",
    index="BIGINT",
    downloaded="INTEGER",
)
_GEO_FIELDS = _extract_fields(
    "timestamp country", ind="BIGINT", latitude="DOUBLE", longitude="DOUBLE"
)
_USER_FIELDS = _extract_fields(
    "first_name last_name date_joined", ind="BIGINT", age="INTEGER"
)

# In dependency order: each CTE may reference those defined above it.
SHARED_CTES = {
    "lines": f"""SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at), {json_object("line")} AS doc,
        regexp_full_match(line, '[[:space:]]*') AS is_blank FROM topic_lines""",
    "read_lines": "FROM lines WHERE partition_no = 0 AND NOT is_blank",
    "landed_raw_pins": f"SELECT *, {_PIN_FIELDS} FROM read_lines WHERE topic = 'posts.pin'",
    "landed_raw_geo": f"SELECT *, {_GEO_FIELDS} FROM read_lines WHERE topic = 'posts.geo'",
    "landed_raw_users": f"SELECT *, {_USER_FIELDS} FROM read_lines WHERE topic = 'posts.user'",
    "landed_pins": _clean_pins("landed_raw_pins"),
    "landed_geo": _clean_geo("landed_raw_geo"),
    "landed_users": _clean_users("landed_raw_users"),
    "arrivals": f"""SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at),
        {json_object("TRY(decode(data))")} AS doc FROM stream_records""",
    "streamed_pins": _clean_pins(
        f"(SELECT *, {_PIN_FIELDS} FROM arrivals WHERE partition_key = 'df_pin')",
        "board_name",
    ),
    "streamed_geo": _clean_geo(
        f"(SELECT *, {_GEO_FIELDS} FROM arrivals WHERE partition_key = 'df_geo')"
    ),
    "streamed_users": _clean_users(
        f"(SELECT *, {_USER_FIELDS} FROM arrivals WHERE partition_key = 'df_user')"
    ),
    "streamed_ids": """SELECT sequence_number, arrived_at, 'pin' AS kind, ind FROM streamed_pins
        UNION ALL SELECT sequence_number, arrived_at, 'geo', ind FROM streamed_geo
        UNION ALL SELECT sequence_number, arrived_at, 'user', ind FROM streamed_users""",
    "landed_ids": """SELECT landed_at, 'pin' AS kind, ind FROM landed_pins
        UNION ALL SELECT landed_at, 'geo', ind FROM landed_geo
        UNION ALL SELECT landed_at, 'user', ind FROM landed_users""",
    "pins": _clean_pins("raw_pins"),
    "geo": _clean_geo("raw_geo"),
    "users": _clean_users("raw_users"),
    "best_pins": f"""SELECT {PIN_COLUMNS} FROM pins WHERE ind IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ind ORDER BY follower_count DESC, unique_id DESC, title DESC,
            description DESC, poster_name DESC, tag_list DESC, is_image_or_video DESC, image_src DESC,
            save_location DESC, category DESC) = 1""",
    "attributed_pins": "FROM pins WHERE ind IS NOT NULL AND poster_name IS NOT NULL",
    "post_times": "SELECT ind, min(timestamp) AS posted_at FROM geo GROUP BY ind",
}


def is_missing_id(is_pin: str) -> str:
    """Return a SQL predicate that is true when the JSON column ``doc`` has no valid post id."""
    id_expr = f"(doc -> if({is_pin}, 'index', 'ind'))"
    return f"(json_type({id_expr}) LIKE '%BIGINT' AND TRY_CAST({id_expr} AS BIGINT) IS NOT NULL) IS NOT TRUE"


def explode_tags(pins_table: str) -> str:
    """Return SQL that explodes ``pins_table`` into one row per pin and tag."""
    return f"""(FROM (SELECT *, lower(trim(unnest(string_split(tag_list, ',')), ' ')) AS tag FROM {pins_table})
        WHERE tag <> '' AND ind IS NOT NULL)"""


def build_query(select: str, **extra_ctes: str) -> str:
    """Prefix ``select`` with a WITH clause for the CTEs it needs; ``extra_ctes`` extend or override the shared ones."""
    referencing_sql, definitions = select, []
    for name, sql in reversed((SHARED_CTES | extra_ctes).items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", referencing_sql):
            definitions.insert(0, f"{name} AS MATERIALIZED ({sql})")
            referencing_sql += f" {sql}"
    return "WITH " + ",\n".join(definitions) + "\n" + select if definitions else select
