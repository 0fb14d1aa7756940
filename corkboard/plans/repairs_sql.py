"""DuckDB SQL reference queries for ``corkboard.plans.repairs``."""

from corkboard.plans.common_sql import (
    VALID_COORDINATES,
    json_object,
    is_missing_id,
    build_query,
)
from corkboard.plans.streams_sql import STREAM_DEAD_LETTERS

RECOVER_DEAD_LETTERS = rf"""
    WITH corrected AS (
        SELECT sequence_number, lower(trim(partition_key, ' ')) AS route, reason,
            if(route = 'df_pin', 'index', 'ind') AS id_field,
            regexp_replace(TRY(decode(data)), '^(\s*\{{[^{{]*"' || id_field || '"\s*:\s*)"(-?)0*(\d+)"', '\1\2\3')
                AS text,
            {json_object("text")} AS doc
        FROM ({STREAM_DEAD_LETTERS}))
    SELECT sequence_number, route AS partition_key, reason, encode(text) AS data FROM corrected
    WHERE route IN ('df_pin', 'df_geo', 'df_user') AND NOT ({is_missing_id("route = 'df_pin'")})"""

SPELLING_VARIANTS = build_query(
    """SELECT column_name, variant,
        first(variant) OVER (PARTITION BY column_name, lower(trim(variant, ' ')) ORDER BY count(*) DESC, variant)
            AS usual_spelling,
        count(*) AS records
    FROM cells WHERE variant IS NOT NULL GROUP BY column_name, variant QUALIFY variant <> usual_spelling""",
    cells="""SELECT 'category' AS column_name, category AS variant FROM pins
        UNION ALL SELECT 'poster_name', poster_name FROM pins
        UNION ALL SELECT 'country', country FROM geo""",
)

INFER_MISSING_COUNTRIES = build_query(
    """SELECT DISTINCT ind, latitude, longitude, inferred_country, agreement
    FROM places LEFT JOIN winners USING (y, x) WHERE is_named IS NOT TRUE""",
    places=f"""SELECT *, floor(2 * latitude)::INT AS y, floor(2 * longitude)::INT AS x,
        trim(country, ' ') <> '' AND country <> 'User Info Error' AS is_named
        FROM geo WHERE ind IS NOT NULL AND {VALID_COORDINATES}""",
    winners="""SELECT y, x, country AS inferred_country,
        count(DISTINCT ind) / sum(count(DISTINCT ind)) OVER (PARTITION BY y, x) AS agreement
        FROM places WHERE is_named GROUP BY y, x, country
        QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY count(DISTINCT ind) DESC, country) = 1""",
)
