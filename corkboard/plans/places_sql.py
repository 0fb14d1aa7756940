"""DuckDB reference queries for ``corkboard.plans.places``."""

from corkboard.plans.common_sql import VALID_COORDINATES, build_query

_VALID_GEO = f"FROM geo WHERE ind IS NOT NULL AND {VALID_COORDINATES}"

GEO_GRID_DENSITY = build_query(
    """SELECT cell_lat, cell_lon, count(*) AS posts, top_category, coalesce(n, 0) AS top_category_posts
    FROM visits LEFT JOIN leaders USING (cell_lat, cell_lon) GROUP BY ALL""",
    visits=f"SELECT DISTINCT ind, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon {_VALID_GEO}",
    leaders="""SELECT cell_lat, cell_lon, category AS top_category, count(DISTINCT ind) AS n
        FROM visits JOIN pins USING (ind) WHERE category IS NOT NULL GROUP BY cell_lat, cell_lon, category
        QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY n DESC, category) = 1""",
)

GEO_HOTSPOTS = build_query(
    """SELECT y AS cell_y, x AS cell_x, posts, least_cell[1] AS hotspot_y, least_cell[2] AS hotspot_x,
        sum(posts) OVER (PARTITION BY least_cell)::BIGINT AS hotspot_posts
    FROM busy JOIN named USING (y, x)""",
    busy=f"""SELECT floor(4 * latitude)::INT AS y, floor(4 * if(longitude = 180, -180, longitude))::INT AS x,
        count(DISTINCT ind) AS posts {_VALID_GEO} GROUP BY ALL HAVING posts >= 5""",
    named="""WITH RECURSIVE reached(y, x, origin) AS (
            SELECT y, x, [y, x] FROM busy
            UNION SELECT b.y, b.x, origin FROM reached r
                JOIN busy b ON abs(b.y - r.y) <= 1 AND abs(b.x - r.x) IN (0, 1, 1439))
        SELECT y, x, min(origin) AS least_cell FROM reached GROUP BY ALL""",
)

NEARBY_POSTS = build_query(
    "SELECT ind_a, ind_b, min(km) AS distance_km FROM compared WHERE km <= 1 GROUP BY ALL",
    points=f"SELECT ind, timestamp, radians(latitude) AS north, radians(longitude) AS east {_VALID_GEO}",
    compared="""SELECT a.ind AS ind_a, b.ind AS ind_b,
        2 * 6371 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) AS km
        FROM points a JOIN points b
            ON b.timestamp BETWEEN a.timestamp - INTERVAL 1 HOUR AND a.timestamp + INTERVAL 1 HOUR
        WHERE sign(b.ind::HUGEINT - a.ind) = 1""",
)

DAILY_POST_SPIKES = build_query(
    """SELECT d.country, d.post_date, d.posts, coalesce(sum(e.posts), 0)::BIGINT AS posts_28_days_before
    FROM daily d LEFT JOIN daily e ON e.country = d.country AND d.post_date - e.post_date BETWEEN 1 AND 28
    WHERE d.posts >= 5 GROUP BY d.country, d.post_date, d.posts
    HAVING 28 * d.posts > 3 * posts_28_days_before""",
    daily="""SELECT country, timestamp::DATE AS post_date, count(DISTINCT ind) AS posts FROM geo
        WHERE country IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL""",
)
