"""DuckDB SQL equivalents of the plans in ``corkboard.plans.tags``."""

from corkboard.plans.common_sql import build_query, explode_tags

TOP_TAGS_BY_CATEGORY = build_query(
    """SELECT category, row_number() OVER (PARTITION BY category ORDER BY posts DESC, tag)::INT AS position,
        tag, posts
    FROM counted QUALIFY position <= 10""",
    counted=f"""SELECT category, tag, count(DISTINCT ind) AS posts FROM {explode_tags("pins")}
        WHERE category IS NOT NULL GROUP BY ALL""",
)

TAG_PAIRS = build_query(
    """SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.n AS posts_a, b.n AS posts_b,
        count(*) * (SELECT count(DISTINCT ind) FROM uses) / (a.n * b.n) AS lift
    FROM uses a JOIN uses b ON a.ind = b.ind AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.n, b.n HAVING count(*) >= 3""",
    uses=f"""SELECT *, count(*) OVER (PARTITION BY tag) AS n
        FROM (SELECT DISTINCT ind, tag FROM {explode_tags("pins")})""",
)
