"""DuckDB SQL reference queries for ``corkboard.plans.recovery``."""

from corkboard.plans.common_sql import PIN_COLUMNS, build_query

STREAM_RESUME_AFTER_STOP = build_query(
    """SELECT sequence_number, kind, ind, CASE WHEN arrived_at < '2025-01-24' THEN 1 ELSE 2 END AS run_no
    FROM streamed_ids"""
)

STREAM_FRESH_START_AT_LATEST = build_query(
    """SELECT sequence_number, kind, ind FROM streamed_ids
    WHERE arrived_at < '2025-01-21' OR arrived_at >= '2025-01-24'"""
)

STREAM_SCHEMA_EVOLUTION = build_query(
    f"""SELECT {PIN_COLUMNS}, CASE WHEN arrived_at >= '2025-01-24' THEN board_name END AS board_name
    FROM streamed_pins"""
)
