"""DuckDB SQL equivalents of the batch jobs, used to verify the Spark results.

`payload` columns match the job output as JSON values; whitespace and escaping may differ.
"""

from treeline.operators.sql import (
    ANALYSIS_SELECT_LIST,
    FILE_RECORDS,
    FLAT_SELECT_LIST,
    LATEST_LANDED_RECORDS,
    PAGE_RECORDS,
    PARSED_DELIVERIES,
)
from treeline.reports.sql import REPORT_CTES, SNAPSHOT_TIMESTAMP


def _build_published_sql(trees_sql: str) -> str:
    """Build a query over the five published tables from timestamped rows, with length limits."""
    return f"""
WITH trees AS ({trees_sql}), {REPORT_CTES}
SELECT table_name, arrondissement, espece, coalesce(total_trees, count) AS tree_count,
       remarkable_trees, avg_height, max_height, min_height, lat, lon, hauteur, remarquable,
       timestamp
FROM (SELECT 'trees_by_arrondissement' AS table_name, * EXCLUDE (remarkable_trees) FROM districts
      UNION ALL BY NAME SELECT 'trees_by_species' AS table_name, * FROM species
      UNION ALL BY NAME SELECT 'trees_height_stats' AS table_name, * FROM heights
      UNION ALL BY NAME SELECT 'trees_remarkable_stats' AS table_name, * FROM districts
      UNION ALL BY NAME SELECT 'trees_geo_data' AS table_name, * FROM points)
WHERE (length(arrondissement) > 50 OR length(espece) > 100 OR length(remarquable) > 10) IS NOT TRUE
"""


PAGE_MESSAGES_SQL = f"""
SELECT fetch_id, item_index, page_offset, idbase, doc AS payload FROM {PAGE_RECORDS}
"""

FIRST_DELIVERIES_SQL = f"""
SELECT page_offset + item_index AS source_position, fetch_id, idbase, doc AS payload
FROM {PAGE_RECORDS}
QUALIFY row_number() OVER (PARTITION BY source_position ORDER BY page_offset, fetch_id) = 1
"""

LANDED_MESSAGES_SQL = f"SELECT {FLAT_SELECT_LIST} FROM {PARSED_DELIVERIES}"

LANDING_RECORDS_SQL = f"SELECT file_path, {ANALYSIS_SELECT_LIST} FROM {FILE_RECORDS}"

DISTINCT_LANDING_RECORDS_SQL = f"""
SELECT {ANALYSIS_SELECT_LIST}, count(*) AS copies, min(modified_at) AS first_landed_at,
       max(modified_at) AS last_landed_at
FROM {FILE_RECORDS} GROUP BY ALL
"""

PUBLISHED_FILES_SQL = _build_published_sql(
    f"SELECT *, {SNAPSHOT_TIMESTAMP} AS timestamp FROM {FILE_RECORDS}"
)
PUBLISHED_PAGES_SQL = _build_published_sql(
    f"SELECT *, {SNAPSHOT_TIMESTAMP} AS timestamp FROM {PAGE_RECORDS}"
)
PUBLISHED_CURRENT_TREES_SQL = _build_published_sql(
    f"SELECT *, {SNAPSHOT_TIMESTAMP} AS timestamp FROM {LATEST_LANDED_RECORDS}"
)

_PUBLISHED_LANDINGS = _build_published_sql(
    f"SELECT *, {SNAPSHOT_TIMESTAMP} AS timestamp FROM landed_trees"
)
_DOUBLE_COLUMNS = ("avg_height", "max_height", "min_height", "lat", "lon", "hauteur")

DATABASE_ROWS_SQL = f"""
SELECT * REPLACE ({", ".join(f"if(isfinite({c}), {c}, NULL) AS {c}" for c in _DOUBLE_COLUMNS)})
FROM ({_PUBLISHED_LANDINGS})
"""

SNAPSHOT_SIZES_SQL = f"""
SELECT table_name, timestamp + to_days(later) AS timestamp, count(*) AS stored_rows,
       coalesce(sum(tree_count), count(*))::BIGINT AS trees
FROM (SELECT *, unnest([0, 1]) AS later FROM ({_PUBLISHED_LANDINGS})) GROUP BY ALL
"""

BACKFILLED_SNAPSHOTS_SQL = _build_published_sql("""
SELECT * FROM landed_trees JOIN (
    SELECT DISTINCT run_ts AS timestamp FROM publish_runs failed
    WHERE run_state = 'failed' AND NOT EXISTS (
        SELECT * FROM publish_runs later
        WHERE later.run_state = 'success' AND later.run_ts >= failed.run_ts
          AND later.run_ts::DATE = failed.run_ts::DATE)
) ON landed_at <= timestamp
""")

_PUBLISHED_DAILY = _build_published_sql("""
SELECT *, (run_day + 1)::TIMESTAMP AS timestamp FROM sent JOIN days ON fetched_at::DATE <= run_day
""")
_TABLE_BY_COUNT_COLUMN = {
    "district_rows": "trees_by_arrondissement",
    "species_rows": "trees_by_species",
    "height_rows": "trees_height_stats",
    "remarkable_rows": "trees_remarkable_stats",
    "geo_rows": "trees_geo_data",
}
_COUNTS_PER_TABLE = ", ".join(
    f"(SELECT count(*) FROM stored WHERE table_name = '{table}' AND timestamp = run_day + 1) {name}"
    for name, table in _TABLE_BY_COUNT_COLUMN.items()
)

DAILY_RUN_STATS_SQL = f"""
WITH days AS (SELECT DISTINCT fetched_at::DATE AS run_day FROM api_pages),
     sent AS {PAGE_RECORDS}, stored AS ({_PUBLISHED_DAILY})
SELECT run_day,
       (SELECT count(*) FROM sent WHERE fetched_at::DATE = run_day) AS messages_sent,
       (SELECT count(*) FROM sent WHERE fetched_at::DATE <= run_day) AS landed_rows,
       {_COUNTS_PER_TABLE}
FROM days
"""
