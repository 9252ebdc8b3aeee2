"""DuckDB reference SQL used to validate the Spark report, dashboard and trend queries."""

from treeline.operators.sql import COUNT_REMARKABLE

SNAPSHOT_TIMESTAMP = "TIMESTAMP '2025-02-01 00:00:00'"

# CTEs for the five reports. They expect a `trees` relation of flat rows with a snapshot `timestamp`.
REPORT_CTES = f"""
districts AS (
    SELECT arrondissement, count(*) AS total_trees, {COUNT_REMARKABLE} AS remarkable_trees,
           timestamp
    FROM trees GROUP BY ALL
), species AS (
    SELECT espece, count(*) AS count, timestamp FROM trees GROUP BY espece, timestamp
    QUALIFY row_number() OVER (PARTITION BY timestamp
                               ORDER BY count(*) DESC, espece NULLS LAST) <= 50
), heights AS (
    SELECT espece, avg(hauteurenm) AS avg_height, max(hauteurenm) AS max_height,
           min(hauteurenm) AS min_height, count(*) AS count, timestamp
    FROM trees WHERE hauteurenm IS NOT NULL GROUP BY ALL HAVING count(*) > 5
), points AS (
    SELECT lat, lon, arrondissement, espece, hauteurenm AS hauteur, remarquable, timestamp
    FROM trees WHERE lat IS NOT NULL AND lon IS NOT NULL
)"""

_CURRENT_SNAPSHOT_CTES = f"WITH trees AS (SELECT *, {SNAPSHOT_TIMESTAMP} AS timestamp FROM landed_trees), {REPORT_CTES}"

_PAST_SNAPSHOTS_CTES = f"""
WITH stamps AS (
    SELECT run_ts AS timestamp, lead(run_ts) OVER (ORDER BY run_ts) AS next_stamp
    FROM (SELECT DISTINCT run_ts FROM publish_runs WHERE run_state = 'success')
), trees AS (SELECT * FROM landed_trees JOIN stamps ON landed_at <= timestamp), {REPORT_CTES}"""

DISTRICT_COUNTS_SQL = (
    f"{_CURRENT_SNAPSHOT_CTES} SELECT * EXCLUDE (remarkable_trees) FROM districts"
)
TOP_SPECIES_SQL = f"{_CURRENT_SNAPSHOT_CTES} SELECT * FROM species ORDER BY count DESC, espece NULLS LAST"
SPECIES_HEIGHT_STATS_SQL = (
    f"{_CURRENT_SNAPSHOT_CTES} SELECT * FROM heights ORDER BY avg_height DESC"
)
REMARKABLE_BY_DISTRICT_SQL = f"{_CURRENT_SNAPSHOT_CTES} SELECT * FROM districts"
GEO_POINTS_SQL = f"{_CURRENT_SNAPSHOT_CTES} SELECT * FROM points"

DISTRICT_SERIES_SQL = f"""{_PAST_SNAPSHOTS_CTES}
SELECT timestamp, total_trees, arrondissement FROM districts ORDER BY timestamp"""
SPECIES_RANKING_SQL = f"""{_PAST_SNAPSHOTS_CTES}
SELECT timestamp, count, espece FROM species ORDER BY count DESC"""
AVG_HEIGHT_SERIES_SQL = f"""{_PAST_SNAPSHOTS_CTES}
SELECT timestamp, avg_height, espece FROM heights ORDER BY timestamp"""
HEIGHT_RANGE_SERIES_SQL = f"""{_PAST_SNAPSHOTS_CTES}
SELECT timestamp, max_height, min_height, espece FROM heights ORDER BY timestamp"""
REMARKABLE_SERIES_SQL = f"""{_PAST_SNAPSHOTS_CTES}
SELECT timestamp, total_trees, remarkable_trees, arrondissement FROM districts ORDER BY timestamp"""
LOCATION_SERIES_SQL = f"""{_PAST_SNAPSHOTS_CTES}
SELECT timestamp, lat, lon, espece FROM points ORDER BY timestamp"""

DISTRICT_INVENTORY_SQL = f"""{_PAST_SNAPSHOTS_CTES},
states AS (
    SELECT * FROM trees WHERE idbase IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY timestamp, idbase
                               ORDER BY landed_at DESC, row_id DESC) = 1
), stocks AS (
    SELECT timestamp, next_stamp, arrondissement, count(*) AS n, {COUNT_REMARKABLE} AS r
    FROM states GROUP BY ALL
)
SELECT coalesce(cur.timestamp, old.next_stamp) AS timestamp,
       coalesce(cur.arrondissement, old.arrondissement) AS arrondissement,
       coalesce(cur.n, 0) AS trees, coalesce(cur.r, 0) AS remarkable_trees,
       coalesce(cur.n, 0) - coalesce(old.n, 0) AS trees_change,
       coalesce(cur.r, 0) - coalesce(old.r, 0) AS remarkable_change
FROM stocks cur FULL JOIN (SELECT * FROM stocks WHERE next_stamp IS NOT NULL) old
  ON cur.timestamp = old.next_stamp AND cur.arrondissement IS NOT DISTINCT FROM old.arrondissement
"""

RANK_CHANGES_SQL = f"""{_PAST_SNAPSHOTS_CTES},
ranks AS (
    SELECT *, CASE WHEN place <= 50 THEN place::INT END AS top
    FROM (SELECT timestamp, next_stamp, espece, count(*) AS count,
                 row_number() OVER (PARTITION BY timestamp
                                    ORDER BY count(*) DESC, espece NULLS LAST) AS place
          FROM trees GROUP BY timestamp, next_stamp, espece)
)
SELECT cur.timestamp, cur.espece, cur.count, cur.top AS species_rank, old.top AS previous_rank,
       CASE WHEN old.top IS NULL THEN 'entered' WHEN cur.top IS NULL THEN 'left'
            WHEN cur.top < old.top THEN 'up' WHEN cur.top > old.top THEN 'down'
            ELSE 'same' END AS movement
FROM ranks cur LEFT JOIN ranks old
  ON cur.timestamp = old.next_stamp AND cur.espece IS NOT DISTINCT FROM old.espece
WHERE cur.top IS NOT NULL OR old.top IS NOT NULL
"""

POINT_ADDITIONS_SQL = f"""{_PAST_SNAPSHOTS_CTES}
SELECT *, count(*) AS added
FROM (SELECT timestamp, * EXCLUDE (timestamp) FROM points
      EXCEPT ALL
      SELECT next_stamp, points.* EXCLUDE (timestamp) FROM points JOIN stamps USING (timestamp))
GROUP BY ALL
"""

PUBLISH_LATENCY_SQL = f"""{_PAST_SNAPSHOTS_CTES}
SELECT timestamp, count(DISTINCT landed_at) AS new_batches, count(*) AS new_rows,
       avg(hours) AS avg_wait_hours, max(hours) AS max_wait_hours
FROM (SELECT *, (epoch_us(timestamp) - epoch_us(landed_at)) / 3.6e9 AS hours FROM trees
      QUALIFY timestamp = min(timestamp) OVER (PARTITION BY row_id))
GROUP BY timestamp
"""

DISTRICT_SPECIES_SUMMARY_SQL = f"""
SELECT arrondissement, espece, count(*) AS total_trees, {COUNT_REMARKABLE} AS remarkable_trees,
       count(hauteurenm) AS measured_trees, avg(hauteurenm) AS avg_height,
       max(hauteurenm) AS max_height, min(hauteurenm) AS min_height,
       max(landed_at) AS last_landed_at
FROM landed_trees GROUP BY ALL
"""
