"""DuckDB batch queries defining the expected final contents of each stream's tables."""

from treeline.operators.sql import (
    COUNT_REMARKABLE,
    FILE_RECORDS,
    FLAT_SELECT_LIST,
    LATEST_REGISTER_RECORDS,
    PARSED_MESSAGES,
    changed_fields,
)

LANDING_WITH_METADATA_SQL = f"SELECT msg_partition, msg_offset, msg_ts, {FLAT_SELECT_LIST} FROM {PARSED_MESSAGES}"

FILE_MAP_POINTS_SQL = f"""
SELECT file_path, lat, lon, arrondissement, espece, hauteurenm AS hauteur, remarquable,
       modified_at AS timestamp
FROM {FILE_RECORDS} WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

MESSAGES_PER_DISTRICT_SQL = f"""
SELECT arrondissement, count(*) AS total_trees, {COUNT_REMARKABLE} AS remarkable_trees
FROM {PARSED_MESSAGES} GROUP BY arrondissement
"""

MESSAGE_HEIGHT_STATS_SQL = f"""
SELECT espece, avg(hauteurenm) AS avg_height, max(hauteurenm) AS max_height,
       min(hauteurenm) AS min_height, count(*) AS count
FROM {PARSED_MESSAGES} WHERE hauteurenm IS NOT NULL GROUP BY espece HAVING count(*) > 5
"""

DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {FLAT_SELECT_LIST} FROM {PARSED_MESSAGES} WHERE idbase IS NOT NULL"

LATEST_MESSAGES_SQL = f"""
SELECT {FLAT_SELECT_LIST}, msg_ts, msg_partition, msg_offset FROM {PARSED_MESSAGES} WHERE idbase IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idbase
                           ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
"""

LATEST_SPECIES_RANKING_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, espece NULLS LAST))::INT AS species_rank,
       espece, count(*) AS count
FROM ({LATEST_MESSAGES_SQL}) GROUP BY espece QUALIFY species_rank <= 50
"""

_TRACKED_FIELDS = (
    "arrondissement",
    "espece",
    "circonferenceencm",
    "hauteurenm",
    "remarquable",
)

TREE_CHANGES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY idbase
                                 ORDER BY msg_ts, msg_partition, msg_offset) AS n
    FROM {PARSED_MESSAGES}
)
SELECT cur.msg_partition, cur.msg_offset, cur.idbase, cur.msg_ts, old.msg_ts AS previous_ts,
       {changed_fields("old", "cur", _TRACKED_FIELDS)} AS changed_fields
FROM numbered cur JOIN numbered old ON cur.idbase = old.idbase AND cur.n = old.n + 1
WHERE changed_fields <> ''
"""

REGISTER_ALERTS_SQL = f"""
SELECT msg_partition, msg_offset, idbase,
       CASE WHEN record_id IS NULL THEN 'unknown_tree'
            WHEN m.arrondissement IS DISTINCT FROM r.arrondissement THEN 'district_differs'
            WHEN m.espece IS DISTINCT FROM r.espece THEN 'species_differs' END AS alert,
       record_id
FROM {PARSED_MESSAGES} m LEFT JOIN {LATEST_REGISTER_RECORDS} r USING (idbase)
WHERE idbase IS NOT NULL AND alert IS NOT NULL
"""

HOURLY_INGEST_METRICS_SQL = f"""
SELECT date_trunc('hour', msg_ts) AS window_start, count(*) AS messages,
       count(*) - count(idbase) AS without_id, count(*) - count(lon + lat) AS without_point,
       count(DISTINCT idbase) AS trees,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM {PARSED_MESSAGES} GROUP BY ALL
"""

PRODUCER_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_ts)
                       + INTERVAL 5 MINUTE AS after_silence
    FROM (SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM tree_messages)
), numbered AS (
    SELECT *, count(*) FILTER (after_silence)
              OVER (PARTITION BY msg_partition ORDER BY msg_ts) AS burst
    FROM gaps
)
SELECT msg_partition, min(msg_ts) AS burst_start, max(msg_ts) AS burst_end, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM numbered GROUP BY msg_partition, burst
"""
