"""DuckDB reference queries for validating the per-tree and per-site Spark queries."""

from treeline.operators.sql import (
    FLAT_SELECT_LIST,
    LATEST_REGISTER_RECORDS,
    LATEST_LANDED_RECORDS,
    PARSED_MESSAGES,
    changed_fields,
)
from treeline.schemas import FLAT_COLUMNS

CURRENT_TREES_SQL = f"""
SELECT {FLAT_SELECT_LIST}, first_landed_at, landed_at AS last_landed_at, landings
FROM {LATEST_LANDED_RECORDS} JOIN (
    SELECT idbase, min(landed_at) AS first_landed_at, count(*) AS landings
    FROM landed_trees GROUP BY idbase
) USING (idbase)
"""

MERGED_TREES_SQL = f"""
SELECT {FLAT_SELECT_LIST}, updated_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY idbase) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT *, landed_at AS updated_at, true AS is_stored FROM {LATEST_LANDED_RECORDS}
      UNION ALL BY NAME
      SELECT *, msg_ts AS updated_at, false AS is_stored FROM {PARSED_MESSAGES})
WHERE idbase IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY idbase
    ORDER BY updated_at DESC, is_stored DESC, msg_partition DESC, msg_offset DESC) = 1
"""

TREE_VERSIONS_SQL = f"""
WITH states AS (
    SELECT * FROM landed_trees WHERE idbase IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idbase, landed_at ORDER BY row_id DESC) = 1
), starts AS (
    SELECT * FROM states WINDOW in_time AS (PARTITION BY idbase ORDER BY landed_at)
    QUALIFY {" OR ".join(f"{n} IS DISTINCT FROM lag({n}) OVER in_time" for n in FLAT_COLUMNS)}
)
SELECT {FLAT_SELECT_LIST}, (row_number() OVER in_time)::INT AS version, landed_at AS valid_from,
       lead(landed_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY idbase ORDER BY landed_at)
"""

REGISTER_DIFFERENCES_SQL = f"""
SELECT idbase,
       CASE WHEN landed_at IS NULL THEN 'not_landed' WHEN record_id IS NULL THEN 'not_in_register'
            ELSE 'differs' END AS status,
       if(status = 'differs', {changed_fields("l", "r", FLAT_COLUMNS[1:])}, NULL) AS changed_fields,
       record_id, landed_at
FROM {LATEST_LANDED_RECORDS} l FULL JOIN {LATEST_REGISTER_RECORDS} r USING (idbase)
WHERE changed_fields IS DISTINCT FROM ''
"""

GIRTH_GROWTH_SQL = """
WITH spans AS (
    SELECT last(espece ORDER BY landed_at, row_id) AS espece,
           last(circonferenceencm ORDER BY landed_at, row_id)
               - first(circonferenceencm ORDER BY landed_at, row_id) AS growth,
           (epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 86400e6 AS days
    FROM landed_trees
    WHERE idbase IS NOT NULL AND circonferenceencm > 0 AND circonferenceencm <= 2000
      AND NOT isnan(circonferenceencm)
    GROUP BY idbase
)
SELECT espece, count(*) AS trees, avg(growth / (days / 365.25)) AS avg_growth_cm_per_year,
       count(*) FILTER (growth < 0) AS shrunk_trees
FROM spans WHERE days >= 365 GROUP BY espece HAVING count(*) > 5
"""

SITE_REPLACEMENTS_SQL = """
WITH stays AS (
    SELECT idemplacement, idbase, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
           first(row_id ORDER BY landed_at, row_id) AS first_row,
           first(espece ORDER BY landed_at, row_id) AS first_species,
           last(espece ORDER BY landed_at, row_id) AS last_species
    FROM landed_trees WHERE idemplacement <> '' AND idbase <> '' GROUP BY ALL
)
SELECT idemplacement, lag(idbase) OVER site AS old_idbase,
       lag(last_species) OVER site AS old_espece, lag(last_seen) OVER site AS old_last_seen,
       idbase AS new_idbase, first_species AS new_espece, first_seen AS new_first_seen
FROM stays WINDOW site AS (PARTITION BY idemplacement ORDER BY first_seen, first_row)
QUALIFY first_seen > old_last_seen
"""

SHARED_IDS_SQL = """
SELECT idbase, count(*) AS entries, count(DISTINCT idemplacement) AS sites,
       count(DISTINCT espece) AS species, max(record_id) AS last_record_id
FROM tree_records WHERE idbase <> '' AND idemplacement <> '' GROUP BY idbase HAVING sites > 1
"""
