"""DuckDB reference SQL used to validate the Spark audit and quarantine queries."""

from treeline.operators.sql import (
    DELIVERED_PAGES,
    FILE_RECORDS,
    FILE_STATES,
    FLAT_SELECT_LIST,
    PARSED_MESSAGES,
    json_object,
    json_path,
)
from treeline.schemas import FLAT_COLUMNS, NUMBER_COLUMNS, RECORD_SCHEMA

FETCH_OUTCOMES_SQL = f"""
SELECT fetch_id, page_offset,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL OR json_type(doc, '$.results') NOT IN ('ARRAY', 'NULL') THEN 'bad_body'
            WHEN json_array_length(doc, '$.results') > 0 THEN 'ok'
            ELSE 'empty' END AS outcome,
       if(outcome = 'ok', json_array_length(doc, '$.results'), 0)::INT AS records,
       page_offset + records AS next_offset,
       if(outcome = 'ok', page_offset + 1, 0) AS legacy_next_offset
FROM (SELECT *, {json_object("body")} AS doc FROM api_pages)
"""

DELIVERED_RANGES_SQL = f"""
WITH delivered AS (
    SELECT unnest(range(page_offset, page_offset + len(items))) AS place, fetch_id
    FROM {DELIVERED_PAGES}
), counted AS (
    SELECT place, count(fetch_id) AS deliveries
    FROM (SELECT unnest(range(max(place) + 1)) AS place FROM delivered)
    LEFT JOIN delivered USING (place) GROUP BY place
)
SELECT min(place) AS first_position, max(place) AS last_position, deliveries
FROM (SELECT *, place - row_number() OVER (PARTITION BY deliveries ORDER BY place) AS stretch
      FROM counted)
GROUP BY deliveries, stretch
"""

MISSING_PAGES_SQL = f"""
SELECT page_offset, least(last_position - page_offset + 1, 20)::INT AS page_limit
FROM (SELECT *, unnest(range(first_position, last_position + 1, 20)) AS page_offset
      FROM ({DELIVERED_RANGES_SQL}) WHERE deliveries = 0)
"""

_NUMBER_TYPE_MISMATCH = " OR ".join(
    f"({name} IS NULL AND json_type(doc, {json_path(name)}) <> 'NULL')"
    for name in NUMBER_COLUMNS
)

INVALID_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
            WHEN text IS NULL OR NOT json_valid(text) THEN 'not_json'
            WHEN doc IS NULL THEN 'not_object'
            WHEN json_type(doc, '$.geo_point_2d') NOT IN ('OBJECT', 'NULL') OR {_NUMBER_TYPE_MISMATCH}
                 THEN 'wrong_type'
            WHEN idbase IS NULL THEN 'no_id' END AS reason,
       payload
FROM {PARSED_MESSAGES} WHERE reason IS NOT NULL
"""

OBSERVED_FIELDS_SQL = f"""
SELECT entry.key AS field_name,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       entry.key IN {tuple(RECORD_SCHEMA.names)} AS declared
FROM (SELECT doc, msg_ts FROM {PARSED_MESSAGES} WHERE doc IS NOT NULL), json_each(doc) entry
GROUP BY ALL
"""

PARTITION_AUDIT_SQL = """
WITH messages AS (
    SELECT msg_partition, msg_offset, msg_ts, count(*) AS copies FROM tree_messages GROUP BY ALL
), timed AS (
    SELECT *, epoch_us(max(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset))
              - epoch_us(msg_ts) AS lateness
    FROM messages
)
SELECT msg_partition, count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(*) AS missing_offsets,
       count(*) FILTER (lateness > 0) AS late_messages, max(lateness) // 1000 AS max_lateness_ms
FROM timed GROUP BY msg_partition
"""

_UNPARSEABLE_NUMBER = " OR ".join(
    f"({name} IS NULL AND fields[{FLAT_COLUMNS.index(name) + 1}] <> '')"
    for name in NUMBER_COLUMNS
)

FILE_AUDIT_SQL = f"""
WITH counts AS (
    SELECT file_path, count(*) AS total,
           count(*) FILTER (len(fields) <> 17 OR {_UNPARSEABLE_NUMBER}) AS malformed
    FROM {FILE_RECORDS} GROUP BY file_path
)
SELECT file_path, status,
       if(status = 'ok', coalesce(total, 0), NULL) AS records,
       if(status = 'ok', coalesce(malformed, 0), NULL) AS malformed_records,
       if(total > 0, nullif(first_value(file_path) OVER (
           PARTITION BY file_text, status ORDER BY modified_at, file_path), file_path), NULL
       ) AS copy_of
FROM {FILE_STATES} LEFT JOIN counts USING (file_path)
"""

BATCH_AUDIT_SQL = f"""
WITH classed AS (
    SELECT landed_at,
           CASE WHEN idbase IS NULL THEN 'no_id'
                WHEN row_number() OVER (PARTITION BY idbase ORDER BY landed_at, row_id) = 1
                     THEN 'new'
                WHEN row_number() OVER (PARTITION BY {FLAT_SELECT_LIST} ORDER BY landed_at, row_id) > 1
                     THEN 'repeated'
                ELSE 'changed' END AS kind
    FROM landed_trees
)
SELECT landed_at, count(*) AS total_rows, count(*) FILTER (kind = 'no_id') AS no_id_rows,
       count(*) FILTER (kind = 'new') AS new_rows,
       count(*) FILTER (kind = 'repeated') AS repeated_rows,
       count(*) FILTER (kind = 'changed') AS changed_rows,
       sum(total_rows) OVER so_far / nullif(sum(new_rows) OVER so_far, 0) AS inflation
FROM classed GROUP BY landed_at WINDOW so_far AS (ORDER BY landed_at)
"""


def _build_profile_sql(name: str) -> str:
    if name in NUMBER_COLUMNS:
        unusable_expr = f"NOT isfinite({name})"
        length_expr = "NULL"
        finite_expr = f"if(isfinite({name}), {name}, NULL)"
    else:
        unusable_expr = f"trim({name}, ' ') = ''"
        length_expr = f"length({name})"
        finite_expr = "NULL::DOUBLE"
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS null_values,
       count(*) FILTER ({unusable_expr}) AS unusable_values, count(DISTINCT {name}) AS distinct_values,
       max({length_expr})::INT AS max_length, min({finite_expr}) AS min_value, max({finite_expr}) AS max_value
FROM landed_trees
"""


COLUMN_PROFILE_SQL = "UNION ALL".join(map(_build_profile_sql, FLAT_COLUMNS))

RULE_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT row_id, unnest([
        if(coalesce(idbase, '') = '', 'no_id', NULL),
        if(isnan(hauteurenm) OR hauteurenm < 0 OR hauteurenm > 100, 'bad_height', NULL),
        if(isnan(circonferenceencm) OR circonferenceencm < 0 OR circonferenceencm > 2000,
           'bad_girth', NULL),
        if((lon IS NULL) <> (lat IS NULL), 'half_point', NULL),
        if(lon IS NOT NULL AND lat IS NOT NULL AND (isnan(lon) OR isnan(lat) OR abs(lon) > 180
           OR abs(lat) > 90 OR (lon = 0 AND lat = 0)), 'bad_point', NULL),
        if(length(arrondissement) > 50 OR length(espece) > 100 OR length(remarquable) > 10,
           'too_long', NULL)
    ]) AS rule, idbase
    FROM landed_trees
) WHERE rule IS NOT NULL
"""

SWAPPED_HEIGHTS_SQL = """
SELECT espece, avg(circonferenceencm) AS legacy_avg, max(circonferenceencm) AS legacy_max,
       min(circonferenceencm) AS legacy_min, count(circonferenceencm) AS legacy_count,
       avg(hauteurenm) AS true_avg, count(hauteurenm) AS true_count
FROM landed_trees GROUP BY espece HAVING legacy_count > 5
"""
