"""Brute-force DuckDB reference SQL for validating the spatial queries on small tables."""

from treeline.operators.sql import COUNT_REMARKABLE, REGISTER

TILE_COUNTS_SQL = f"""
SELECT zoom::INT AS zoom, floor(2 ** zoom * (lon + 180) / 360)::INT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
       count(*) AS points, {COUNT_REMARKABLE} AS remarkable_points
FROM (SELECT *, unnest(range(10, 19)) AS zoom FROM landed_trees
      WHERE lon >= -180 AND lon < 180 AND abs(lat) <= 85 AND NOT isnan(lon + lat)
        AND NOT (lon = 0 AND lat = 0))
GROUP BY ALL
"""

# Records more than 0.005 degrees of latitude apart are more than 500 metres apart.
_DISTANCES = f"""
WITH located AS (
    SELECT record_id, idbase, espece, arrondissement, remarquable, lon, lat FROM {REGISTER}
    WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND NOT isnan(lon + lat) AND NOT (lon = 0 AND lat = 0)
), distances AS NOT MATERIALIZED (
    SELECT a, b, 2 * 6371000 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    )) AS distance_m
    FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
)"""

NEAREST_REMARKABLE_SQL = f"""{_DISTANCES}
SELECT record_id, nearest_record_id, distance_m
FROM located LEFT JOIN (
    SELECT a.record_id AS record_id, b.record_id AS nearest_record_id, distance_m FROM distances
    WHERE b.remarquable = 'OUI' AND a.record_id <> b.record_id AND distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY distance_m, b.record_id) = 1
) USING (record_id)
"""

LIKELY_DUPLICATES_SQL = f"""{_DISTANCES}
SELECT a.record_id AS record_id_a, b.record_id AS record_id_b, a.idbase AS idbase_a,
       b.idbase AS idbase_b, a.espece AS espece, distance_m
FROM distances
WHERE a.record_id < b.record_id AND a.idbase <> b.idbase AND a.espece = b.espece
  AND distance_m <= 1
"""

PROPOSED_DISTRICTS_SQL = f"""{_DISTANCES},
tallies AS (
    SELECT a.record_id AS record_id, b.arrondissement AS district, count(*) AS n FROM distances
    WHERE coalesce(trim(a.arrondissement, ' '), '') = '' AND trim(b.arrondissement, ' ') <> ''
      AND distance_m <= 50
    GROUP BY ALL
)
SELECT record_id, first(district ORDER BY n DESC, district) AS proposed_arrondissement,
       coalesce(max(n), 0) AS votes, coalesce(sum(n), 0)::BIGINT AS neighbours
FROM located LEFT JOIN tallies USING (record_id)
WHERE coalesce(trim(arrondissement, ' '), '') = '' GROUP BY record_id
"""
