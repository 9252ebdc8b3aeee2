"""DuckDB reference queries for validating the exact statistics computed in Spark."""

from treeline.operators.sql import COUNT_REMARKABLE

DISTRICT_TOP_SPECIES_SQL = """
SELECT arrondissement,
       (row_number() OVER (PARTITION BY arrondissement
                           ORDER BY count(*) DESC, espece NULLS LAST))::INT AS species_rank,
       espece, count(*) AS trees,
       count(*) / sum(count(*)) OVER (PARTITION BY arrondissement) AS share
FROM tree_records GROUP BY arrondissement, espece QUALIFY species_rank <= 5
"""

INVENTORY_CUBE_SQL = f"""
SELECT grouping(arrondissement, domanialite, stadedeveloppement)::INT AS rolled_up,
       arrondissement, domanialite, stadedeveloppement, count(*) AS total_trees,
       {COUNT_REMARKABLE} AS remarkable_trees, count(DISTINCT espece) AS species,
       avg(hauteurenm) FILTER (hauteurenm > 0 AND hauteurenm <= 100 AND NOT isnan(hauteurenm))
           AS avg_height
FROM tree_records GROUP BY CUBE (arrondissement, domanialite, stadedeveloppement)
HAVING count(*) > 0
"""

DISTRICT_DIVERSITY_SQL = """
WITH taxa AS (
    SELECT arrondissement, count(*) AS n, n / sum(n) OVER district AS p,
           sum(n) OVER (PARTITION BY arrondissement, genre) / sum(n) OVER district AS genus_share
    FROM tree_records WHERE genre <> '' AND espece <> '' GROUP BY arrondissement, genre, espece
    WINDOW district AS (PARTITION BY arrondissement)
)
SELECT arrondissement, sum(n)::BIGINT AS trees, count(*) AS taxa, 0 - sum(p * ln(p)) AS shannon,
       1 - sum(p * p) AS simpson, max(p) AS top_taxon_share, max(genus_share) AS top_genus_share
FROM taxa GROUP BY arrondissement
"""

SIZE_PERCENTILES_SQL = """
SELECT genre, espece, measure, count(*) AS measured, quantile_cont(size, 0.1) AS p10,
       quantile_cont(size, 0.5) AS p50, quantile_cont(size, 0.9) AS p90, max(size) AS max_value,
       first(record_id ORDER BY size DESC, record_id) AS largest_record_id
FROM (SELECT *, unnest(['height', 'girth']) AS measure,
             unnest([hauteurenm, circonferenceencm]) AS size
      FROM tree_records)
WHERE size > 0 AND isfinite(size) GROUP BY ALL HAVING count(*) > 5
"""

HEIGHT_OUTLIERS_SQL = """
WITH measured AS (SELECT * FROM tree_records WHERE hauteurenm > 0 AND isfinite(hauteurenm)),
quartiles AS (
    SELECT espece, list(hauteurenm ORDER BY hauteurenm)[(count(*) + 3) // 4] AS q1,
           list(hauteurenm ORDER BY hauteurenm)[(3 * count(*) + 3) // 4] AS q3
    FROM measured GROUP BY espece HAVING count(*) > 5
)
SELECT record_id, idbase, espece, hauteurenm, q1, q3, if(hauteurenm < q1, 'low', 'high') AS side
FROM measured JOIN quartiles USING (espece)
WHERE hauteurenm < q1 - 3 * (q3 - q1) OR hauteurenm > q3 + 3 * (q3 - q1)
"""

HEIGHT_GIRTH_CURVES_SQL = """
SELECT espece, count(*) AS trees, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       regr_r2(y, x) AS r_squared
FROM (SELECT espece, ln(hauteurenm) AS y, ln(circonferenceencm) AS x FROM tree_records
      WHERE espece IS NOT NULL AND hauteurenm > 0 AND hauteurenm <= 100 AND circonferenceencm > 0
        AND circonferenceencm <= 2000 AND NOT isnan(hauteurenm + circonferenceencm))
GROUP BY espece HAVING count(*) > 5 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
"""

# DuckDB's levenshtein counts bytes, so the edit distance is checked explicitly on code points.
SPELLING_MAP_SQL = """
WITH spellings AS (
    SELECT espece, count(*) AS trees, nfc_normalize(lower(trim(espece, ' '))) AS cleaned
    FROM tree_records WHERE espece IS NOT NULL GROUP BY espece
), names AS (SELECT cleaned AS name, sum(trees) AS weight FROM spellings GROUP BY cleaned),
corrections AS (
    SELECT a.name AS cleaned, first(b.name ORDER BY b.weight DESC, b.name) AS corrected
    FROM names a JOIN names b ON b.weight >= 10 * a.weight AND a.name <> ''
    WHERE abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or(list_transform(
        range(length(a.name) + 1),
        lambda i: left(a.name, i) = left(b.name, i) AND (
            substr(a.name, i + 2) = substr(b.name, i + 2)
            OR substr(a.name, i + 1) = substr(b.name, i + 2)
            OR substr(a.name, i + 2) = substr(b.name, i + 1))))
    GROUP BY a.name
)
SELECT espece, trees, cleaned, coalesce(corrected, cleaned) AS canonical
FROM spellings LEFT JOIN corrections USING (cleaned)
"""

PROPOSED_SIZES_SQL = f"""
WITH readings AS (
    SELECT *, unnest(['swapped', 'height_in_cm', 'girth_in_mm']) AS mistake,
           unnest([hauteurenm, circonferenceencm, circonferenceencm / 10]) AS proposed_girth,
           unnest([circonferenceencm, hauteurenm / 100, hauteurenm]) AS proposed_height
    FROM tree_records JOIN ({HEIGHT_GIRTH_CURVES_SQL}) USING (espece)
    WHERE trees >= 30 AND least(hauteurenm, circonferenceencm) > 0
      AND isfinite(hauteurenm + circonferenceencm)
), judged AS MATERIALIZED (
    SELECT *, abs(ln(hauteurenm) - intercept - slope * ln(circonferenceencm)) AS recorded,
           abs(ln(proposed_height) - intercept - slope * ln(proposed_girth)) AS proposed
    FROM readings
)
SELECT record_id, espece, circonferenceencm, hauteurenm, mistake, proposed_girth, proposed_height
FROM judged WHERE recorded > ln(2.5) AND proposed <= ln(1.5)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY proposed, mistake) = 1
"""
