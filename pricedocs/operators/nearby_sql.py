"""Reference SQL (DuckDB dialect): the nearest store with other price areas, by comparing all pairs."""

_LIVE = "{0}.dw_current_version_ind AND NOT {0}.dw_logical_delete_ind"

NEAREST_OTHER_PRICE_AREA_SQL = f"""
WITH areas AS (
  SELECT s.facility_integration_id AS id, section_cd,
         list(DISTINCT (rog_id, TRY_CAST(trim(price_area_cd) AS INTEGER))) AS areas
  FROM retail_store s JOIN retail_store_section_price_area a USING (facility_integration_id)
  WHERE {_LIVE.format('s')} AND {_LIVE.format('a')} AND rog_id IS NOT NULL
    AND TRY_CAST(trim(price_area_cd) AS INTEGER) IS NOT NULL
  GROUP BY ALL),
points AS (
  SELECT DISTINCT facility_integration_id AS id, CAST(latitude_dgr AS DOUBLE) AS lat, CAST(longitude_dgr AS DOUBLE) AS lon
  FROM facility_address f
  WHERE {_LIVE.format('f')} AND abs(latitude_dgr) <= 90 AND abs(longitude_dgr) <= 180
    AND (latitude_dgr != 0 OR longitude_dgr != 0)),
pairs AS (
  SELECT a.id, b.id AS other, min(2 * 6371 * asin(sqrt(
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM points a JOIN points b ON a.id != b.id AND abs(a.lat - b.lat) < 0.05
  GROUP BY ALL HAVING km <= 5)
SELECT p.id, a.section_cd, other, km
FROM pairs p JOIN areas a ON a.id = p.id JOIN areas b ON b.id = p.other AND b.section_cd = a.section_cd
WHERE NOT list_has_any(a.areas, b.areas)
QUALIFY row_number() OVER (PARTITION BY p.id, a.section_cd ORDER BY km, other) = 1
"""
