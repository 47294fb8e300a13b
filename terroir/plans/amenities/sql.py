"""DuckDB SQL reference implementations of the amenity queries, used by the tests."""

from terroir.plans.sql import MEMBERSHIPS, trimmed

LABELLED_AMENITIES_SQL = """
SELECT code_commune,
       row_number() OVER (PARTITION BY code_commune ORDER BY typequ NULLS LAST, nom NULLS LAST, longitude, latitude)
           AS position,
       typequ, lib_mod, nom, longitude, latitude
FROM equipements LEFT JOIN equipements_type ON cod_mod = typequ
WHERE code_commune IS NOT NULL AND longitude <> '' AND latitude <> ''
"""

AMENITY_COUNTS_BY_AREA_SQL = f"""
WITH amenities AS (SELECT DISTINCT * FROM equipements)
SELECT niveau, code, domain, count(*) AS amenities, count(DISTINCT typequ) AS types,
       count(DISTINCT code_commune) AS communes
FROM (SELECT *, 'all' AS domain FROM amenities UNION ALL SELECT *, left(typequ, 1) FROM amenities WHERE typequ <> '')
JOIN {MEMBERSHIPS} USING (code_commune)
GROUP BY ALL
"""


def _parse_degrees_sql(column: str) -> str:
    normalized = trimmed(f"replace({column}, ',', '.')")
    return rf"if(regexp_full_match({normalized}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), try_cast({normalized} AS DOUBLE), NULL)"


AMENITY_MAP_TILES_SQL = f"""
WITH tiled AS (
    SELECT zoom::INT AS zoom, floor(2 ** zoom * (lon + 180) / 360)::INT AS tile_x,
           floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y, lat, lon, typequ, nom
    FROM (SELECT typequ, nom, {_parse_degrees_sql("latitude")} AS lat, {_parse_degrees_sql("longitude")} AS lon,
                 unnest(range(5, 15)) AS zoom
          FROM equipements)
    WHERE abs(lat) <= 85 AND lon >= -180 AND lon < 180
),
counted AS (SELECT *, count(*) OVER (PARTITION BY zoom, tile_x, tile_y) AS held FROM tiled)
SELECT zoom, tile_x, tile_y,
       (row_number() OVER (PARTITION BY zoom, tile_x, tile_y ORDER BY lat, lon, typequ, nom))::INT AS marker_no,
       1::BIGINT AS amenities, lat, lon, typequ, lib_mod, nom
FROM counted LEFT JOIN equipements_type ON cod_mod = typequ WHERE held <= 50
UNION ALL
SELECT zoom, tile_x, tile_y, 1, count(*), avg(lat), avg(lon), NULL, NULL, NULL
FROM counted WHERE held > 50 GROUP BY zoom, tile_x, tile_y
"""
