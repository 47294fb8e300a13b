"""DuckDB SQL reference implementations of the territory queries, used by the tests."""

from terroir.plans.sql import WHITESPACE_PATTERN, trimmed

_NUMERIC_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"

_AREAS_WITH_CENTRES = f"""(
    WITH parsed AS (SELECT *, if(json_valid(centre), centre, 'null')::JSON AS j FROM maillage),
    paired AS (
        SELECT *, CASE
            WHEN json_array_length(j, '$.coordinates') = 1 AND json_array_length(j, '$.coordinates[0]') = 2
                THEN json_extract(j, ['$.coordinates[0][0]', '$.coordinates[0][1]'])
            WHEN json_array_length(j, '$.coordinates') = 2
                THEN json_extract(j, ['$.coordinates[1]', '$.coordinates[0]'])
            WHEN json_array_length(j) = 2 THEN json_extract(j, ['$[0]', '$[1]'])
            ELSE json_extract(j, ['$.y', '$.x']) END AS pair
        FROM parsed),
    checked AS (
        SELECT *, json_type(pair[1]) IN {_NUMERIC_TYPES} AND json_type(pair[2]) IN {_NUMERIC_TYPES}
                  AND abs(try_cast(pair[1] AS DOUBLE)) <= 90 AND abs(try_cast(pair[2] AS DOUBLE)) <= 180 AS ok
        FROM paired)
    SELECT id, niveau, code, libelle,
           if(ok, try_cast(pair[1] AS DOUBLE), NULL) AS lat, if(ok, try_cast(pair[2] AS DOUBLE), NULL) AS lon
    FROM checked)"""

AREA_DIMENSION_SQL = f"""
SELECT a.id, a.niveau, a.code, a.libelle,
       (SELECT code FROM maillage r WHERE r.id = rpad(left(a.id, 2), 9, '0')) AS region_code,
       (SELECT code FROM maillage d WHERE d.id = rpad(left(a.id, 4), 9, '0') AND a.niveau <> 'region')
           AS departement_code,
       (SELECT count(*) FROM maillage c
        WHERE c.niveau = CASE a.niveau WHEN 'region' THEN 'departement' WHEN 'departement' THEN 'commune' END
          AND rpad(left(c.id, if(c.niveau = 'commune', 4, 2)), 9, '0') = a.id) AS children,
       a.lat, a.lon
FROM {_AREAS_WITH_CENTRES} a
"""

AREA_LOOKUP_SQL = f"""
SELECT v.line_no, v.code, m.id IS NOT NULL AS found, m.id, m.libelle, m.shape, m.centre
FROM (SELECT line_no, nullif({trimmed("code")}, '') AS code FROM villes) v
LEFT JOIN maillage m ON m.code = v.code AND m.niveau = 'commune'
"""

AREAS_AT_LEVEL_SQL = """
SELECT id, code, niveau, libelle, shape, centre FROM maillage WHERE niveau = 'commune' ORDER BY code
"""

AREA_CHILDREN_SQL = """
SELECT p.niveau AS parent_niveau, p.code AS parent_code,
       row_number() OVER (PARTITION BY p.id ORDER BY c.code)::INT AS child_no, c.niveau, c.code, c.libelle
FROM maillage p
JOIN maillage c ON p.id = rpad(left(c.id, CASE c.niveau WHEN 'commune' THEN 4 WHEN 'departement' THEN 2 END), 9, '0')
"""

AREA_BREADCRUMB_SQL = """
WITH steps AS (
    SELECT niveau, code, step_id, min(depth) AS depth
    FROM (SELECT niveau, code, unnest([1, 2, 3]) AS depth,
                 unnest([rpad(left(id, 2), 9, '0'), rpad(left(id, 4), 9, '0'), id]) AS step_id
          FROM maillage)
    GROUP BY ALL)
SELECT s.niveau, s.code, row_number() OVER (PARTITION BY s.niveau, s.code ORDER BY depth)::INT AS step,
       m.niveau AS step_niveau, m.code AS step_code, m.libelle AS step_libelle
FROM steps s JOIN maillage m ON m.id = s.step_id
"""

AREA_COUNTS_SQL = f"""
SELECT niveau, count(*) AS total, count(lat) AS with_centre FROM {_AREAS_WITH_CENTRES} GROUP BY niveau
"""

AREAS_IN_VIEWPORT_SQL = f"""
SELECT viewport, niveau, code, libelle, lat, lon
FROM {_AREAS_WITH_CENTRES}
JOIN (VALUES ('country', 41, 51.5, -5, 10), ('town', 46.47, 46.6, 2.4, 2.58)) v(viewport, south, north, west, east)
  ON lat IS NULL OR (lat BETWEEN south AND north AND lon BETWEEN west AND east)
"""

THIN_SHAPES_SQL = """
WITH parsed AS (SELECT id, if(json_valid(shape), shape, 'null')::JSON AS j FROM maillage),
shapes AS (
    SELECT id, CASE json_extract_string(j, '$.type')
        WHEN 'Polygon' THEN [try_cast(json_extract(j, '$.coordinates') AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(json_extract(j, '$.coordinates') AS DOUBLE[][][][]) END AS parts
    FROM parsed),
polygons AS (SELECT id, generate_subscripts(parts, 1) AS polygon_no, unnest(parts) AS part FROM shapes),
rings AS (SELECT id, polygon_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring FROM polygons),
thinned AS (
    SELECT *, list_slice(ring, 1, len(ring), CASE WHEN len(ring) > 200 THEN 3 WHEN len(ring) > 100 THEN 2 ELSE 1 END)
                  AS kept
    FROM rings),
closed AS (
    SELECT *, if(kept[-1] = kept[1], kept, list_append(kept, kept[1])) AS points FROM thinned WHERE len(kept) > 0)
SELECT id, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, generate_subscripts(points, 1)::INT AS point_no,
       unnest(points)[1] AS lat, unnest(points)[2] AS lon
FROM closed
"""

_MATCH_RANK = f"""CASE
    WHEN lower(libelle) = needle THEN 1
    WHEN starts_with(lower(libelle), needle) THEN 2
    WHEN contains(lower(libelle), needle) THEN 3
    WHEN list_bool_and(list_transform(
        regexp_split_to_array(needle, '{WHITESPACE_PATTERN}+'), lambda word: contains(lower(libelle), word))) THEN 4 END"""

SEARCH_AREAS_SQL = f"""
WITH terms AS (
    SELECT term, lower({trimmed("term")}) AS needle
    FROM (SELECT unnest(['val brun', ' SAINT ', 'île', 'brun val', 'ourg-en', 'a%', 'l_', 'e']) AS term))
SELECT term, row_number() OVER (PARTITION BY term ORDER BY match_rank, niveau, libelle, code)::INT AS result_no,
       match_rank, niveau, code, libelle
FROM (SELECT *, {_MATCH_RANK} AS match_rank FROM terms, maillage WHERE length(needle) >= 2)
WHERE match_rank IS NOT NULL
QUALIFY result_no <= 10
"""

SEARCH_AREAS_BULK_SQL = f"""
WITH terms AS (SELECT DISTINCT {trimmed("libelle")} AS term, lower(term) AS needle FROM villes)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY match_rank, libelle, code)::INT AS result_no,
       match_rank, code, libelle
FROM (SELECT *, {_MATCH_RANK} AS match_rank FROM terms, maillage WHERE length(term) >= 2 AND niveau = 'commune')
WHERE match_rank IS NOT NULL
QUALIFY result_no <= 10
"""

VIEWPORT_OUTLINES_SQL = f"""
SELECT viewport, id, niveau, code, shown.libelle, lat, lon, shape
FROM ({AREAS_IN_VIEWPORT_SQL}) shown JOIN maillage USING (niveau, code)
"""
