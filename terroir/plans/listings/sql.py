"""DuckDB SQL versions of the queries on stored listings, used as reference implementations in tests."""

from terroir.plans.sql import (
    RESIDENTIAL_LOTS,
    IS_PRICED,
    MEMBERSHIPS,
    by_commune_and_departement,
)

_DISPLAY_COLUMNS_SQL = """annonce_id, titre, if(isnan(prix), NULL, prix) AS prix, if(isnan(surface), NULL, surface) AS surface,
       pieces, if(isnan(prix_m2), NULL, prix_m2) AS prix_m2, ville"""

_IS_COMPARABLE = """code_commune IS NOT NULL AND ville IS NOT NULL
    AND isfinite(prix) AND prix > 0 AND isfinite(surface) AND surface > 0"""

LISTING_SQL_SCAN_SQL = """
SELECT annonce_id, titre, prix, code_commune
FROM proprietes
WHERE prix BETWEEN 100000 AND 300000 AND titre <> 'Maison à vendre proche de l''école'
"""

LISTING_PAGES_BY_AREA_SQL = f"""
SELECT niveau, code, place // 10 + 1 AS page, (place % 10 + 1)::INT AS row_in_page, {_DISPLAY_COLUMNS_SQL}
FROM (SELECT *, row_number() OVER (PARTITION BY niveau, code ORDER BY code_commune, annonce_id) - 1 AS place
      FROM {by_commune_and_departement("proprietes")})
"""

LISTING_PAGE_COUNTS_SQL = f"""
SELECT niveau, code, 2 AS page, 10 AS page_size, total_items, greatest((total_items + 9) // 10, 1) AS total_pages,
       total_items > 20 AS has_next, true AS has_prev
FROM (SELECT niveau, code, count(annonce_id) AS total_items
      FROM maillage LEFT JOIN {by_commune_and_departement("proprietes")} USING (niveau, code)
      WHERE niveau IN ('commune', 'departement')
      GROUP BY ALL)
"""

LISTING_PAGE_FETCH_SQL = f"""
SELECT (place - 100)::INT AS row_in_page, {_DISPLAY_COLUMNS_SQL}, total_items, (total_items + 99) // 100 AS total_pages
FROM (SELECT *, row_number() OVER (ORDER BY code_commune NULLS LAST, annonce_id) AS place,
             count(*) OVER () AS total_items
      FROM proprietes)
WHERE place BETWEEN 101 AND 200
"""

LISTING_PRICE_STATS_SQL = f"""
SELECT niveau, code, count(*) AS listings, min(prix_m2) AS min_prix_m2, avg(prix_m2) AS mean_prix_m2,
       median(prix_m2) AS median_prix_m2, max(prix_m2) AS max_prix_m2
FROM proprietes JOIN {MEMBERSHIPS} USING (code_commune)
WHERE {IS_PRICED}
GROUP BY ALL
"""

LISTING_PRICE_OUTLIERS_SQL = f"""
WITH priced AS (SELECT * FROM proprietes WHERE {IS_PRICED}),
quartiles AS (
    SELECT code_commune, prices[(len(prices) + 3) // 4] AS q1, prices[(3 * len(prices) + 3) // 4] AS q3
    FROM (SELECT code_commune, list(prix_m2 ORDER BY prix_m2) AS prices FROM priced GROUP BY ALL)
    WHERE len(prices) >= 10)
SELECT annonce_id, code_commune, prix_m2, q1, q3, if(prix_m2 < q1, 'low', 'high') AS side
FROM priced JOIN quartiles USING (code_commune)
WHERE prix_m2 NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

ASKING_VS_SOLD_PRICES_SQL = f"""
SELECT code_commune, listings, lots, asking_m2, sold_m2, asking_m2 / sold_m2 AS asking_ratio
FROM (SELECT code_commune, count(*) AS listings, median(prix_m2) AS asking_m2
      FROM proprietes WHERE {IS_PRICED} GROUP BY ALL)
JOIN (SELECT code_commune, count(*) AS lots, median(price_m2) AS sold_m2
      FROM {RESIDENTIAL_LOTS} WHERE year(date_mutation) = 2024 GROUP BY ALL) USING (code_commune)
WHERE listings >= 5 AND lots >= 5
"""

LISTING_PRICE_CHANGES_SQL = f"""
SELECT annonce_id, lag(annonce_id) OVER home AS previous_id, code_commune, prix, lag(prix) OVER home AS previous_prix,
       100 * (prix - previous_prix) / previous_prix AS change_pct,
       (utc_day - lag(utc_day) OVER home)::INT AS days_between
FROM (SELECT *, floor(epoch(created_at) / 86400) AS utc_day FROM proprietes WHERE {_IS_COMPARABLE})
WINDOW home AS (PARTITION BY code_commune, ville, surface, pieces, titre ORDER BY created_at, annonce_id)
QUALIFY previous_id IS NOT NULL
"""

RELISTING_GROUPS_SQL = f"""
WITH RECURSIVE homes AS (SELECT * FROM proprietes WHERE {_IS_COMPARABLE}),
links AS (
    SELECT a.annonce_id AS src, b.annonce_id AS dst
    FROM homes a JOIN homes b USING (code_commune, ville, pieces)
    WHERE abs(floor(a.surface) - floor(b.surface)) <= 1
      AND 20 * least(a.prix, b.prix) >= 19 * greatest(a.prix, b.prix)),
reached(annonce_id, other) AS (
    SELECT annonce_id, annonce_id FROM proprietes
    UNION
    SELECT annonce_id, dst FROM reached JOIN links ON src = other)
SELECT r.annonce_id, min(other) AS group_id, count(*) AS group_size, min(created_at) AS first_listed
FROM reached r JOIN proprietes p ON p.annonce_id = r.other
GROUP BY ALL
"""

LISTING_COMPARABLES_SQL = f"""
WITH typed AS (
    SELECT *, CASE WHEN contains(lower(titre), 'maison') THEN 'Maison'
                   WHEN regexp_matches(lower(titre), 'appartement|duplex|studio') THEN 'Appartement' END AS type_local
    FROM proprietes WHERE {IS_PRICED} AND isfinite(surface) AND surface > 0)
SELECT annonce_id, l.code_commune, l.type_local, count(price_m2) AS comparables,
       if(comparables >= 5, median(price_m2), NULL) AS sold_m2, sold_m2 * surface AS estimate,
       prix_m2 / sold_m2 AS asking_ratio
FROM typed l
LEFT JOIN (FROM {RESIDENTIAL_LOTS} WHERE year(date_mutation) = 2024) s
    ON l.code_commune = s.code_commune AND l.type_local = s.type_local
    AND 5 * surface_bati::DOUBLE BETWEEN 4 * surface AND 6 * surface
GROUP BY annonce_id, l.code_commune, l.type_local, surface, prix_m2
"""

_CATALOGUE_SUBQUERY = """(
    SELECT *, row_number() OVER (ORDER BY code_commune NULLS LAST, annonce_id) AS position,
           count(*) OVER () AS total_items, coalesce(hex(code_commune), '-') || '.' || hex(annonce_id) AS cursor
    FROM proprietes)"""

LISTING_PAGE_BY_CURSOR_SQL = f"""
SELECT position::INT AS row_in_page, {_DISPLAY_COLUMNS_SQL}, cursor, total_items > 100 AS has_more
FROM {_CATALOGUE_SUBQUERY} WHERE position <= 100
"""

LISTING_BOOKMARKS_SQL = f"""
SELECT position, code_commune, annonce_id, cursor FROM {_CATALOGUE_SUBQUERY} WHERE position % 1000 = 1 OR position = total_items
"""

LISTING_DEEP_PAGE_SQL = f"""
SELECT ((position - 1) % 100 + 1)::INT AS row_in_page, {_DISPLAY_COLUMNS_SQL}, cursor, total_items,
       (total_items + 99) // 100 AS total_pages
FROM {_CATALOGUE_SUBQUERY} WHERE (position + 99) // 100 = total_pages
"""
