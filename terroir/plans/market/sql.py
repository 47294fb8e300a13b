"""DuckDB SQL reference implementations of the sales and tax queries, used to verify results in tests."""

from terroir.plans.sql import (
    RESIDENTIAL_LOTS,
    MEMBERSHIPS,
    TAX_AMOUNTS,
    rounded_quotient,
)

_SALES_SUBQUERY = """(
    SELECT *, coalesce(somme_valeur_fonciere, 0) AS amount
    FROM fonciers WHERE niveau IS NOT NULL AND code IS NOT NULL)"""

_CATEGORISED_SALES_SUBQUERY = f"""(
    SELECT *, 'all' AS category FROM {_SALES_SUBQUERY}
    UNION ALL
    SELECT *, nature_mutation FROM {_SALES_SUBQUERY} WHERE nature_mutation <> 'all')"""

SALES_SERIES_SQL = f"""
SELECT niveau, code, strftime(date_mutation, '%Y-%m-%d') AS date_mutation, nature_mutation, amount::DOUBLE AS value
FROM {_SALES_SUBQUERY}
"""

MONTHLY_SALES_SQL = f"""
SELECT niveau, code, category, strftime(date_mutation, '%Y-%m') AS period,
       {rounded_quotient("sum(amount) * 100", "100")} AS value, count(*) AS n_rows
FROM {_CATEGORISED_SALES_SUBQUERY}
WHERE date_mutation IS NOT NULL
GROUP BY ALL
"""

SALES_MIX_SQL = f"""
SELECT niveau, code,
       row_number() OVER (PARTITION BY niveau, code ORDER BY total DESC, nature_mutation NULLS LAST)::INT AS rank,
       nature_mutation, total, n_rows,
       100 * total::DOUBLE / nullif(sum(total) OVER (PARTITION BY niveau, code), 0)::DOUBLE AS percentage
FROM (SELECT niveau, code, nature_mutation, sum(amount)::DECIMAL(28, 2) AS total, count(*) AS n_rows
      FROM {_SALES_SUBQUERY} GROUP BY ALL)
"""

SALES_SUMMARY_SQL = f"""
WITH bounded AS (
    SELECT *, max(amount) OVER series AS highest, min(amount) OVER series AS lowest
    FROM {_CATEGORISED_SALES_SUBQUERY}
    WINDOW series AS (PARTITION BY niveau, code, category))
SELECT niveau, code, coalesce(category, 'all') AS category,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total, count(amount) AS n_rows,
       coalesce({rounded_quotient("sum(amount) * 100", "100 * count(*)")}, 0) AS mean_value,
       coalesce(max(amount), 0) AS max_value, min(date_mutation) FILTER (amount = highest) AS max_date,
       coalesce(min(amount), 0) AS min_value, min(date_mutation) FILTER (amount = lowest) AS min_date
FROM maillage LEFT JOIN bounded USING (niveau, code)
GROUP BY ALL
"""

TAX_SERIES_SQL = f"""
SELECT * FROM {TAX_AMOUNTS}
"""

TAX_BY_YEAR_SQL = f"""
SELECT niveau, code, exercice, count(*) AS amounts, min(somme) AS min_somme, max(somme) AS max_somme,
       {rounded_quotient("sum(somme::VARCHAR::DECIMAL(28, 2)) * 100", "100 * count(*)")} AS value
FROM {TAX_AMOUNTS}
GROUP BY ALL
"""

MARKET_YEAR_PANEL_SQL = f"""
WITH sold AS (
    SELECT niveau, code, year(date_mutation)::INT AS year, sum(amount)::DECIMAL(28, 2) AS sales_total
    FROM {_SALES_SUBQUERY} WHERE date_mutation IS NOT NULL GROUP BY ALL),
taxed AS (
    SELECT niveau, code, exercice::INT AS year, avg(somme) AS tax_mean
    FROM {TAX_AMOUNTS} WHERE regexp_full_match(exercice, '[0-9]{{4}}') GROUP BY ALL),
recorded AS (
    SELECT niveau, code, annee::INT AS year, coalesce(sum(nombre), 0)::BIGINT AS offences
    FROM reputations
    WHERE niveau IS NOT NULL AND code IS NOT NULL AND unite_de_compte = 'all' AND regexp_full_match(annee, '[0-9]{{4}}')
    GROUP BY ALL),
earlier AS (SELECT niveau, code, year + 1 AS year, sales_total AS year_before FROM sold)
SELECT niveau, code, year, sales_total, sales_total::DOUBLE / nullif(year_before, 0)::DOUBLE AS sales_ratio,
       tax_mean, offences
FROM sold
FULL JOIN taxed USING (niveau, code, year)
FULL JOIN recorded USING (niveau, code, year)
LEFT JOIN earlier USING (niveau, code, year)
"""

SALES_NAME_CONTAINS_SQL = """
SELECT * FROM valeurs_foncieres WHERE contains(nom_commune, 'ourg-en')
"""

SALES_ROLLUP_LEVELS_SQL = f"""
SELECT niveau, code, date_mutation, nature_mutation,
       coalesce(sum(valeur_fonciere), 0)::DECIMAL(28, 2) AS somme_valeur_fonciere,
       count(*) AS lots, count(DISTINCT id_mutation) AS mutations
FROM (SELECT DISTINCT * FROM valeurs_foncieres) JOIN {MEMBERSHIPS} USING (code_commune)
GROUP BY ALL
"""

SALES_TABLE_REFRESH_SQL = f"""
WITH stored AS (
    SELECT niveau, code, date_mutation, nature_mutation, coalesce(sum(somme_valeur_fonciere), 0) AS amount
    FROM fonciers GROUP BY ALL)
SELECT coalesce(s.niveau, n.niveau) AS niveau, coalesce(s.code, n.code) AS code,
       coalesce(s.date_mutation, n.date_mutation) AS date_mutation,
       coalesce(s.nature_mutation, n.nature_mutation) AS nature_mutation,
       (coalesce(amount, 0) + coalesce(n.somme_valeur_fonciere, 0))::DECIMAL(28, 2) AS somme_valeur_fonciere,
       CASE WHEN lots IS NULL THEN 'kept' WHEN amount IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM stored s
FULL JOIN ({SALES_ROLLUP_LEVELS_SQL}) n
  ON s.niveau = n.niveau AND s.code = n.code AND s.date_mutation IS NOT DISTINCT FROM n.date_mutation
 AND s.nature_mutation IS NOT DISTINCT FROM n.nature_mutation
"""

SALE_PRICE_TREND_SQL = f"""
WITH quarters AS (
    SELECT niveau, code, type_local, date_trunc('quarter', date_mutation)::DATE AS quarter,
           count(*) AS lots, median(price_m2) AS median_m2
    FROM {RESIDENTIAL_LOTS} JOIN {MEMBERSHIPS} USING (code_commune)
    WHERE date_mutation IS NOT NULL
    GROUP BY ALL)
SELECT q.*, q.median_m2 / b.median_m2 AS year_ratio
FROM quarters q
LEFT JOIN quarters b
  ON b.niveau = q.niveau AND b.code = q.code AND b.type_local = q.type_local AND b.quarter + INTERVAL 1 YEAR = q.quarter
"""

SALE_COMMUNE_BY_OUTLINE_SQL = """
WITH sales AS (
    SELECT DISTINCT id_mutation, code_commune, latitude, longitude FROM valeurs_foncieres
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
shapes AS (SELECT code, try_cast(shape AS JSON) AS shape FROM maillage WHERE niveau = 'commune'),
parts AS (
    SELECT code, unnest(CASE shape ->> 'type'
        WHEN 'Polygon' THEN [try_cast(shape -> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(shape -> 'coordinates' AS DOUBLE[][][][]) END) AS rings
    FROM shapes),
rings AS (
    SELECT code, part, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points
    FROM (SELECT *, row_number() OVER () AS part FROM parts)),
edges AS (SELECT code, part, ring, unnest(points) AS a, unnest(points[2:] || points[:1]) AS b FROM rings),
inside AS (
    SELECT latitude, longitude, code, part, ring
    FROM (SELECT DISTINCT latitude, longitude FROM sales)
    JOIN edges ON latitude >= least(a[1], b[1]) AND latitude < greatest(a[1], b[1])
    WHERE longitude > a[2] + (latitude - a[1]) * (b[2] - a[2]) / (b[1] - a[1])
    GROUP BY ALL HAVING count(*) % 2 = 1),
covering AS (
    SELECT latitude, longitude, list(DISTINCT code) AS codes
    FROM (SELECT latitude, longitude, code, part FROM inside GROUP BY ALL HAVING max(ring) = 1)
    GROUP BY ALL)
SELECT id_mutation, code_commune, latitude, longitude, coalesce(len(codes), 0) AS communes,
       if(list_contains(codes, code_commune), code_commune, list_min(codes)) AS located_code,
       if(list_contains(codes, code_commune), 'confirmed', if(codes IS NULL, 'outside', 'elsewhere')) AS status
FROM sales LEFT JOIN covering USING (latitude, longitude)
"""

SALES_NAME_SEARCH_SQL = """
SELECT text, sale.* FROM (VALUES ('ourg-en'), ('Val'), ('Île')) asked(text)
JOIN valeurs_foncieres sale ON contains(nom_commune, text)
"""
