"""DuckDB SQL reference implementations of the cross-domain queries, used by the tests."""

from terroir.plans.amenities.sql import LABELLED_AMENITIES_SQL
from terroir.plans.crime.sql import CRIME_BY_YEAR_SQL, CRIME_SHARE_SQL
from terroir.plans.listings.sql import LISTING_PAGES_BY_AREA_SQL
from terroir.plans.reviews.sql import REVIEW_TERMS
from terroir.plans.sql import (
    IS_PRICED,
    LATEST_DOCUMENTS,
    TAX_AMOUNTS,
    by_commune_and_departement,
    trimmed,
)
from terroir.plans.territory.sql import AREA_BREADCRUMB_SQL

COMMUNE_PROFILE_SQL = f"""
WITH sold AS (
    SELECT code, count(*) AS sale_rows, sum(somme_valeur_fonciere) AS sales_total
    FROM fonciers WHERE niveau = 'commune' GROUP BY ALL),
offered AS (
    SELECT code_commune AS code, count(*) AS amenities, count(lib_mod) AS labelled
    FROM ({LABELLED_AMENITIES_SQL}) GROUP BY ALL),
recorded AS (SELECT code, count(*) AS points FROM ({CRIME_BY_YEAR_SQL}) WHERE niveau = 'commune' GROUP BY ALL),
shares AS (SELECT * EXCLUDE (niveau) FROM ({CRIME_SHARE_SQL}) WHERE niveau = 'commune' AND annee = '2024')
SELECT code, libelle, coalesce(sale_rows, 0) AS sale_rows, coalesce(sales_total, 0)::DECIMAL(28, 2) AS sales_total,
       coalesce(amenities, 0) AS amenities, coalesce(labelled, 0) AS labelled_amenities,
       coalesce(points, 0) AS crime_points, value AS crime_value, ratio_pour_mille, color
FROM maillage
LEFT JOIN sold USING (code) LEFT JOIN offered USING (code) LEFT JOIN recorded USING (code) LEFT JOIN shares USING (code)
WHERE niveau = 'commune'
"""

COMMUNE_SCORECARD_SQL = f"""
WITH asked AS (
    SELECT code_commune AS code, count(*) AS listings, median(prix_m2) AS median_prix_m2
    FROM proprietes WHERE {IS_PRICED} GROUP BY ALL),
opinion AS (
    SELECT code_commune AS code, count(*) AS reviews,
           avg(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END) AS positive_share
    FROM {LATEST_DOCUMENTS} GROUP BY ALL),
recorded AS (
    SELECT code, sum(nombre)::BIGINT AS offences
    FROM reputations WHERE niveau = 'commune' AND unite_de_compte = 'all' AND annee = '2024' GROUP BY ALL),
taxed AS (
    SELECT code, avg(somme) AS tax FROM {TAX_AMOUNTS} WHERE niveau = 'commune' AND exercice = '2024' GROUP BY ALL),
offered AS (SELECT code_commune AS code, count(*) AS amenities FROM equipements GROUP BY ALL)
SELECT code, libelle, coalesce(listings, 0) AS listings, median_prix_m2,
       if(median_prix_m2 IS NULL, NULL,
          rank() OVER (PARTITION BY left(id, 4) ORDER BY median_prix_m2 DESC NULLS LAST))::INT AS price_rank,
       coalesce(reviews, 0) AS reviews, positive_share, offences, tax, coalesce(amenities, 0) AS amenities
FROM maillage
LEFT JOIN asked USING (code) LEFT JOIN opinion USING (code) LEFT JOIN recorded USING (code)
LEFT JOIN taxed USING (code) LEFT JOIN offered USING (code)
WHERE niveau = 'commune'
"""

SERIES_FACETS_SQL = """
WITH facets(dataset, niveau, code, facet, facet_value) AS (
    SELECT 'crime', niveau, code, 'filtre', unite_de_compte FROM reputations
    UNION SELECT 'crime', niveau, code, 'annee', annee FROM reputations
    UNION SELECT 'sales', niveau, code, 'filtre', 'all' FROM fonciers
    UNION SELECT 'sales', niveau, code, 'filtre', nature_mutation FROM fonciers
    UNION SELECT 'sales', niveau, code, 'annee', strftime(date_mutation, '%Y-%m-%d') FROM fonciers
    UNION SELECT 'tax', if(niveau = 'dep', 'departement', niveau), code, 'annee', exercice FROM taxe_fonciers
    UNION SELECT 'amenities', 'commune', code_commune, 'filtre', typequ
          FROM equipements WHERE longitude <> '' AND latitude <> '')
SELECT dataset, niveau, code, facet,
       row_number() OVER (PARTITION BY dataset, niveau, code, facet
                          ORDER BY (dataset = 'sales' AND facet_value = 'all') DESC, facet_value)::INT AS position,
       facet_value
FROM facets
WHERE niveau IS NOT NULL AND code IS NOT NULL AND facet_value IS NOT NULL
"""

AREA_SIDEBAR_PUBLISH_SQL = f"""
WITH trails AS (
    SELECT niveau, code, string_agg(step_code, ' ' ORDER BY step) AS breadcrumb
    FROM ({AREA_BREADCRUMB_SQL}) GROUP BY ALL),
offers AS (
    SELECT niveau, code, count(*) AS listings,
           string_agg(annonce_id, ' ' ORDER BY row_in_page) FILTER (page = 1) AS first_page
    FROM ({LISTING_PAGES_BY_AREA_SQL}) GROUP BY ALL),
ranked AS (
    SELECT niveau, code, side, token,
           row_number() OVER (PARTITION BY niveau, code, side ORDER BY count(*) DESC, token) AS rank
    FROM (SELECT *, unnest(['any', 'only ' || sentiment]) AS side FROM {by_commune_and_departement(REVIEW_TERMS)})
    WHERE token NOT IN ('très', 'plus')
    GROUP BY niveau, code, side, token),
terms AS (
    SELECT niveau, code, string_agg(token, ' ' ORDER BY rank) FILTER (side = 'any' AND rank <= 5) AS top,
           string_agg(token, ' ' ORDER BY rank) FILTER (side = 'only positive') AS positive,
           string_agg(token, ' ' ORDER BY rank) FILTER (side = 'only negative') AS negative
    FROM ranked WHERE rank <= 10 GROUP BY ALL)
SELECT id, niveau, code, libelle, breadcrumb, coalesce(listings, 0) AS listings,
       coalesce(first_page, '') AS first_page, coalesce(top, '') AS top_terms,
       coalesce(positive, '') AS positive_terms, coalesce(negative, '') AS negative_terms
FROM maillage
LEFT JOIN trails USING (niveau, code) LEFT JOIN offers USING (niveau, code) LEFT JOIN terms USING (niveau, code)
"""

COMMUNE_CODE_REPAIR_SQL = f"""
WITH known AS (SELECT code FROM maillage WHERE niveau = 'commune'),
stored AS (
    SELECT 'proprietes' AS source_table, code_commune AS old_code FROM proprietes
    UNION ALL SELECT 'review_store', code_commune FROM review_store
    UNION ALL SELECT 'valeurs_foncieres', code_commune FROM valeurs_foncieres
    UNION ALL SELECT 'equipements', code_commune FROM equipements
    UNION ALL SELECT 'villes', code FROM villes),
judged AS (
    SELECT *, CASE WHEN coalesce(bare, '') = '' THEN 'missing' WHEN old_code IN (FROM known) THEN 'valid'
                   WHEN mended IN (FROM known) THEN 'repaired' ELSE 'unknown' END AS status
    FROM (SELECT *, {trimmed("old_code")} AS bare, if(length(bare) = 4, '0' || bare, bare) AS mended FROM stored))
SELECT source_table, old_code, status,
       CASE status WHEN 'valid' THEN old_code WHEN 'repaired' THEN mended END AS new_code, count(*) AS n_rows
FROM judged
GROUP BY ALL
"""

AREA_FACTS_PUBLISH_SQL = """
SELECT dataset, niveau, code, count(*) AS n_rows, min(period) AS first_period, max(period) AS last_period
FROM (
    SELECT 'sales' AS dataset, niveau, code, strftime(date_mutation, '%Y-%m-%d') AS period FROM fonciers
    UNION ALL SELECT 'crime', niveau, code, annee FROM reputations
    UNION ALL SELECT 'tax', if(niveau = 'dep', 'departement', niveau), code, exercice FROM taxe_fonciers
    UNION ALL SELECT 'amenities', 'commune', code_commune, NULL FROM equipements)
WHERE niveau IS NOT NULL AND code IS NOT NULL
GROUP BY ALL
"""
