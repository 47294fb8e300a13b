"""DuckDB reference queries that tests use to verify the final results of the streaming jobs."""

from terroir.plans.reviews.sql import KEYWORD_SCORE, REVIEW_TERMS, MODEL_INPUT_TEXT
from terroir.plans.sql import IS_PAGE, IS_PRICED, PAGE_CODE, departement_of

STREAM_SENTIMENT_SCORING_SQL = f"""
SELECT idx, comment_id, if({KEYWORD_SCORE} >= 0, 'positive', 'negative') AS sentiment,
       length({MODEL_INPUT_TEXT})::INT AS chars_sent
FROM review_store r
WHERE r.sentiment IS NULL
"""

STREAM_MONTHLY_SALES_SQL = """
SELECT code_commune, strftime(date_mutation, '%Y-%m') AS period, count(*) AS lots,
       coalesce(sum(valeur_fonciere), 0)::DECIMAL(28, 2) AS total, max(published_at) AS last_published
FROM (SELECT DISTINCT * FROM valeurs_foncieres)
WHERE code_commune IS NOT NULL AND date_mutation IS NOT NULL
GROUP BY ALL
"""

STREAM_NEW_LISTING_WINDOWS_SQL = f"""
SELECT departement, to_timestamp((floor(epoch(created_at) / 86400) - days_back) * 86400) AS window_start,
       count(*) AS listings, count(*) FILTER ({IS_PRICED}) AS priced, avg(prix_m2) FILTER ({IS_PRICED}) AS mean_prix_m2
FROM (SELECT *, {departement_of("code_commune")} AS departement, unnest(range(7)) AS days_back FROM proprietes)
WHERE departement IS NOT NULL
GROUP BY ALL
"""

STREAM_TOP_TERMS_SQL = f"""
SELECT code_commune, row_number() OVER (PARTITION BY code_commune ORDER BY count(*) DESC, token)::INT AS rank,
       token, count(*) AS reviews
FROM {REVIEW_TERMS}
WHERE code_commune IS NOT NULL
GROUP BY code_commune, token
QUALIFY rank <= 5
"""

STREAM_CRAWL_VISITS_SQL = f"""
WITH objects AS (
    SELECT {PAGE_CODE} AS code, saved_at, {IS_PAGE} AS is_page FROM saved_pages WHERE bucket_name = 'web-scraping'),
paused AS (
    SELECT *, epoch_us(saved_at) - lag(epoch_us(saved_at)) OVER (PARTITION BY code ORDER BY saved_at) AS pause
    FROM objects),
visits AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY code ORDER BY saved_at) AS visit FROM paused)
SELECT code, min(saved_at) AS visit_start, max(saved_at) AS visit_end, count(*) AS objects,
       count(*) FILTER (is_page) AS pages
FROM visits
GROUP BY code, visit
"""
