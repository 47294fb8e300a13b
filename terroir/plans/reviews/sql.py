"""DuckDB SQL reference implementations of the review store queries, used by the tests to verify results."""

from terroir.plans.sql import (
    LATEST_DOCUMENTS,
    TOKENS,
    by_commune_and_departement,
    departement_of,
    mentions,
)

REVIEW_TERMS = f"(SELECT code_commune, sentiment, unnest(list_distinct({TOKENS})) AS token FROM review_store)"
MODEL_INPUT_TEXT = "left(coalesce(text_fr, ''), 4000)"
KEYWORD_SCORE = f"({mentions(MODEL_INPUT_TEXT, 'calme', 'agréable', 'propre')} - {mentions(MODEL_INPUT_TEXT, 'bruit', 'sale', 'insécurité')})"

REVIEW_TOKENS_SQL = f"""
SELECT idx, comment_id, coalesce(array_to_string(words, ' '), '') AS tokens, len(words)::INT AS n_tokens
FROM (SELECT *, {TOKENS} AS words FROM review_store)
"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INT AS rank, token, count(*) AS occurrences
FROM (SELECT unnest({TOKENS}) AS token FROM review_store)
GROUP BY token
QUALIFY rank <= 20
"""

TOP_TERMS_SQL = f"""
SELECT niveau, code, row_number() OVER (PARTITION BY niveau, code ORDER BY count(*) DESC, token)::INT AS rank,
       token, count(*) AS reviews
FROM {by_commune_and_departement(REVIEW_TERMS)}
GROUP BY niveau, code, token
QUALIFY rank <= 5
"""

TERMS_BY_SENTIMENT_SQL = f"""
SELECT niveau, code, sentiment,
       row_number() OVER (PARTITION BY niveau, code, sentiment ORDER BY count(*) DESC, token)::INT AS rank,
       token, count(*) AS reviews
FROM {by_commune_and_departement(REVIEW_TERMS)}
WHERE sentiment IN ('positive', 'negative')
GROUP BY niveau, code, sentiment, token
QUALIFY rank <= 10
"""

REVIEW_INDEX_CONSOLIDATE_SQL = f"""
WITH labelled AS (
    SELECT comment_id, arg_max(sentiment, idx) AS sentiment, max(idx) AS sentiment_idx
    FROM review_store WHERE sentiment IS NOT NULL GROUP BY ALL)
SELECT comment_id, idx AS from_idx, copies, code_commune, date AS review_date, note_total, likes,
       labelled.sentiment, sentiment_idx
FROM {LATEST_DOCUMENTS}
JOIN (SELECT comment_id, count(*) AS copies FROM review_store GROUP BY ALL) USING (comment_id)
LEFT JOIN labelled USING (comment_id)
"""

REVIEW_RATINGS_BY_YEAR_SQL = f"""
SELECT *, (positive - negative) / nullif(positive + negative + neutral, 0) AS net_sentiment
FROM (SELECT code_commune, year(date)::INT AS year, count(*) AS reviews,
             avg(note_total) FILTER (NOT isnan(note_total)) AS mean_note,
             count(*) FILTER (sentiment = 'positive') AS positive,
             count(*) FILTER (sentiment = 'negative') AS negative,
             count(*) FILTER (sentiment = 'neutral') AS neutral
      FROM {LATEST_DOCUMENTS}
      WHERE code_commune IS NOT NULL AND date IS NOT NULL
      GROUP BY ALL)
"""

REVIEW_CRITERIA_RATINGS_SQL = f"""
WITH entries AS (
    SELECT code_commune, {departement_of("code_commune")} AS departement,
           unnest(map_keys(notes)) AS criterion, unnest(map_values(notes)) AS rating
    FROM {LATEST_DOCUMENTS})
SELECT code_commune, criterion, count(*) AS ratings, avg(rating) AS mean_rating, departement_mean
FROM entries
LEFT JOIN (SELECT departement, criterion, avg(rating) AS departement_mean FROM entries GROUP BY ALL)
    USING (departement, criterion)
WHERE code_commune IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
"""

REVIEW_SCORING_BACKLOG_SQL = f"""
SELECT idx, coalesce({departement_of("code_commune")}, 'none') AS departement, count(*) AS documents,
       count(*) FILTER (sentiment IS NULL) AS pending,
       count(*) FILTER (sentiment IN ('positive', 'negative', 'neutral')) AS labelled,
       count(*) FILTER (sentiment NOT IN ('positive', 'negative', 'neutral')) AS invalid,
       coalesce(sum(least(coalesce(length(text_fr), 0), 4000)) FILTER (sentiment IS NULL), 0)::BIGINT AS pending_chars
FROM review_store
WHERE starts_with(idx, 'city-comments-')
GROUP BY ALL
"""

SENTIMENT_SCORE_PENDING_SQL = f"""
SELECT idx, comment_id, code_commune,
       coalesce(r.sentiment, if({KEYWORD_SCORE} >= 0, 'positive', 'negative')) AS sentiment,
       r.sentiment IS NULL AS scored
FROM review_store r
"""

SENTIMENT_SCORE_INSTALMENTS_SQL = f"""
SELECT idx, comment_id, date AS review_date, chars,
       ((sum(chars) OVER (ORDER BY date DESC NULLS LAST, idx, comment_id) - chars) * 3 // sum(chars) OVER () + 1)::INT
           AS instalment,
       if({KEYWORD_SCORE} >= 0, 'positive', 'negative') AS sentiment
FROM (SELECT *, greatest(length({MODEL_INPUT_TEXT}), 1) AS chars FROM review_store WHERE sentiment IS NULL)
"""

SENTIMENT_RELABEL_ALL_SQL = f"""
SELECT *, sentiment IS DISTINCT FROM old_sentiment AS changed
FROM (SELECT idx, comment_id, code_commune, sentiment AS old_sentiment,
             CASE sign({KEYWORD_SCORE}) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment
      FROM review_store)
"""

SENTIMENT_TRANSLATE_UPSERT_SQL = f"""
WITH english AS (
    SELECT comment_id,
           arg_max(coalesce(text_fr, ''), idx)
               .replace('calme', 'quiet').replace('agréable', 'pleasant')
               .replace('bruit', 'noise').replace('sale', 'dirty') AS text_en
    FROM review_store WHERE sentiment IS NULL GROUP BY comment_id),
scores AS (
    SELECT *, {mentions("text_en", "quiet", "pleasant")} AS p, {mentions("text_en", "noise", "dirty")} AS n,
           if(p >= n, 'positive', 'negative') AS sentiment_label
    FROM english)
SELECT comment_id, CASE WHEN p IS NULL THEN 'kept' WHEN idx IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       code_commune, text_en, coalesce(sentiment_label, sentiment) AS sentiment, sentiment_label,
       (p + 1) / (p + n + 2) AS sentiment_pos, (n + 1) / (p + n + 2) AS sentiment_neg
FROM (SELECT * FROM review_store WHERE idx = 'city-comments-v2') FULL JOIN scores USING (comment_id)
"""

REVIEW_SEARCH_SQL = f"""
WITH reviews AS (SELECT comment_id, code_commune, {TOKENS} AS words FROM {LATEST_DOCUMENTS}),
totals AS (SELECT count(*) AS total, avg(len(words)) AS mean_length FROM reviews WHERE len(words) > 0),
postings AS (
    SELECT comment_id, code_commune, size, token, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM (SELECT *, len(words) AS size, unnest(words) AS token FROM reviews)
    GROUP BY comment_id, code_commune, size, token),
searches AS (
    SELECT text_fr AS search, unnest(list_distinct({TOKENS})) AS token
    FROM unnest(['calme verdure', 'Bruit la nuit', 'école crèche familles', 'insécurité gare', 'dans les']) s(text_fr)),
scored AS (
    SELECT search, comment_id, code_commune,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_length))) score
    FROM searches JOIN postings USING (token), totals
    GROUP BY ALL)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, comment_id)::INT AS rank,
       comment_id, code_commune, score
FROM scored
QUALIFY rank <= 10
"""
