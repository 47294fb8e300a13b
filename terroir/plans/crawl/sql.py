"""DuckDB SQL reference implementations of the crawl queries, used by the tests."""

from terroir.plans.sql import IS_PAGE, PAGE_CODE, departement_of, trimmed

_HOME_PAGE = "'https://www.annonces.example/'"

CITY_LIST_CLEAN_SQL = f"""
SELECT line_no, libelle, url, code
FROM villes
WHERE url IS DISTINCT FROM {_HOME_PAGE}
QUALIFY line_no = min(line_no) OVER (PARTITION BY libelle)
"""

LISTING_CRAWL_FRONTIER_SQL = f"""
WITH lines AS (
    SELECT *, unnest([1, 2, 3]) AS page,
           list_filter(string_split(regexp_extract(split_part(url, '#', 1), '[?](.*)', 1), '&'),
                       lambda pair: pair LIKE 'locations=_%')[1] AS parameter
    FROM ({CITY_LIST_CLEAN_SQL})
    WHERE url IS NOT NULL)
SELECT line_no, page, libelle, code,
       coalesce(try(url_decode(replace(substr(parameter, 11), '+', ' '))), 'unknown') AS location,
       replace(url, 'www.annonces.example', 'www.logis.example') || if(contains(url, '?'), '&', '?') || 'page=' || page
           AS page_url
FROM lines
"""

CRAWL_RESUME_BATCHES_SQL = f"""
SELECT *, position <= 107 AS done, if(position > 107, (position - 108) // 10 + 1, NULL) AS batch_no
FROM (SELECT line_no, url, row_number() OVER (ORDER BY line_no) AS position FROM villes WHERE url <> {_HOME_PAGE})
"""

REVIEW_URL_BUILD_SQL = """
SELECT code, libelle,
       libelle.replace(' ', '-').replace('''', '').lower().translate('éèêëàâîïôûüçÿ', 'eeeeaaiiouucy')
           .replace('œ', 'oe').replace('æ', 'ae') AS slug,
       'https://www.avis.example/' || slug || '-' || code || '/avis.html' AS url,
       slug || '-' || code || '.html' AS archive_key
FROM maillage
WHERE niveau = 'commune' AND libelle IS NOT NULL
"""

CRAWL_SUCCESS_RATE_SQL = f"""
WITH tasks AS (
    SELECT code, code IN (SELECT {PAGE_CODE} FROM saved_pages WHERE bucket_name = 'web-scraping' AND {IS_PAGE}) AS ok
    FROM (SELECT DISTINCT {trimmed("code")} AS code FROM villes WHERE url <> {_HOME_PAGE})
    WHERE code <> '')
SELECT *, 100 * succeeded / nullif(tasks, 0) AS success_rate
FROM (SELECT {departement_of("code")} AS scope, count(*) AS tasks, count(*) FILTER (ok) AS succeeded
      FROM tasks GROUP BY ALL
      UNION ALL
      SELECT 'overall', count(*), count(*) FILTER (ok) FROM tasks)
WHERE scope IS NOT NULL
"""
