"""DuckDB SQL reference implementations of the crime queries, used to verify results in tests."""

from terroir.plans.sql import (
    BAND_BOUNDS,
    BAND_COLOURS,
    COLOUR,
    MEMBERSHIPS,
    rounded_quotient,
    trimmed,
)

_SHARE_COLUMNS_SQL = (
    f"ratio_pour_mille, ratio_pour_mille / 10 AS value_percentage, {COLOUR} AS color"
)


def _percent_change_sql(before: str, after: str) -> str:
    tenths = rounded_quotient(
        f"1000 * abs({after} - {before})", f"nullif(abs({before}), 0)"
    )
    return f"(sign({after} - {before}) * sign({before}) * {tenths})::DOUBLE / 10"


CRIME_BY_YEAR_SQL = """
SELECT niveau, code, annee, unite_de_compte, sum(nombre)::BIGINT AS value, sum(taux_pour_mille) AS taux_pour_mille
FROM reputations
WHERE niveau IS NOT NULL AND code IS NOT NULL
GROUP BY ALL
"""

CRIME_TREND_SUMMARY_SQL = f"""
WITH yearly AS (
    SELECT niveau, code, unite_de_compte, annee, coalesce(sum(nombre), 0)::BIGINT AS value
    FROM reputations
    WHERE niveau IS NOT NULL AND code IS NOT NULL AND unite_de_compte IS NOT NULL
      AND regexp_full_match(annee, '[0-9]{{4}}')
    GROUP BY ALL),
series AS (
    SELECT niveau, code, unite_de_compte, list(value ORDER BY annee) AS v, list(annee ORDER BY annee) AS y
    FROM yearly GROUP BY ALL)
SELECT niveau, code, unite_de_compte, len(v)::INT AS years,
       list_max(v) AS max_value, y[list_position(v, list_max(v))] AS max_year,
       list_min(v) AS min_value, y[list_position(v, list_min(v))] AS min_year,
       {rounded_quotient("list_sum(v)", "len(v)")} AS mean_value,
       {_percent_change_sql("v[1]", "v[-1]")} AS total_change_pct,
       {_percent_change_sql("v[-2]", "v[-1]")} AS latest_change_pct
FROM series
"""

CRIME_TOTALS_AUDIT_SQL = """
SELECT niveau, code, annee,
       CASE WHEN stored_total IS NULL THEN 'no_total' WHEN detail_total IS NULL THEN 'no_detail' ELSE 'mismatch' END
           AS problem,
       stored_total, detail_total, stored_total - detail_total AS difference
FROM (SELECT niveau, code, annee,
             (sum(coalesce(nombre, 0)) FILTER (unite_de_compte = 'all'))::BIGINT AS stored_total,
             (sum(coalesce(nombre, 0)) FILTER (unite_de_compte <> 'all'))::BIGINT AS detail_total
      FROM reputations
      WHERE niveau IS NOT NULL AND code IS NOT NULL AND annee IS NOT NULL
      GROUP BY ALL)
WHERE stored_total IS DISTINCT FROM detail_total
"""

CRIME_SHARE_SQL = f"""
WITH areas AS (
    SELECT niveau, code, annee, coalesce(sum(nombre), 0)::BIGINT AS value
    FROM reputations
    WHERE unite_de_compte = 'all' AND niveau IS NOT NULL AND annee IS NOT NULL
    GROUP BY ALL),
totalled AS (SELECT *, (sum(value) OVER (PARTITION BY niveau, annee))::BIGINT AS total_niveau FROM areas)
SELECT niveau, code, annee, value, total_niveau, {_SHARE_COLUMNS_SQL}
FROM (SELECT *, 1000 * value / total_niveau AS ratio_pour_mille FROM totalled WHERE total_niveau <> 0)
WHERE code IS NOT NULL
"""

CRIME_CHOROPLETH_SQL = f"""
WITH totals AS (SELECT * FROM reputations WHERE unite_de_compte = 'all' AND annee = '2024'),
valued AS (
    SELECT niveau, code, libelle,
           (SELECT coalesce(sum(nombre), 0) FROM totals t WHERE t.niveau = m.niveau AND t.code = m.code)::BIGINT
               AS value,
           (SELECT coalesce(sum(nombre), 0) FROM totals t WHERE t.niveau = m.niveau)::BIGINT AS total_niveau
    FROM maillage m)
SELECT niveau, code, libelle, value, total_niveau, {_SHARE_COLUMNS_SQL}
FROM (SELECT *, coalesce(1000 * value / nullif(total_niveau, 0), 0) AS ratio_pour_mille FROM valued)
"""

CRIME_SHARE_FOR_CODES_SQL = f"""
WITH totals AS (SELECT * FROM reputations WHERE unite_de_compte = 'all' AND annee = '2024' AND niveau = 'commune'),
valued AS (
    SELECT row_number() OVER (ORDER BY line_no) AS position, code,
           (SELECT coalesce(sum(nombre), 0) FROM totals t WHERE t.code = v.code)::BIGINT AS value,
           (SELECT sum(nombre) FROM totals)::BIGINT AS total
    FROM (SELECT line_no, {trimmed("code")} AS code FROM villes) v
    WHERE code <> '')
SELECT position, code, value, {_SHARE_COLUMNS_SQL}
FROM (SELECT *, 1000 * value / total AS ratio_pour_mille FROM valued WHERE total <> 0)
"""

MAP_DRILLDOWN_SQL = f"""
WITH shown AS (
    SELECT p.niveau AS parent_niveau, p.code AS parent_code,
           row_number() OVER (PARTITION BY p.id ORDER BY c.code)::INT AS child_no,
           coalesce(c.niveau, p.niveau) AS niveau, coalesce(c.code, p.code) AS code
    FROM maillage p
    LEFT JOIN maillage c
      ON p.id = rpad(left(c.id, CASE c.niveau WHEN 'commune' THEN 4 WHEN 'departement' THEN 2 END), 9, '0')
    WHERE p.niveau IN ('region', 'departement'))
SELECT shown.*, libelle, value, ratio_pour_mille, value_percentage, color
FROM shown JOIN ({CRIME_CHOROPLETH_SQL}) USING (niveau, code)
"""

CRIME_LEVEL_TOTAL_SQL = """
SELECT niveau, annee, coalesce(sum(nombre), 0)::BIGINT AS total_niveau
FROM reputations
WHERE unite_de_compte = 'all' AND niveau IS NOT NULL AND annee IS NOT NULL
GROUP BY ALL
"""

CRIME_MAP_LEGEND_SQL = f"""
SELECT niveau, color, count(*) AS areas, sum(value)::BIGINT AS offences,
       list_prepend(0, {BAND_BOUNDS})[list_position({BAND_COLOURS}, color)] AS from_pour_mille,
       {BAND_BOUNDS}[list_position({BAND_COLOURS}, color)] AS below_pour_mille
FROM ({CRIME_CHOROPLETH_SQL})
GROUP BY niveau, color
"""

CRIME_ROLLUP_LEVELS_SQL = f"""
WITH detail AS (
    SELECT code AS code_commune, annee, unite_de_compte, indicateur, nombre, taux_pour_mille
    FROM reputations WHERE niveau = 'commune' AND unite_de_compte != 'all' AND annee IS NOT NULL
),
counted AS (FROM detail UNION ALL SELECT * REPLACE ('all' AS unite_de_compte, NULL AS indicateur) FROM detail)
SELECT niveau, code, annee, unite_de_compte, indicateur, coalesce(sum(nombre), 0)::BIGINT AS nombre,
       count(DISTINCT code_commune) AS communes,
       sum(taux_pour_mille) FILTER (niveau = 'commune' AND isfinite(taux_pour_mille)) AS taux_pour_mille
FROM counted JOIN {MEMBERSHIPS} USING (code_commune)
GROUP BY ALL
"""
