"""DuckDB SQL fragments shared by the `sql` modules, which provide reference queries for the tests.

Constants are duplicated on purpose: a test that imported the values under test could not detect
mistakes in them.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
STOP_WORDS = "['avec', 'dans', 'des', 'est', 'les', 'mais', 'nous', 'pas', 'pour', 'que', 'qui', 'sur', 'une']"

TOKENS = f"""list_filter(
    list_transform(regexp_extract_all(coalesce(text_fr, ''), '[A-Za-zÀ-ÿ]{{3,}}'), lambda word: lower(word)),
    lambda word: NOT list_contains({STOP_WORDS}, word))"""

IS_PRICED = "(isfinite(prix_m2) AND prix_m2 > 0 AND NOT contains(lower(coalesce(titre, '')), 'louer'))"
IS_PAGE = "(body IS NOT NULL AND ends_with(object_key, '.html'))"
PAGE_CODE = "split_part(split_part(object_key, '/', -1), '_', 1)"

# The colour scale of the crime map: the bands' upper bounds (per mille) and their colours.
BAND_BOUNDS = "[3, 5, 7, 9, 14, 18, 25, 50, 75, 100, 150, 200, 300, 400, 500, 1000, 2000, 3000, 5000, 10000]"
BAND_COLOURS = """[
    '#E8F5E8', '#C8E6C9', '#A5D6A7', '#81C784', '#FFE082', '#FFCC02', '#FF9800', '#F57C00', '#F4511E', '#F44336',
    '#D32F2F', '#B71C1C', '#880E4F', '#6A1B9A', '#4A148C', '#311B92', '#1A237E', '#0D47A1', '#01579B', '#006064']"""
COLOUR = f"""CASE WHEN ratio_pour_mille = 0 THEN '#FFFFFF' WHEN ratio_pour_mille >= 10000 THEN '#9E9E9E'
    ELSE {BAND_COLOURS}[1 + len(list_filter({BAND_BOUNDS}, lambda bound: bound <= ratio_pour_mille))] END"""

RESIDENTIAL_LOTS = """(
    SELECT DISTINCT *, valeur_fonciere::DOUBLE / surface_bati AS price_m2
    FROM valeurs_foncieres
    WHERE type_local IN ('Maison', 'Appartement') AND valeur_fonciere > 0 AND surface_bati > 0)"""

# Maps each known commune to itself and to every area that it rolls up to.
MEMBERSHIPS = """(
    SELECT c.code AS code_commune, a.niveau, a.code
    FROM (SELECT code, unnest([id, rpad(left(id, 4), 9, '0'), rpad(left(id, 2), 9, '0')]) AS id
          FROM maillage WHERE niveau = 'commune') c
    JOIN maillage a USING (id))"""

LATEST_DOCUMENTS = """(
    SELECT * FROM review_store QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY idx DESC) = 1)"""

TAX_AMOUNTS = """(
    SELECT DISTINCT if(niveau = 'dep', 'departement', niveau) AS niveau, code, exercice, somme
    FROM taxe_fonciers
    WHERE niveau IS NOT NULL AND code IS NOT NULL AND exercice IS NOT NULL AND isfinite(somme))"""


def trimmed(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def departement_of(code: str) -> str:
    """Return SQL that derives the département code from a commune code."""
    return f"CASE WHEN length({code}) = 5 THEN left({code}, if(starts_with({code}, '97'), 3, 2)) END"


def by_commune_and_departement(table: str) -> str:
    """Return SQL that expands each row to commune and département level, keyed by `niveau` and `code`."""
    return f"""(
    SELECT * FROM (
        SELECT 'commune' AS niveau, code_commune AS code, * FROM {table}
        UNION ALL
        SELECT 'departement', {departement_of("code_commune")}, * FROM {table})
    WHERE code IS NOT NULL)"""


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers, rounding ties toward positive infinity. The divisor must be positive."""
    numerator = f"(2 * ({dividend})::HUGEINT + ({divisor}))"
    denominator = f"(2 * ({divisor}))"
    return f"({numerator} // {denominator} - ({numerator} % {denominator} < 0)::INT)::BIGINT"


def mentions(text: str, *words: str) -> str:
    """Return SQL that counts the total substring occurrences of `words` in `text`."""
    return (
        "("
        + " + ".join(f"len(string_split({text}, '{word}')) - 1" for word in words)
        + ")"
    )
