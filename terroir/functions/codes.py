"""Area levels and helpers for parsing commune codes, area ids and object keys.

An area has the composite key (`niveau`, `code`), because region and département codes overlap. Its `id` is
positional: `RR0000000` for a region, `RRDD00000` for a département, `RRDD` followed by its code for a commune.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName, column

COMMUNE = "commune"
DEPARTEMENT = "departement"
REGION = "region"
LEVELS = (COMMUNE, DEPARTEMENT, REGION)
AREA_KEYS = ["niveau", "code"]
OVERALL = "overall"

_ID_LENGTH = 9


def validate_level(level: str) -> str:
    """Return `level`, or raise ValueError if it is unknown."""
    if level not in LEVELS:
        raise ValueError(
            f"unknown level {level!r}: expected one of {', '.join(LEVELS)}"
        )
    return level


def is_area(level: str, code: str) -> Column:
    """Return a predicate matching a single area."""
    return (F.col("niveau") == validate_level(level)) & (F.col("code") == code)


def is_any_area(areas: Iterable[tuple[str, str]]) -> Column:
    """Return a predicate matching any of the given (level, code) pairs."""
    codes_by_level = {level: [] for level in LEVELS}
    for level, code in areas:
        codes_by_level[validate_level(level)].append(code)
    return reduce(
        or_,
        (
            (F.col("niveau") == level) & F.col("code").isin(codes_by_level[level])
            for level in LEVELS
        ),
    )


def departement_code_from_commune(commune_code: ColumnOrName) -> Column:
    """Return a commune code's first two characters, or three if overseas (`97…`); null unless its length is five."""
    code = column(commune_code)
    return F.when(
        F.length(code) == 5, F.left(code, F.when(code.startswith("97"), 3).otherwise(2))
    )


def in_commune_or_departement(
    commune_code: ColumnOrName, level: str, code: str
) -> Column:
    """Match the commune codes of one commune or département, in a form that allows predicate pushdown."""
    commune_code = column(commune_code)
    if validate_level(level) == REGION:
        raise ValueError(
            "a commune code does not tell its region: ask for a commune or a département"
        )
    if level == COMMUNE:
        return commune_code == code
    return commune_code.startswith(code) & (
        departement_code_from_commune(commune_code) == code
    )


def explode_scopes(departement: ColumnOrName) -> Column:
    """Explode a row into its reporting scopes: `overall`, plus its département if not null."""
    departement = column(departement)
    overall = F.lit(OVERALL)
    return F.explode(
        F.when(departement.isNull(), F.array(overall)).otherwise(
            F.array(departement, overall)
        )
    )


def region_id(area_id: ColumnOrName) -> Column:
    """Return the id of the region containing an area."""
    return F.rpad(F.substring(area_id, 1, 2), _ID_LENGTH, "0")


def departement_id(area_id: ColumnOrName) -> Column:
    """Return the id of the département containing an area. For a region, return its own id."""
    return F.rpad(F.substring(area_id, 1, 4), _ID_LENGTH, "0")


def parent_id(area_id: ColumnOrName, level: ColumnOrName) -> Column:
    """Return the id of a commune's département or of a département's region; null for a region."""
    level = column(level)
    return F.when(level == COMMUNE, departement_id(area_id)).when(
        level == DEPARTEMENT, region_id(area_id)
    )


def explode_areas(**codes: ColumnOrName) -> Column:
    """Generate one (`niveau`, `code`) row for each level passed as a keyword argument."""
    areas = [
        F.struct(F.lit(level).alias("niveau"), column(code).alias("code"))
        for level, code in codes.items()
    ]
    return F.inline(F.array(*areas))


def is_year(text: ColumnOrName) -> Column:
    """Check whether a string is exactly four digits."""
    return column(text).rlike(r"\A[0-9]{4}\z")


def file_name(object_key: ColumnOrName) -> Column:
    """Return the part of an object key after the last slash."""
    return F.substring_index(object_key, "/", -1)


def page_name(object_key: ColumnOrName) -> Column:
    """Return a page's file name without the `.html` extension."""
    return F.regexp_replace(file_name(object_key), r"\.html\z", "")


def listing_page_code(object_key: ColumnOrName) -> Column:
    """Extract the commune code from a page named `<code>_<city>_page<n>_<time>.html`."""
    return F.substring_index(file_name(object_key), "_", 1)


def review_page_code(object_key: ColumnOrName) -> Column:
    """The commune code of a page saved as `<slug>-<code>.html` or `<slug>-<code>-page=2.html`."""
    parts = F.split(page_name(object_key), "-")
    last_part = F.try_element_at(parts, F.lit(-1))
    return F.when(
        last_part.contains("page"), F.try_element_at(parts, F.lit(-2))
    ).otherwise(last_part)
