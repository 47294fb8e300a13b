"""Area hierarchy queries: ancestors, children, breadcrumbs and lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import (
    AREA_KEYS,
    COMMUNE,
    DEPARTEMENT,
    REGION,
    validate_level,
    departement_id,
    departement_code_from_commune,
    explode_areas,
    in_commune_or_departement,
    is_area,
    parent_id,
    region_id,
)
from terroir.functions.geo import is_valid_coordinate
from terroir.functions.geojson import parse_centre
from terroir.functions.text import empty_as_null, trim_whitespace
from terroir.operators.evaluation import with_column_once
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import with_row_number
from terroir.workspace import materialize

_DETAIL_COLUMNS = ["libelle", "shape", "centre"]


def filter_by_level(areas: DataFrame, level: str) -> DataFrame:
    """Return the areas at the given level."""
    return areas.filter(F.col("niveau") == validate_level(level))


def communes(areas: DataFrame) -> DataFrame:
    """Return the commune-level areas."""
    return filter_by_level(areas, COMMUNE)


def filter_parent_areas(areas: DataFrame) -> DataFrame:
    """Return the areas that can have children: regions and départements."""
    return areas.filter(F.col("niveau").isin(REGION, DEPARTEMENT))


def list_level(areas: DataFrame, level: str, limit: int = 0) -> DataFrame:
    """Return the areas at one level, sorted by code. The limit applies only if it is positive."""
    return _sort_by_code(filter_by_level(areas, level), limit)


def list_children(areas: DataFrame, level: str, code: str, limit: int = 0) -> DataFrame:
    """Return the direct children of one area, sorted by code. The limit applies only if it is positive."""
    parent = areas.filter(is_area(level, code)).select(F.col("id").alias("parent_id"))
    return _sort_by_code(
        areas.join(
            parent, parent_id("id", "niveau") == F.col("parent_id"), "left_semi"
        ),
        limit,
    )


def rank_children(areas: DataFrame) -> DataFrame:
    """Return every area that has a parent, with `parent_niveau`, `parent_code` and its `child_no` in code order."""
    children = areas.select(
        parent_id("id", "niveau").alias("parent_id"), *AREA_KEYS, "libelle"
    )
    parents = filter_parent_areas(areas).selectExpr(
        "id AS parent_id", "niveau AS parent_niveau", "code AS parent_code"
    )
    ranked = join_lookup(
        with_row_number(children, ["parent_id"], ["code"], "child_no"),
        parents,
        ["parent_id"],
    )
    return ranked.select(
        "parent_niveau",
        "parent_code",
        F.col("child_no").cast("int"),
        *AREA_KEYS,
        "libelle",
    )


def _sort_by_code(areas: DataFrame, limit: int) -> DataFrame:
    ordered = areas.orderBy("code")
    return ordered.limit(limit) if limit > 0 else ordered


def with_centres(areas: DataFrame) -> DataFrame:
    """Add `lat` and `lon`, both null where the centre cannot be parsed or is out of range."""
    parsed = with_column_once(areas, "_centre", parse_centre("centre"))
    lat = F.get("_centre", 0)
    lon = F.get("_centre", 1)
    is_valid = is_valid_coordinate(lat, lon)
    return parsed.withColumns(
        {"lat": F.when(is_valid, lat), "lon": F.when(is_valid, lon)}
    ).drop("_centre")


def filter_geolocated(areas: DataFrame) -> DataFrame:
    """Return the areas with a valid centre, adding `lat` and `lon`."""
    return with_centres(areas).filter(F.col("lat").isNotNull())


def _get_ancestor_candidates(areas: DataFrame) -> DataFrame:
    """Filter to the few rows with zero-padded ids, to keep the lookup side of ancestor joins small."""
    return areas.filter(F.col("id").endswith("00000"))


def with_ancestor_codes(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add `region_code` and `departement_code` to area rows, null where the ancestor is missing.

    A region is its own region and has no département; a département is its own département.
    """
    ancestors = _get_ancestor_candidates(areas).select("id", "code")
    join_keys = {
        "_region": region_id("id"),
        "_departement": F.when(F.col("niveau") != REGION, departement_id("id")),
    }
    return (
        df.withColumns(join_keys)
        .join(ancestors.toDF("_region", "region_code"), "_region", "left")
        .join(
            ancestors.toDF("_departement", "departement_code"), "_departement", "left"
        )
        .drop(*join_keys)
    )


def build_commune_hierarchy(areas: DataFrame) -> DataFrame:
    """Return (`code_commune`, `departement_code`, `region_code`) for each known commune.

    The table is materialized so that Spark has accurate size statistics. Joins then broadcast it while it is small,
    without shuffling the fact table, and fall back to a shuffle with skew splitting when it is not.
    """
    commune_hierarchy = with_ancestor_codes(communes(areas), areas)
    return materialize(
        commune_hierarchy.select(
            F.col("code").alias("code_commune"), "departement_code", "region_code"
        )
    )


def expand_to_all_levels(facts: DataFrame, commune_hierarchy: DataFrame) -> DataFrame:
    """Expand each fact to commune, département and region level, keyed by `niveau` and `code`.

    Facts whose `code_commune` is not in `commune_hierarchy` (see `build_commune_hierarchy`) are dropped, and
    missing ancestors produce no rows.
    """
    levels = explode_areas(
        commune="code_commune", departement="departement_code", region="region_code"
    )
    return (
        facts.join(commune_hierarchy, "code_commune")
        .select(*facts.columns, levels)
        .filter(F.col("code").isNotNull())
    )


def expand_to_commune_and_departement(
    facts: DataFrame, level: str | None = None, code: str | None = None
) -> DataFrame:
    """Expand each fact to commune and département level, keyed by `niveau` and `code`.

    The département is derived from the commune code without joining the area table, so unknown communes
    are included. If both `level` and `code` are given, only that area's rows are returned.
    """
    if level and code:
        area_facts = facts.filter(
            in_commune_or_departement("code_commune", level, code)
        )
        return area_facts.withColumns({"niveau": F.lit(level), "code": F.lit(code)})
    levels = explode_areas(
        commune="code_commune",
        departement=departement_code_from_commune("code_commune"),
    )
    return facts.select("*", levels).filter(F.col("code").isNotNull())


def build_area_dimension(areas: DataFrame) -> DataFrame:
    """Return every area with its ancestor codes, child count and centre coordinates."""
    children = areas.groupBy(parent_id("id", "niveau").alias("id")).count()
    enriched = with_ancestor_codes(with_centres(areas), areas).join(
        children, "id", "left"
    )
    child_count = F.when(F.col("niveau") == COMMUNE, 0).otherwise(F.zeroifnull("count"))
    return enriched.select(
        "id",
        *AREA_KEYS,
        "libelle",
        "region_code",
        "departement_code",
        child_count.alias("children"),
        "lat",
        "lon",
    )


def build_breadcrumbs(areas: DataFrame) -> DataFrame:
    """Return one row per area and breadcrumb step: region, département, then the area itself.

    Missing ancestors are skipped. Steps are deduplicated by id, as a département may share its region's code.
    """
    step = F.struct("id", *AREA_KEYS, "libelle")
    ancestors = _get_ancestor_candidates(areas).select("id", step)
    breadcrumbs = F.array_distinct(
        F.array_compact(F.array("region", "departement", step))
    )
    return (
        areas.join(
            ancestors.toDF("_region", "region"),
            region_id("id") == F.col("_region"),
            "left",
        )
        .join(
            ancestors.toDF("_departement", "departement"),
            departement_id("id") == F.col("_departement"),
            "left",
        )
        .select(*AREA_KEYS, F.posexplode(breadcrumbs).alias("index", "crumb"))
        .select(
            *AREA_KEYS,
            (F.col("index") + 1).alias("step"),
            *(
                F.col(f"crumb.{name}").alias(f"step_{name}")
                for name in [*AREA_KEYS, "libelle"]
            ),
        )
    )


def count_by_level(areas: DataFrame) -> DataFrame:
    """Count the areas at each level, in total and with a valid centre."""
    return (
        with_centres(areas)
        .groupBy("niveau")
        .agg(F.count("*").alias("total"), F.count("lat").alias("with_centre"))
    )


def look_up_codes(requests: DataFrame, areas: DataFrame, level: str) -> DataFrame:
    """Look up each request's trimmed `code` at one level, adding a `found` flag and the area's attributes."""
    cleaned = requests.withColumn("code", empty_as_null(trim_whitespace("code")))
    resolved = cleaned.join(
        filter_by_level(areas, level).select("code", "id", *_DETAIL_COLUMNS),
        "code",
        "left",
    )
    return resolved.select(
        *requests.columns,
        F.col("id").isNotNull().alias("found"),
        "id",
        *_DETAIL_COLUMNS,
    )


def look_up_ids(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Look up each request's `id`, adding a `found` flag and the area's attributes."""
    resolved = requests.join(areas, "id", "left")
    return resolved.select(
        *requests.columns,
        F.col("code").isNotNull().alias("found"),
        *AREA_KEYS,
        *_DETAIL_COLUMNS,
    )
