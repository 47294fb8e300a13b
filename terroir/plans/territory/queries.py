"""Territory queries over a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terroir.functions.codes import AREA_KEYS, COMMUNE, is_area
from terroir.functions.text import trim_whitespace
from terroir.operators.evaluation import spread
from terroir.plans.territory import drawing, hierarchy, map_index, neighbours, search
from terroir.plans.territory.drawing import Viewport
from terroir.sources.schemas import create_request_table
from terroir.sources.shelves import ShelvedTable
from terroir.sources.tables import read_table, read_tables
from terroir.workspace import unique_folder

VIEWPORTS = (
    Viewport("country", 41.0, 51.5, -5.0, 10.0),
    Viewport("town", 46.47, 46.6, 2.4, 2.58),
)
SEARCH_TERMS = ("val brun", " SAINT ", "île", "brun val", "ourg-en", "a%", "l_", "e")


def area_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the area dimension, with parents, centres and child counts, partitioned by level."""
    output = output or unique_folder(spark, "area-dimension")
    dimension = hierarchy.build_area_dimension(read_table(spark, data_dir, "maillage"))
    dimension.write.partitionBy("niveau").parquet(output)
    return (
        spark.read.schema(dimension.schema).parquet(output).select(*dimension.columns)
    )


def area_lookup(
    spark: SparkSession,
    data_dir: str,
    level: str = COMMUNE,
    codes: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Look up area names, outlines and centres by `codes` or `ids`, defaulting to the city list's codes."""
    areas = read_table(spark, data_dir, "maillage")
    if ids is not None:
        return hierarchy.look_up_ids(create_request_table(spark, "id", ids), areas)
    requests = (
        read_table(spark, data_dir, "villes")
        if codes is None
        else create_request_table(spark, "code", codes)
    )
    return hierarchy.look_up_codes(requests.select("line_no", "code"), areas, level)


def areas_at_level(
    spark: SparkSession, data_dir: str, level: str = COMMUNE, limit: int = 0
) -> DataFrame:
    """List the areas at one level with their outlines, sorted by code. `limit` applies only if positive."""
    return hierarchy.list_level(read_table(spark, data_dir, "maillage"), level, limit)


def area_children(
    spark: SparkSession,
    data_dir: str,
    level: str | None = None,
    code: str | None = None,
    limit: int = 0,
) -> DataFrame:
    """List the children of one or all parent areas, ranked by code. A positive `limit` applies per parent."""
    areas = read_table(spark, data_dir, "maillage")
    if level and code:
        areas = areas.filter(is_area(level, code)).union(
            hierarchy.list_children(areas, level, code, limit)
        )
    children = hierarchy.rank_children(areas)
    return children.filter(children["child_no"] <= limit) if limit > 0 else children


def area_breadcrumb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the breadcrumb for every area: region, département, then the area itself."""
    return hierarchy.build_breadcrumbs(read_table(spark, data_dir, "maillage"))


def area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas at each level, in total and with a valid centre."""
    return hierarchy.count_by_level(read_table(spark, data_dir, "maillage"))


def areas_in_viewport(
    spark: SparkSession, data_dir: str, viewports: Sequence[Viewport] = VIEWPORTS
) -> DataFrame:
    """Select the areas to draw in each map viewport."""
    return drawing.filter_areas_by_viewport(
        read_table(spark, data_dir, "maillage"), [Viewport(*box) for box in viewports]
    )


def viewport_outlines(
    spark: SparkSession,
    data_dir: str,
    viewports: Sequence[Viewport] = VIEWPORTS,
    output: str | None = None,
    saved_index: str | None = None,
) -> DataFrame:
    """Read the outlines in each viewport from a spatial index, reusing `saved_index` or building one in `output`."""
    index = ShelvedTable(
        spark,
        saved_index or output or unique_folder(spark, "map-index"),
        map_index.AREAS_PER_PARTITION,
    )
    if not saved_index:
        map_index.publish_areas(index, read_table(spark, data_dir, "maillage"))
    visible_areas = map_index.read_viewports(
        index, [Viewport(*box) for box in viewports]
    )
    return visible_areas.select(
        "viewport", "id", *AREA_KEYS, "libelle", "lat", "lon", "shape"
    )


def thin_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify detailed outlines for rendering, keeping every ring closed."""
    return drawing.simplify_outlines(spread(read_table(spark, data_dir, "maillage")))


def area_with_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 8,
    level: str = COMMUNE,
    code: str | None = None,
) -> DataFrame:
    """List every area, or the one matching `level` and `code`, with each commune's nearest neighbours in its region."""
    areas = read_table(spark, data_dir, "maillage")
    return (
        neighbours.get_area_with_neighbours(areas, level, code, k)
        if code
        else neighbours.with_neighbours(areas, k)
    )


def nearest_at_level(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List every geolocated area with its nearest neighbours at the same level, in any region."""
    return neighbours.find_nearest_at_level(read_table(spark, data_dir, "maillage"), k)


def areas_within_radius(
    spark: SparkSession, data_dir: str, radius_m: float = 10_000
) -> DataFrame:
    """List the pairs of communes whose centres lie within a radius of each other."""
    return neighbours.find_commune_pairs_within_radius(
        read_table(spark, data_dir, "maillage"), radius_m
    )


def search_areas(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = SEARCH_TERMS,
    level: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Search areas by name, best matches first."""
    return search.search(read_table(spark, data_dir, "maillage"), terms, level, limit)


def search_areas_bulk(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Search the communes for every name in the city list."""
    cities, areas = read_tables(spark, data_dir, "villes", "maillage")
    return search.search_by_terms(
        areas, cities.select(trim_whitespace("libelle").alias("term")), COMMUNE, limit
    ).drop("niveau")
