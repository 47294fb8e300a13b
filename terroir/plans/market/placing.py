"""Validate each sale's declared commune against the commune boundaries that contain its coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.geo import is_valid_coordinate
from terroir.functions.geojson import parse_polygons
from terroir.operators.containment import points_in_polygons
from terroir.operators.evaluation import spread
from terroir.operators.joins import join_lookup
from terroir.plans.territory.hierarchy import communes


def locate_sales_by_boundary(raw_sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Match sales to commune boundaries with a point-in-polygon join.

    Returns one row per distinct sale, declared code and valid position. `communes` counts the matching communes.
    `status` is `confirmed` if the declared commune matches, `elsewhere` if only others do, and `outside` if none do.
    `located_code` is the declared code when confirmed, otherwise the lowest matching code.

    Boundaries may overlap or leave gaps. Unparseable boundaries match nothing.
    """
    sales = raw_sales.selectExpr(
        "id_mutation", "code_commune", "latitude AS lat", "longitude AS lon"
    )
    sales = sales.filter(is_valid_coordinate("lat", "lon"))
    boundaries = spread(communes(areas)).select(
        "code", F.explode(parse_polygons("shape")).alias("rings")
    )
    matches = points_in_polygons(
        spread(sales.select("lat", "lon").distinct()), boundaries
    )
    codes_by_point = matches.groupBy("lat", "lon").agg(
        F.collect_set("code").alias("codes")
    )
    is_confirmed = F.array_contains("codes", F.col("code_commune"))
    return join_lookup(sales.distinct(), codes_by_point, ["lat", "lon"], "left").select(
        "id_mutation",
        "code_commune",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.zeroifnull(F.array_size("codes")).cast("long").alias("communes"),
        F.when(is_confirmed, F.col("code_commune"))
        .otherwise(F.array_min("codes"))
        .alias("located_code"),
        F.when(is_confirmed, "confirmed")
        .when(F.isnull("codes"), "outside")
        .otherwise("elsewhere")
        .alias("status"),
    )
