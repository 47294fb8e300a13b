"""Viewport filtering and outline simplification for rendering the map in a browser."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS
from terroir.functions.geojson import parse_polygons
from terroir.plans.territory.hierarchy import with_centres

# Point counts above which a ring is downsampled to every second or every third point, respectively.
HALVE_ABOVE, THIRD_ABOVE = 100, 200


class Viewport(NamedTuple):
    """A named bounding box in degrees, with inclusive bounds."""

    viewport: str
    south: float
    north: float
    west: float
    east: float


def filter_areas_by_viewport(
    areas: DataFrame, viewports: Sequence[Viewport]
) -> DataFrame:
    """Return one row per viewport and area whose centre lies in it. Areas without a centre match every viewport."""
    return join_viewports(with_centres(areas), viewports).select(
        "viewport", *AREA_KEYS, "libelle", "lat", "lon"
    )


def join_viewports(df: DataFrame, viewports: Sequence[Viewport]) -> DataFrame:
    """Pair each row with every `viewport` that contains its `lat` and `lon`. Null coordinates match all viewports."""
    boxes = [
        F.struct(*(F.lit(value).alias(name) for name, value in box._asdict().items()))
        for box in viewports
    ]
    return (
        df.select("*", F.inline(F.array(*boxes)))
        .filter(
            "lat IS NULL OR (lat BETWEEN south AND north AND lon BETWEEN west AND east)"
        )
        .select("viewport", *df.columns)
    )


def simplify_outlines(areas: DataFrame) -> DataFrame:
    """Downsample long rings and return one row per remaining point. Every ring is preserved and closed."""
    rings = areas.select(
        "id", F.posexplode(parse_polygons("shape")).alias("polygon", "rings")
    ).select("id", "polygon", F.posexplode("rings").alias("ring", "points"))
    num_points = F.size("points")
    stride = (
        F.when(num_points > THIRD_ABOVE, 3)
        .when(num_points > HALVE_ABOVE, 2)
        .otherwise(1)
    )
    downsampled = rings.withColumn(
        "points", F.filter("points", lambda _, index: index % stride == 0)
    )

    first_point = F.get("points", 0)
    is_open = F.try_element_at("points", F.lit(-1)) != first_point
    closed_ring = F.when(is_open, F.array_append("points", first_point)).otherwise(
        F.col("points")
    )
    return downsampled.select(
        "id", "polygon", "ring", F.posexplode(closed_ring).alias("point", "position")
    ).select(
        "id",
        *(
            (F.col(name) + 1).alias(f"{name}_no")
            for name in ("polygon", "ring", "point")
        ),
        F.get("position", 0).alias("lat"),
        F.get("position", 1).alias("lon"),
    )
