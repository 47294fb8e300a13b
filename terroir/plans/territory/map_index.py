"""A spatial index of areas, so that viewport queries scan only the relevant partitions.

Centres are parsed once, and areas are partitioned by Z-order. The curve is discontinuous, so a single bounding box per
partition could span half the globe. The catalogue instead stores one bounding box per partition and coarse grid cell.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.operators.z_order import with_z_order
from terroir.plans.territory.drawing import Viewport, join_viewports
from terroir.plans.territory.hierarchy import with_centres
from terroir.sources.shelves import ShelvedTable

# Outlines are large, so a partition holds fewer rows than usual.
AREAS_PER_PARTITION = 50_000

# Bits per axis: Z-order cells are about 20 m high, and catalogue cells about 80 km.
_CURVE_BITS, _CATALOGUE_BITS = 20, 8


def publish_areas(index: ShelvedTable, areas: DataFrame) -> None:
    """Write the areas with all their columns plus `lat` and `lon`. Areas without a valid centre are stored together."""

    def cell_index(coordinate_col: str, max_degrees: int) -> Column:
        return F.floor(
            (F.col(coordinate_col) + max_degrees)
            / (2 * max_degrees)
            * (2**_CURVE_BITS - 1)
        )

    def compute_bounding_boxes(partitioned: DataFrame) -> DataFrame:
        coarse_cell = F.shiftright(
            "z_order", 2 * (_CURVE_BITS - _CATALOGUE_BITS)
        ).alias("cell")
        agg_exprs = [
            "min(lat) AS south",
            "max(lat) AS north",
            "min(lon) AS west",
            "max(lon) AS east",
            "count(*) AS areas",
        ]
        return partitioned.groupBy("shelf", coarse_cell).agg(*map(F.expr, agg_exprs))

    z_indexed = with_z_order(
        with_centres(areas),
        cell_index("lon", 180),
        cell_index("lat", 90),
        _CURVE_BITS,
        "z_order",
    )
    index.publish(z_indexed, ["z_order"], compute_bounding_boxes)


def read_viewports(index: ShelvedTable, viewports: Sequence[Viewport]) -> DataFrame:
    """Return one row per `viewport` and indexed area whose centre lies in it or is null."""

    def intersects_any_viewport(south: str, north: str, west: str, east: str) -> Column:
        overlaps = (
            ((F.col(south) <= box.north) & (F.col(north) >= box.south))
            & ((F.col(west) <= box.east) & (F.col(east) >= box.west))
            for box in viewports
        )
        return reduce(or_, overlaps, F.isnull(south))

    candidates = index.shelves_where(
        intersects_any_viewport("south", "north", "west", "east")
    )
    return join_viewports(
        candidates.filter(intersects_any_viewport("lat", "lat", "lon", "lon")).drop(
            "z_order"
        ),
        viewports,
    )
