"""Point-in-polygon join that treats degrees of latitude and longitude as planar coordinates.

Each polygon is indexed by the few grid cells its bounding box overlaps, at a resolution matching its size. Points are
joined on their cell at each resolution in use. An eastward ray from a point can only cross edges at the same latitude,
so edges are bucketed into latitude bands, and a point inside the bounding box is tested only against its band's edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.evaluation import with_column_once
from terroir.workspace import materialize, materialize_with_metrics

_CELL = ["_side", "_row", "_column"]
_BOX = {
    "_south": "greatest(array_min(get(rings, 0).lat), -90)",
    "_north": "least(array_max(get(rings, 0).lat), 90)",
    "_west": "greatest(array_min(get(rings, 0).lon), -180)",
    "_east": "least(array_max(get(rings, 0).lon), 180)",
}
# Cell size is a power of four, starting at about 100 metres, which gives at most eleven grid resolutions.
_SIDE = "pow(4, ceil(log(4, greatest(_north - _south, _east - _west, 0.0005D))))"
_EDGES = """transform(rings, (ring, number) -> transform(ring, (point, i) -> struct(
    number AS ring, get(point, 0) AS lat, get(point, 1) AS lon,
    get(ring[(i + 1) % size(ring)], 0) AS next_lat, get(ring[(i + 1) % size(ring)], 1) AS next_lon)))"""
# Twice the mean latitude span of an edge, so an edge falls in about 1.5 bands regardless of the polygon's shape.
_BAND_HEIGHT = """greatest(1e-9D, least(180D,
    2 * aggregate(_edges, 0D, (rise, edge) -> rise + zeroifnull(abs(edge.next_lat - edge.lat))) / size(_edges)))"""
# The ring index of each edge crossed by an eastward ray from the point, in ascending order.
_CROSSED = """filter(_edges, edge ->
    (edge.lat > lat) != (edge.next_lat > lat)
    AND lon < edge.lon + try_divide((lat - edge.lat) * (edge.next_lon - edge.lon), edge.next_lat - edge.lat)).ring"""
# Even-odd rule: after one crossing of the exterior ring, the remaining crossings must pair up within each ring.
_IS_COVERED = """get(_crossed, 0) = 0
    AND size(filter(_crossed, (ring, i) -> i % 2 = 1 AND NOT get(_crossed, i + 1) <=> ring)) = 0"""


def points_in_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each point (`lat`, `lon`) to every polygon that contains it, keeping all polygon columns except `rings`.

    `rings` are open or closed lists of [lat, lon]. The first is the exterior ring and the rest are holes. Containment
    follows the even-odd rule. A point exactly on an edge may or may not match.
    """
    with_edges = polygons.filter("array_size(get(rings, 0)) >= 3").withColumn(
        "rings", F.expr(_EDGES)
    )
    with_bbox = with_edges.withColumns(
        {
            name: F.expr(expr)
            for name, expr in {**_BOX, "_edges": "flatten(rings)"}.items()
        }
    )
    index_columns = {
        "_side": F.expr(_SIDE),
        "_height": F.expr(_BAND_HEIGHT),
        "_polygon": F.monotonically_increasing_id(),
    }
    prepared, metrics = materialize_with_metrics(
        with_bbox.drop("rings").withColumns(index_columns), sides=F.collect_set("_side")
    )
    prepared = prepared.filter("_south <= _north AND _west <= _east")

    polygon_cells = prepared.drop("_edges")
    for index, low, high in [
        ("_row", "_south", "_north"),
        ("_column", "_west", "_east"),
    ]:
        polygon_cells = polygon_cells.withColumn(
            index,
            F.expr(f"explode(sequence(floor({low} / _side), floor({high} / _side)))"),
        )
    point_cells = points.withColumn(
        "_side", F.explode(F.lit(list(metrics["sides"])).cast("array<double>"))
    )
    point_cells = point_cells.withColumns(
        {"_row": F.expr("floor(lat / _side)"), "_column": F.expr("floor(lon / _side)")}
    )
    candidates = point_cells.join(polygon_cells, _CELL).filter(
        "lat BETWEEN _south AND _north AND lon BETWEEN _west AND _east"
    )

    with_bands = candidates.withColumn("_band", F.expr("floor(lat / _height)")).join(
        _bands(prepared), ["_polygon", "_band"]
    )
    matches = with_column_once(with_bands, "_crossed", F.expr(_CROSSED)).filter(
        _IS_COVERED
    )
    return matches.select(*points.columns, *polygons.drop("rings").columns)


def _bands(polygons: DataFrame) -> DataFrame:
    """Collect `_edges` per `_polygon` and `_band`, sorted by ring. Skips horizontal edges, which never cross a ray."""
    edges = polygons.select(
        "_polygon", "_height", "_south", "_north", F.explode("_edges").alias("edge")
    )
    min_lat = "greatest(least(edge.lat, edge.next_lat), _south)"
    max_lat = "least(greatest(edge.lat, edge.next_lat), _north)"
    band_index = F.expr(
        f"explode(sequence(floor({min_lat} / _height), floor({max_lat} / _height)))"
    )
    bucketed = edges.filter(
        f"edge.lat != edge.next_lat AND {min_lat} <= {max_lat}"
    ).withColumn("_band", band_index)
    return materialize(
        bucketed.groupBy("_polygon", "_band").agg(
            F.sort_array(F.collect_list("edge")).alias("_edges")
        )
    )
