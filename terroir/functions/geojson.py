"""Parsers for area centres and boundaries stored as JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName, column

_NUMBER_PATTERN = r"\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*"
_PAIR_PATTERN = rf"\[{_NUMBER_PATTERN},{_NUMBER_PATTERN}\]"
_RINGS_TYPE = "array<array<array<double>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse a JSON object, wrapping it in an array because Spark otherwise ignores content after the first value."""
    return F.get(
        F.from_json(
            F.concat(F.lit("["), text, F.lit("]")),
            f"array<struct<{fields_ddl}>>",
            _STRICT_JSON_OPTIONS,
        ),
        0,
    )


def parse_centre(centre: ColumnOrName) -> Column:
    """Parse a centre into a [lat, lon] array, with null elements if the format is unsupported.

    Supported formats are `{"coordinates": [[lat, lon]]}`, `{"coordinates": [lon, lat]}`, `{"x": lon, "y": lat}` and
    `[lat, lon]`. The first three are normalised to the last.
    """
    centre = column(centre)
    coordinates = _parse_json_object(centre, "coordinates: string")["coordinates"]
    from_coordinates = F.regexp_replace(
        F.regexp_replace(coordinates, rf"\A{_PAIR_PATTERN}\z", "[$2,$1]"),
        r"\A\[(\[.*\])\]\z",
        "$1",
    )
    from_xy = F.translate(
        _parse_json_object(centre, "y: double, x: double").cast("string"), "{}", "[]"
    )
    lat_lon_json = (
        F.when(centre.rlike(r"\A\s*\["), centre)
        .when(centre.rlike(r'"coordinates"\s*:\s*\['), from_coordinates)
        .otherwise(from_xy)
    )
    pair = F.regexp_extract(
        lat_lon_json, rf"\A\s*\[({_NUMBER_PATTERN},{_NUMBER_PATTERN})\]\s*\z", 1
    )
    return F.split(pair, ",").try_cast("array<double>")


def parse_polygons(geometry: ColumnOrName) -> Column:
    """Parse a geometry into polygons made of [lat, lon] rings; null unless it is a valid Polygon or MultiPolygon."""
    geometry_type = _parse_json_object(geometry, "type: string")["type"]
    polygon = _parse_json_object(geometry, f"coordinates: {_RINGS_TYPE}")["coordinates"]
    multipolygon = _parse_json_object(geometry, f"coordinates: array<{_RINGS_TYPE}>")[
        "coordinates"
    ]
    return F.when(geometry_type == "Polygon", F.array(polygon)).when(
        geometry_type == "MultiPolygon", multipolygon
    )
