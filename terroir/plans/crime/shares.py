"""Each area's share of the offences at its level, and the choropleth maps built from those shares.

`ratio_pour_mille` is a per-mille share of the level's total, not a per-capita rate. The total
always covers the whole level, including rows whose code is null or unknown.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, parent_id
from terroir.functions.text import empty_as_null, trim_whitespace
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import with_row_number
from terroir.plans.crime.colours import build_legend, share_colour
from terroir.plans.crime.series import LATEST_YEAR, filter_stored_totals
from terroir.plans.territory.hierarchy import (
    filter_by_level,
    rank_children,
    filter_parent_areas,
)

_SHARE_COLUMNS = ["ratio_pour_mille", "value_percentage", "color"]


def compute_area_totals(offences: DataFrame, year: str | None = None) -> DataFrame:
    """Sum the stored totals into `value` per level, code and year, optionally filtered to `year`."""
    return (
        filter_stored_totals(offences, year)
        .groupBy(*AREA_KEYS, "annee")
        .agg(F.zeroifnull(F.sum("nombre")).alias("value"))
    )


def compute_level_totals(offences: DataFrame, year: str | None = None) -> DataFrame:
    """Sum the area totals into `total_niveau` per level and year."""
    return (
        compute_area_totals(offences, year)
        .groupBy("niveau", "annee")
        .agg(F.sum("value").alias("total_niveau"))
    )


def compute_area_shares(offences: DataFrame, year: str | None = None) -> DataFrame:
    """Compute the share and colour for each area and year with data, excluding levels whose total is zero."""
    level_totals = compute_level_totals(offences, year).filter(
        F.col("total_niveau") != 0
    )
    with_totals = join_lookup(
        compute_area_totals(offences, year).filter(F.col("code").isNotNull()),
        level_totals,
        ["niveau", "annee"],
    )
    return _with_share(with_totals).select(
        *AREA_KEYS, "annee", "value", "total_niveau", *_SHARE_COLUMNS
    )


def with_crime_shares(
    areas: DataFrame, offences: DataFrame, year: str = LATEST_YEAR
) -> DataFrame:
    """Add one year's totals, share and colour to any DataFrame with area keys. Areas without data get zeros."""
    with_values = join_lookup(
        areas, compute_area_totals(offences, year).drop("annee"), AREA_KEYS, "left"
    )
    with_totals = join_lookup(
        with_values,
        compute_level_totals(offences, year).drop("annee"),
        ["niveau"],
        "left",
    )
    return _with_share(with_totals.fillna(0, ["value", "total_niveau"]))


def build_choropleth(
    areas: DataFrame, offences: DataFrame, year: str = LATEST_YEAR
) -> DataFrame:
    """Return every area with its name, share and colour for the crime map."""
    return with_crime_shares(areas.select(*AREA_KEYS, "libelle"), offences, year)


def clean_code_list(requests: DataFrame, order_col: str) -> DataFrame:
    """Trim the requested codes, drop blanks and assign a `position` by `order_col`. Duplicates are kept."""
    codes = requests.select(
        order_col, empty_as_null(trim_whitespace("code")).alias("code")
    ).filter(F.col("code").isNotNull())
    return with_row_number(codes, [], [order_col], "position").select(
        "position", "code"
    )


def get_shares_for_codes(
    requests: DataFrame,
    order_col: str,
    offences: DataFrame,
    level: str,
    year: str = LATEST_YEAR,
) -> DataFrame:
    """Return the share and request position of each `code` at `level`, or no rows if the level has no offences."""
    offences = filter_by_level(offences, level)
    area_totals = compute_area_totals(offences, year).select("code", "value")
    level_total = (
        compute_level_totals(offences, year).agg(F.sum("total_niveau")).scalar()
    )
    with_values = join_lookup(
        clean_code_list(requests, order_col), area_totals, ["code"], "left"
    ).fillna(0, ["value"])
    with_totals = with_values.withColumn("total_niveau", level_total).filter(
        F.col("total_niveau") != 0
    )
    return _with_share(with_totals).select("position", "code", "value", *_SHARE_COLUMNS)


def build_drilldown(
    areas: DataFrame, offences: DataFrame, year: str = LATEST_YEAR
) -> DataFrame:
    """Build the drill-down of each region or département: its children ranked by code, or itself if it has none."""
    parent_ids = areas.select(parent_id("id", "niveau").alias("id")).distinct()
    leaf_areas = filter_parent_areas(areas).join(parent_ids, "id", "left_anti")
    drilldown = rank_children(areas).union(
        leaf_areas.select(*AREA_KEYS, F.lit(1), *AREA_KEYS, "libelle")
    )
    return with_crime_shares(drilldown, offences, year).drop("total_niveau")


def count_by_colour_band(
    areas: DataFrame, offences: DataFrame, year: str = LATEST_YEAR
) -> DataFrame:
    """Build each level's map legend: the bounds, area count and offence total of every colour band in use."""
    shares = with_crime_shares(areas.select(*AREA_KEYS), offences, year)
    band_counts = shares.groupBy("niveau", "color").agg(
        F.count("*").alias("areas"), F.sum("value").alias("offences")
    )
    return join_lookup(band_counts, build_legend(areas.sparkSession), ["color"], "left")


def _with_share(df: DataFrame) -> DataFrame:
    ratio = F.zeroifnull(F.try_divide(F.col("value") * 1000.0, "total_niveau"))
    return df.withColumn("ratio_pour_mille", ratio).withColumns(
        {
            "value_percentage": F.col("ratio_pour_mille") / 10,
            "color": share_colour("ratio_pour_mille"),
        }
    )
