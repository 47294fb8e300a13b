"""The categories (`filtre`) and periods (`annee`) that each area's charts can be filtered by."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, COMMUNE
from terroir.functions.dates import format_iso_date
from terroir.plans.amenities.catalogue import filter_geolocated
from terroir.plans.market.charts import ALL_KINDS, normalize_tax_levels

CATEGORY, PERIOD = "filtre", "annee"

_FACET_KEY = ["dataset", *AREA_KEYS, "facet"]


def build_chart_facets(
    offences: DataFrame, sales: DataFrame, tax: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Return the distinct values per dataset, area and facet, numbered in sort order; for sales, `all` comes first.

    Values are deduplicated before numbering, so each window partition holds only the filter options rather than all
    of an area's fact rows.
    """
    amenities = filter_geolocated(amenities).withColumns(
        {"niveau": F.lit(COMMUNE), "code": F.col("code_commune")}
    )
    sale_categories = [
        (CATEGORY, F.lit(ALL_KINDS)),
        (CATEGORY, F.col("nature_mutation")),
    ]
    datasets = [
        _unpivot_facets(
            offences,
            "crime",
            [(CATEGORY, F.col("unite_de_compte")), (PERIOD, F.col("annee"))],
        ),
        _unpivot_facets(
            sales,
            "sales",
            [*sale_categories, (PERIOD, format_iso_date("date_mutation"))],
        ),
        _unpivot_facets(
            normalize_tax_levels(tax), "tax", [(PERIOD, F.col("exercice"))]
        ),
        _unpivot_facets(amenities, "amenities", [(CATEGORY, F.col("typequ"))]),
    ]
    is_all_sales = (F.col("dataset") == "sales") & (F.col("facet_value") == ALL_KINDS)
    position = F.row_number().over(
        Window.partitionBy(*_FACET_KEY).orderBy(~is_all_sales, "facet_value")
    )
    distinct_values = reduce(DataFrame.union, datasets).dropna().distinct()
    return distinct_values.select(
        *_FACET_KEY, position.alias("position"), "facet_value"
    )


def _unpivot_facets(
    df: DataFrame, dataset: str, facets: list[tuple[str, Column]]
) -> DataFrame:
    pairs = [
        F.struct(F.lit(facet).alias("facet"), value.alias("facet_value"))
        for facet, value in facets
    ]
    return df.select(
        F.lit(dataset).alias("dataset"), *AREA_KEYS, F.inline(F.array(*pairs))
    )
