"""Roll up commune detail rows into an offence table covering all three levels, including the `all` totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, COMMUNE, DEPARTEMENT, REGION
from terroir.functions.numbers import is_finite
from terroir.plans.crime.series import TOTAL_UNIT
from terroir.plans.territory.hierarchy import communes
from terroir.workspace import materialize

_CATEGORY_KEY = ["unite_de_compte", "indicateur"]
_METRIC_COLUMNS = ["nombre", "communes", "taux_pour_mille"]


def roll_up_offences(offences: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Sum valid commune detail rows by area, year, unit and indicator, and add totals under the unit `all`.

    Stored totals and higher-level rows are ignored, duplicates are all counted, and null counts are treated as 0.
    Totals have a null indicator, which detail rows may also have. `communes` is the number of communes with data.
    Rates cannot be combined across communes without populations, so only a commune has one: the sum of its finite rates.
    """
    per_commune = materialize(
        _aggregate_by_code(offences).join(
            hierarchy, _commune_join_condition(), "left_semi"
        )
    )
    columns = [*AREA_KEYS, "annee", *_CATEGORY_KEY, *_METRIC_COLUMNS]
    return per_commune.unionByName(
        _aggregate_by_ancestor(per_commune, hierarchy), allowMissingColumns=True
    ).select(*columns)


def find_invalid_detail(offences: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the full commune detail rows rejected by `roll_up_offences`, with the first applicable `reason`."""
    reason = F.when(F.isnull("annee"), "no_year").when(
        F.isnull("unite_de_compte"), "no_unit"
    )
    joined = _filter_commune_detail(offences).join(
        hierarchy, _commune_join_condition(), "left"
    )
    with_reason = joined.withColumn(
        "reason", reason.when(F.isnull("code_commune"), "unknown_commune")
    )
    return with_reason.filter("reason IS NOT NULL").select(*offences.columns, "reason")


def write_offences(offences: DataFrame, path: str) -> None:
    """Write a new Parquet table, sorted to cluster the rows each map reads (one level, year and unit)."""
    materialize(offences).orderBy("annee", "unite_de_compte", *AREA_KEYS).write.parquet(
        path
    )


def _filter_commune_detail(offences: DataFrame) -> DataFrame:
    return communes(offences).filter(~F.col("unite_de_compte").eqNullSafe(TOTAL_UNIT))


def _commune_join_condition() -> Column:
    return F.col("code") == F.col("code_commune")


def _aggregate_by_code(offences: DataFrame) -> DataFrame:
    """Aggregate detail rows per commune before any join, so map-side aggregation absorbs skew from large communes."""
    valid_detail = _filter_commune_detail(offences).dropna(
        subset=["annee", "unite_de_compte"]
    )
    total_keys = ["code", "annee"]
    category_keys = ["code", "annee", *_CATEGORY_KEY]
    aggregated = valid_detail.groupingSets(
        [category_keys, total_keys], *category_keys
    ).agg(
        (F.grouping_id() != 0).alias("is_total"),
        F.zeroifnull(F.sum("nombre")).alias("nombre"),
        F.sum(F.when(is_finite("taux_pour_mille"), F.col("taux_pour_mille"))).alias(
            "taux_pour_mille"
        ),
    )
    unit = F.when(F.col("is_total"), TOTAL_UNIT).otherwise(F.col("unite_de_compte"))
    derived_columns = {
        "niveau": F.lit(COMMUNE),
        "unite_de_compte": unit,
        "communes": F.lit(1).cast("long"),
    }
    return aggregated.withColumns(derived_columns).drop("is_total")


def _aggregate_by_ancestor(per_commune: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Aggregate to each ancestor level. Each commune has one row per group, so no distinct count is needed."""
    series_keys = ["annee", *_CATEGORY_KEY]
    ancestor_keys = ["departement_code", "region_code"]
    joined = per_commune.join(hierarchy, _commune_join_condition())
    aggregated = joined.groupingSets(
        [[key, *series_keys] for key in ancestor_keys], *ancestor_keys, *series_keys
    ).agg(
        F.when(F.grouping("region_code") == 1, DEPARTEMENT)
        .otherwise(REGION)
        .alias("niveau"),
        F.sum("nombre").alias("nombre"),
        F.count("*").alias("communes"),
    )
    return aggregated.withColumn("code", F.coalesce(*ancestor_keys)).filter(
        "code IS NOT NULL"
    )
