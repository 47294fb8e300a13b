"""Statistics on home sale prices per square metre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.codes import (
    AREA_KEYS,
    departement_code_from_commune,
    explode_scopes,
)
from terroir.operators.quantiles import medians
from terroir.plans.territory.hierarchy import (
    expand_to_all_levels,
    build_commune_hierarchy,
)
from terroir.workspace import materialize

HOME_TYPES = ("Maison", "Appartement")
DECILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def select_home_lots(raw_sales: DataFrame) -> DataFrame:
    """Return distinct house and flat lots with a positive price and surface, adding `price_m2` and a `lot` hash."""
    price = F.col("valeur_fonciere")
    surface = F.col("surface_bati")
    homes = raw_sales.filter(
        F.col("type_local").isin(*HOME_TYPES) & (price > 0) & (surface > 0)
    )
    return homes.distinct().withColumns(
        {"price_m2": price.cast("double") / surface, "lot": F.xxhash64(*homes.columns)}
    )


def compute_sold_medians(raw_sales: DataFrame) -> DataFrame:
    """Compute the home lot count (`lots`) and exact median price per square metre (`sold_m2`) by `code_commune`."""
    lots = materialize(
        select_home_lots(raw_sales)
        .dropna(subset=["code_commune"])
        .select("code_commune", "price_m2", "lot")
    )
    return medians(lots, ["code_commune"], "price_m2", "lot").toDF(
        "code_commune", "lots", "sold_m2"
    )


def compute_quarterly_trend(raw_sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the exact median price and its year-over-year ratio per area, property type and quarter."""
    dated_lots = select_home_lots(raw_sales).dropna(subset=["date_mutation"])
    lots = dated_lots.withColumn("quarter", F.trunc("date_mutation", "quarter"))
    lots = materialize(
        lots.select("code_commune", "type_local", "quarter", "price_m2", "lot")
    )
    area_lots = expand_to_all_levels(lots, build_commune_hierarchy(areas))
    series_keys = [*AREA_KEYS, "type_local"]
    quarterly_medians = medians(
        area_lots, [*series_keys, "quarter"], "price_m2", "lot"
    ).toDF(*series_keys, "quarter", "lots", "median_m2")
    prior_year_window = (
        Window.partitionBy(*series_keys, F.month("quarter"))
        .orderBy(F.year("quarter"))
        .rangeBetween(-1, -1)
    )
    return quarterly_medians.withColumn(
        "year_ratio", F.col("median_m2") / F.max("median_m2").over(prior_year_window)
    )


def estimate_price_quantiles(
    raw_sales: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per property type, by département and overall.

    Each estimate is an observed price whose rank is off by at most `rank_error` times the number of lots.
    """
    quantiles = F.percentile_approx(
        "price_m2", list(DECILES.values()), round(1 / rank_error)
    )
    return (
        select_home_lots(raw_sales)
        .withColumn(
            "scope", explode_scopes(departement_code_from_commune("code_commune"))
        )
        .groupBy("scope", "type_local")
        .agg(
            F.count("*").alias("lots"),
            *(quantiles[i].alias(name) for i, name in enumerate(DECILES))
        )
    )
