"""Asking prices per square metre: summary statistics, outliers, and comparison with sale prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS
from terroir.functions.numbers import is_positive
from terroir.operators.joins import join_lookup
from terroir.operators.quantiles import medians, compute_quartiles
from terroir.plans.market.prices import compute_sold_medians
from terroir.plans.territory.hierarchy import (
    expand_to_all_levels,
    build_commune_hierarchy,
)
from terroir.workspace import materialize

# Title keyword that identifies rentals, whose price is a rent rather than a sale price.
RENTAL_KEYWORD = "louer"


def is_priced() -> Column:
    """Return whether a listing is for sale and has a valid price per square metre."""
    return is_positive("prix_m2") & (
        F.col("titre").isNull() | ~F.col("titre").rlike(f"(?i){RENTAL_KEYWORD}")
    )


def _materialize_priced_listings(listings: DataFrame) -> DataFrame:
    """Materialize the required columns of priced listings, since exact quantiles scan their input several times."""
    priced = listings.filter(is_priced() & F.col("code_commune").isNotNull())
    return materialize(priced.select("annonce_id", "code_commune", "prix_m2"))


def compute_asking_medians(listings: DataFrame) -> DataFrame:
    """Compute the priced listing count (`listings`) and exact median price (`asking_m2`) per `code_commune`."""
    priced = _materialize_priced_listings(listings)
    return medians(priced, ["code_commune"], "prix_m2", "annonce_id").toDF(
        "code_commune", "listings", "asking_m2"
    )


def compute_price_stats(listings: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the minimum, mean, exact median and maximum price per area, directly from listings at every level."""
    area_listings = expand_to_all_levels(
        _materialize_priced_listings(listings), build_commune_hierarchy(areas)
    )
    aggregates = area_listings.groupBy(*AREA_KEYS).agg(
        F.min("prix_m2").alias("min"),
        F.avg("prix_m2").alias("mean"),
        F.max("prix_m2").alias("max"),
    )
    stat_columns = [
        F.col(name).alias(f"{name}_prix_m2")
        for name in ("min", "mean", "median", "max")
    ]
    stats = medians(area_listings, AREA_KEYS, "prix_m2", "annonce_id").join(
        aggregates, AREA_KEYS
    )
    return stats.select(*AREA_KEYS, F.col("size").alias("listings"), *stat_columns)


def find_price_outliers(
    listings: DataFrame, min_listings: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return listings priced more than `iqr_multiplier` interquartile ranges outside their commune's quartiles."""
    priced = _materialize_priced_listings(listings)
    quartiles = compute_quartiles(
        priced, ["code_commune"], "prix_m2", "annonce_id"
    ).filter(F.col("size") >= min_listings)
    price = F.col("prix_m2")
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    side = F.when(price < F.col("q1") - margin, "low").when(
        price > F.col("q3") + margin, "high"
    )
    outliers = (
        join_lookup(priced, quartiles, ["code_commune"])
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )
    return outliers.select("annonce_id", "code_commune", "prix_m2", "q1", "q3", "side")


def compare_asking_to_sold(
    listings: DataFrame, raw_sales: DataFrame, year: int, min_samples: int = 5
) -> DataFrame:
    """Compute the ratio of median asking price to median sale price in `year`, per commune.

    Communes with fewer than `min_samples` listings or sold lots are excluded.
    """
    sales = raw_sales.filter(
        F.col("date_mutation").between(f"{year}-01-01", f"{year}-12-31")
    )
    return (
        compute_asking_medians(listings)
        .join(compute_sold_medians(sales), "code_commune")
        .filter((F.col("listings") >= min_samples) & (F.col("lots") >= min_samples))
        .select("code_commune", "listings", "lots", "asking_m2", "sold_m2")
        .withColumn("asking_ratio", F.col("asking_m2") / F.col("sold_m2"))
    )
