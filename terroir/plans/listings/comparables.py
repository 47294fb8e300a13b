"""Estimate listing values from comparable sales in the same commune."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.numbers import is_positive
from terroir.operators.joins import join_lookup
from terroir.operators.range_medians import compute_range_medians
from terroir.plans.listings.prices import is_priced
from terroir.plans.market.prices import select_home_lots
from terroir.workspace import materialize

# Title keywords that identify each property type. The first matching type is used.
PROPERTY_TYPE_PATTERNS = {
    "Maison": "maison",
    "Appartement": "appartement|duplex|studio",
}

_MARKET_KEY = ["code_commune", "type_local"]
# Far above any recorded surface, but small enough to compute the bounds without integer overflow.
_MAX_SURFACE = 1e14


def estimate_value_from_sales(
    listings: DataFrame,
    raw_sales: DataFrame,
    year: int,
    tolerance: float = 0.2,
    min_sales: int = 5,
) -> DataFrame:
    """Return the `comparables` count and estimated value of every priced listing with a positive surface.

    Comparables are residential lots sold in `year` with the same commune and property type, whose surface is within
    the relative `tolerance` of the listing's. Their exact median price `sold_m2`, the `estimate` and the `asking_ratio`
    are null if there are fewer than `min_sales` comparables. A null code or type matches nothing.
    """
    property_type = F.coalesce(
        *(
            F.when(F.lower("titre").rlike(pattern), name)
            for name, pattern in PROPERTY_TYPE_PATTERNS.items()
        )
    )
    priced = listings.filter(is_priced() & is_positive("surface")).withColumn(
        "type_local", property_type
    )
    priced = materialize(
        priced.select(
            "annonce_id",
            *_MARKET_KEY,
            "surface",
            "prix_m2",
            *_surface_bounds(tolerance),
        )
    )

    sales_in_year = raw_sales.filter(
        F.col("date_mutation").between(f"{year}-01-01", f"{year}-12-31")
    )
    lots = select_home_lots(sales_in_year.dropna(subset=["code_commune"]))
    medians = compute_range_medians(
        priced, lots, _MARKET_KEY, "surface_bati", "price_m2", "lot"
    )
    sold_m2 = F.when(F.col("size") >= min_sales, F.col("median"))
    return join_lookup(priced, medians, [*_MARKET_KEY, "low", "high"], "left").select(
        "annonce_id",
        *_MARKET_KEY,
        F.zeroifnull("size").alias("comparables"),
        sold_m2.alias("sold_m2"),
        (sold_m2 * F.col("surface")).alias("estimate"),
        (F.col("prix_m2") / sold_m2).alias("asking_ratio"),
    )


def _surface_bounds(tolerance: float) -> list[Column]:
    """Return the min and max integer surface within `tolerance`.

    The tolerance is converted to a fraction to avoid floating-point error, so 20% of 55 is exactly 11.
    """
    numerator, denominator = (
        Fraction(tolerance).limit_denominator(1000).as_integer_ratio()
    )
    surface = f"least(surface, {_MAX_SURFACE}D)"
    return [
        F.expr(
            f"(ceil({denominator - numerator} * {surface}) + {denominator - 1}) DIV {denominator} AS low"
        ),
        F.expr(
            f"floor({denominator + numerator} * {surface}) DIV {denominator} AS high"
        ),
    ]
