"""Scorecard of price, sentiment, crime, tax and amenity metrics for every commune."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import departement_id
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import with_preceding_sum
from terroir.plans.crime.series import LATEST_YEAR, sum_offences_by_commune
from terroir.plans.listings.prices import compute_asking_medians
from terroir.plans.market.charts import get_distinct_tax_amounts
from terroir.plans.reviews.labels import POLAR_LABELS, POSITIVE
from terroir.plans.reviews.store import deduplicate_by_latest_index
from terroir.plans.territory.hierarchy import communes
from terroir.workspace import materialize


def build_scorecard(
    areas: DataFrame,
    listings: DataFrame,
    documents: DataFrame,
    offences: DataFrame,
    tax: DataFrame,
    amenities: DataFrame,
    year: str = LATEST_YEAR,
) -> DataFrame:
    """Return one row per commune, ranked by descending median asking price within its département.

    Where data is missing, the listing, review and amenity counts are zero and the other metrics are null.
    """
    sentiment = F.col("sentiment")
    positive_share = F.try_divide(
        F.count_if(sentiment == POSITIVE), F.count_if(sentiment.isin(*POLAR_LABELS))
    )
    review_stats = (
        deduplicate_by_latest_index(documents)
        .groupBy("code_commune")
        .agg(F.count("*"), positive_share)
    )
    tax_amounts = get_distinct_tax_amounts(
        communes(tax).filter(F.col("exercice") == str(year))
    )
    metric_dfs = [
        compute_asking_medians(listings).toDF("code", "listings", "median_prix_m2"),
        review_stats.toDF("code", "reviews", "positive_share"),
        sum_offences_by_commune(offences, year),
        tax_amounts.groupBy("code").agg(F.avg("somme").alias("tax")),
        amenities.groupBy("code_commune").count().toDF("code", "amenities"),
    ]
    scorecards = communes(areas).select(
        "code", "libelle", departement_id("id").alias("departement")
    )
    for metric_df in metric_dfs:
        scorecards = scorecards.join(metric_df, "code", "left")
    ranked = _with_price_rank(
        materialize(scorecards.fillna(0, ["listings", "reviews", "amenities"]))
    )
    price_columns = ["listings", "median_prix_m2", "price_rank"]
    return ranked.select(
        "code",
        "libelle",
        *price_columns,
        "reviews",
        "positive_share",
        "offences",
        "tax",
        "amenities"
    )


def _with_price_rank(scorecards: DataFrame) -> DataFrame:
    join_keys = ["departement", "median_prix_m2"]
    price_counts = (
        scorecards.dropna(subset=["median_prix_m2"]).groupBy(*join_keys).count()
    )
    ranks = with_preceding_sum(
        price_counts,
        ["departement"],
        [-F.col("median_prix_m2"), "count"],
        "count",
        "dearer",
    )
    return join_lookup(
        scorecards,
        ranks.select(*join_keys, (F.col("dearer") + 1).cast("int").alias("price_rank")),
        join_keys,
        "left",
    )
