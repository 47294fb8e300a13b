"""Track a property across listings. The listing id hashes the price, so each price change looks like a new property."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.dates import utc_date
from terroir.functions.numbers import is_positive
from terroir.operators.components import connected_components
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import with_previous_row


def _filter_comparable(listings: DataFrame) -> DataFrame:
    return listings.dropna(subset=["code_commune", "ville"]).filter(
        is_positive("prix") & is_positive("surface")
    )


def detect_price_changes(listings: DataFrame) -> DataFrame:
    """Compare each listing's price with the previous listing that has the same location, surface, rooms and title."""
    property_key = ["code_commune", "ville", "surface", "pieces", "titre"]
    time_order = ["created_at", "annonce_id"]
    lagged = with_previous_row(
        _filter_comparable(listings),
        property_key,
        time_order,
        fields=[*time_order, "prix"],
    )
    previous_price = F.col("previous.prix")
    return lagged.filter(F.col("previous").isNotNull()).select(
        "annonce_id",
        F.col("previous.annonce_id").alias("previous_id"),
        "code_commune",
        "prix",
        previous_price.alias("previous_prix"),
        ((F.col("prix") - previous_price) * 100 / previous_price).alias("change_pct"),
        F.datediff(utc_date("created_at"), utc_date("previous.created_at")).alias(
            "days_between"
        ),
    )


def group_relistings(listings: DataFrame) -> DataFrame:
    """Assign each listing to a group of probable relistings of one property, identified by its smallest id.

    Listings with the same location and room count match if their surfaces, rounded down, differ by at most one
    square metre and the lower price is at least 95% of the higher. Groups are the connected components of matches.
    """
    components = connected_components(
        _build_relisting_edges(listings)
    ).withColumnRenamed("node", "annonce_id")
    members = listings.select("annonce_id", "created_at").join(
        components, "annonce_id", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "annonce_id"))
    groups = members.groupBy("component").agg(
        F.min("annonce_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min("created_at").alias("first_listed"),
    )
    return join_lookup(members, groups, ["component"]).drop("component", "created_at")


def _build_relisting_edges(listings: DataFrame) -> DataFrame:
    """Build at most two edges per listing, yielding the same connected components as all matching pairs would.

    A band covers two consecutive integer surfaces, so every matching pair shares a band. Within a band only price
    matters, and any listing priced between two matching listings matches both. Edges between
    adjacent rows in price order are therefore sufficient.
    """
    floored_m2 = F.col("surface") - F.col("surface") % 1
    candidates = _filter_comparable(listings).dropna(subset=["pieces"])
    banded = candidates.withColumn(
        "band", F.explode(F.array(floored_m2 - 1, floored_m2))
    )
    price_order = ["prix", "annonce_id"]
    lagged = with_previous_row(
        banded,
        ["code_commune", "ville", "pieces", "band"],
        price_order,
        fields=price_order,
    )
    matches = lagged.filter(F.col("previous.prix") * 20 >= F.col("prix") * 19)
    return matches.selectExpr("previous.annonce_id AS src", "annonce_id AS dst")
