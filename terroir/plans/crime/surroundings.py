"""Spatial crime analysis: nearest-neighbour rate comparison and hotspot clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.numbers import nan_as_null
from terroir.operators.joins import join_lookup
from terroir.operators.proximity import cluster_by_proximity
from terroir.plans.crime.series import (
    LATEST_YEAR,
    sum_offences_by_commune,
    filter_stored_totals,
)
from terroir.plans.territory.hierarchy import communes, filter_geolocated
from terroir.plans.territory.neighbours import find_nearest_in_region


def compare_neighbour_rates(
    areas: DataFrame, offences: DataFrame, year: str = LATEST_YEAR, k: int = 8
) -> DataFrame:
    """Compare each geolocated commune's offence rate with the mean of its `k` nearest neighbours in the region."""
    totals = filter_stored_totals(communes(offences), year)
    rates = totals.groupBy("code").agg(
        F.sum(nan_as_null("taux_pour_mille")).alias("rate")
    )
    neighbour_stats = (
        join_lookup(
            find_nearest_in_region(areas, k),
            rates.toDF("neighbour_code", "rate"),
            ["neighbour_code"],
        )
        .groupBy("code")
        .agg(
            F.count("rate").cast("int").alias("rated_neighbours"),
            F.avg("rate").alias("neighbour_rate"),
        )
    )
    joined = join_lookup(
        filter_geolocated(communes(areas)).select("code"), rates, ["code"], "left"
    ).join(neighbour_stats, "code", "left")
    return joined.fillna(0, ["rated_neighbours"]).withColumn(
        "relative_rate", F.try_divide("rate", "neighbour_rate")
    )


def find_hotspots(
    areas: DataFrame,
    offences: DataFrame,
    year: str = LATEST_YEAR,
    min_offences: int = 75,
    radius_m: float = 10_000,
) -> DataFrame:
    """Cluster communes with at least `min_offences`, transitively linking those at most `radius_m` apart.

    Each hotspot is identified by its smallest commune code.
    """
    joined = filter_geolocated(communes(areas)).join(
        sum_offences_by_commune(offences, year), "code", "left"
    )
    points = joined.select(
        "code", F.zeroifnull("offences").alias("offences"), "lat", "lon"
    )
    members = cluster_by_proximity(
        points.filter(F.col("offences") >= min_offences), radius_m
    )
    clusters = members.groupBy("cluster").agg(
        F.min("code").alias("cluster_code"),
        F.count("*").alias("cluster_size"),
        F.sum("offences").alias("cluster_offences"),
    )
    return join_lookup(members, clusters, ["cluster"]).drop("cluster", "lat", "lon")
