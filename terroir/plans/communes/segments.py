"""Cluster communes by size, crime and price to suggest comparable places."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.plans.crime.series import LATEST_YEAR, sum_offences_by_commune
from terroir.plans.market.prices import compute_sold_medians
from terroir.plans.territory.hierarchy import communes
from terroir.workspace import materialize_with_metrics

FEATURE_COLUMNS = ["amenities", "listings", "offences", "sold_m2"]

_MAX_ITERATIONS = 60
# K-means has converged once the centroids move less than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def build_commune_features(
    areas: DataFrame,
    amenities: DataFrame,
    listings: DataFrame,
    offences: DataFrame,
    raw_sales: DataFrame,
    year: str = LATEST_YEAR,
) -> DataFrame:
    """Compute the `FEATURE_COLUMNS` for every commune with at least one home sale."""
    sold_medians = compute_sold_medians(raw_sales).withColumnRenamed(
        "code_commune", "code"
    )
    return (
        sold_medians.join(communes(areas), "code", "left_semi")
        .join(
            amenities.groupBy("code_commune").count().toDF("code", "amenities"),
            "code",
            "left",
        )
        .join(
            listings.groupBy("code_commune").count().toDF("code", "listings"),
            "code",
            "left",
        )
        .join(sum_offences_by_commune(offences, year), "code", "left")
        .select("code", *FEATURE_COLUMNS)
        .fillna(0)
    )


def with_segments(
    features: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Add a `segment` column by running k-means on the log-transformed, standardised features.

    Segments are numbered from 1 in ascending order of their centroid's amenity count, from villages up to cities.
    """
    log_features = {
        name: F.log1p(F.greatest(name, F.lit(0))) for name in FEATURE_COLUMNS
    }
    features, metrics = materialize_with_metrics(
        features.sortWithinPartitions("code"),
        communes=F.count("*"),
        **{f"{name}_mean": F.avg(value) for name, value in log_features.items()},
        **{
            f"{name}_spread": F.when(F.max(name) > F.min(name), F.stddev_pop(value))
            for name, value in log_features.items()
        },
    )
    if not metrics["communes"]:
        return features.withColumn("segment", F.lit(1))

    z_scores = [
        (value - metrics[f"{name}_mean"]) / (metrics[f"{name}_spread"] or 1.0)
        for name, value in log_features.items()
    ]
    vectorized = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    ).fit(vectorized)
    centroids = model.clusterCenters()
    sorted_cluster_ids = sorted(
        range(len(centroids)), key=lambda cluster_id: tuple(centroids[cluster_id])
    )
    segment = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")).cast(
        "int"
    )
    return model.transform(vectorized).select(
        *features.columns, segment.alias("segment")
    )
