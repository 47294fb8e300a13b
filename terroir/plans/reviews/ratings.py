"""Resident rating aggregations. Reviews stored in several indices are deduplicated, keeping the latest index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import departement_code_from_commune
from terroir.functions.numbers import nan_as_null
from terroir.operators.joins import join_lookup
from terroir.plans.reviews.labels import LABELS, NEGATIVE, NEUTRAL, POSITIVE
from terroir.plans.reviews.store import deduplicate_by_latest_index


def aggregate_by_year(documents: DataFrame) -> DataFrame:
    """Compute the review count, mean rating, sentiment counts and net sentiment per commune and year."""
    yearly = (
        deduplicate_by_latest_index(documents)
        .dropna(subset=["code_commune", "date"])
        .groupBy("code_commune", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("reviews"),
            F.avg(nan_as_null("note_total")).alias("mean_note"),
            *(F.count_if(F.col("sentiment") == label).alias(label) for label in LABELS),
        )
    )
    positive, negative, neutral = map(F.col, (POSITIVE, NEGATIVE, NEUTRAL))
    return yearly.withColumn(
        "net_sentiment",
        F.try_divide(positive - negative, positive + negative + neutral),
    )


def aggregate_by_criterion(documents: DataFrame) -> DataFrame:
    """Compute, per criterion, each commune's mean rating and the mean over all ratings in its département."""
    per_commune = (
        deduplicate_by_latest_index(documents)
        .select("code_commune", F.explode("notes").alias("criterion", "rating"))
        .dropna()
        .groupBy("code_commune", "criterion")
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("points"))
        .withColumn("departement", departement_code_from_commune("code_commune"))
    )
    weighted_mean = F.when(
        F.col("departement").isNotNull(), F.sum("points") / F.sum("ratings")
    )
    per_departement = per_commune.groupBy("departement", "criterion").agg(
        weighted_mean.alias("departement_mean")
    )
    return (
        join_lookup(per_commune, per_departement, ["departement", "criterion"])
        .withColumn("mean_rating", F.col("points") / F.col("ratings"))
        .select(
            "code_commune", "criterion", "ratings", "mean_rating", "departement_mean"
        )
    )
