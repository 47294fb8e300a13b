"""Sessionize the listing crawler's saved objects into visits per city, split by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.codes import listing_page_code
from terroir.sources.pages import LISTING_BUCKET, filter_by_bucket, is_page

_MICROSECONDS_PER_MINUTE = 60_000_000


def aggregate_visit_windows(objects: DataFrame, gap_minutes: int) -> DataFrame:
    """Count objects and pages per commune `code` and tumbling `window` of `gap_minutes`, in batch or streaming.

    All objects in a window belong to the same visit, and even the most frequent code has at most one row per window.
    """
    return (
        filter_by_bucket(objects, LISTING_BUCKET)
        .groupBy(
            listing_page_code("object_key").alias("code"),
            F.window("saved_at", f"{gap_minutes} minutes"),
        )
        .agg(
            F.min("saved_at").alias("first"),
            F.max("saved_at").alias("last"),
            F.count("*").alias("objects"),
            F.count_if(is_page()).alias("pages"),
        )
    )


def sessionize_visits(visit_windows: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge the output of `aggregate_visit_windows` into visits, splitting on gaps longer than `gap_minutes`."""
    window_spec = Window.partitionBy("code").orderBy("first")
    gap_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window_spec))
    return (
        visit_windows.withColumn(
            "resumes", gap_micros > gap_minutes * _MICROSECONDS_PER_MINUTE
        )
        .withColumn("visit", F.count_if("resumes").over(window_spec))
        .groupBy("code", "visit")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("objects").alias("objects"),
            F.sum("pages").alias("pages"),
        )
        .drop("visit")
    )
