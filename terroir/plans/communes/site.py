"""Refresh the site after a crawl: load listings and reviews, score sentiment, and republish changed sidebars.

Sidebars are published with one input checksum per district (the areas sharing a two-character code prefix). Only
districts whose checksum has changed are rebuilt. Checksums are always compared with the published state, so no change
is missed after an interrupted run, or when another job has modified the listings or reviews.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, COMMUNE
from terroir.operators.models import DEFAULT_POLICY, CallPolicy, Model
from terroir.plans.communes.sidebars import (
    SIDEBAR_SCHEMA,
    SIDEBAR_STOP_WORDS,
    build_sidebars,
    district,
    summarise_sidebars,
)
from terroir.plans.listings.loading import open_listings_table, load_listings
from terroir.plans.reviews.sentiment import score_pending
from terroir.plans.reviews.store import load_reviews, open_store
from terroir.sources import folders
from terroir.sources.appendable import ParquetTable
from terroir.sources.versioned import VersionedTable
from terroir.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Sidebar fields included in the change report, mapped to their defaults for an area with no data.
REPORTED_PARTS = {
    "listings": "0",
    "first_page": "",
    "top_terms": "",
    "positive_terms": "",
    "negative_terms": "",
}

_CHECKSUM_SCHEMA = "district string, checksum decimal(38), edition int"


@dataclass(frozen=True)
class Site:
    """The listings, the review store and the published sidebars under `root`."""

    spark: SparkSession
    root: str
    stop_words: Sequence[str] = SIDEBAR_STOP_WORDS

    @property
    def listings(self) -> ParquetTable:
        """The listings table."""
        return open_listings_table(self.spark, f"{self.root}/listings")

    @property
    def reviews(self) -> VersionedTable:
        """The review store."""
        return open_store(self.spark, f"{self.root}/reviews")

    @property
    def sidebars(self) -> VersionedTable:
        """The sidebar table, with one document per area."""
        return VersionedTable(
            self.spark, f"{self.root}/sidebars", SIDEBAR_SCHEMA, ["id"]
        )

    def start_from(
        self, areas: DataFrame, listings: DataFrame, documents: DataFrame
    ) -> None:
        """Seed the site with existing listings and reviews and publish their sidebars. No-op if already published."""
        if self.sidebars.versions():
            return
        open_listings_table(self.spark, self.listings.path, copy_of=listings)
        if not self.reviews.versions():
            self.reviews.publish(documents)
        self.republish(areas)

    def refresh(
        self,
        objects: DataFrame,
        areas: DataFrame,
        model: Model,
        loaded_at: datetime,
        policy: CallPolicy = DEFAULT_POLICY,
    ) -> DataFrame:
        """Ingest a crawl's saved `objects` and return the change report from `republish`.

        Crawls are identified by a content checksum, so a rerun neither reloads data nor repeats paid model calls.
        If a model call fails, the run aborts before publishing, and the next run scores only the pending reviews.
        """
        loaders: dict[str, Callable[[], object]] = {
            "listings": lambda: load_listings(
                objects, self.listings, f"{self.root}/quarantine", loaded_at
            ),
            "reviews": lambda: load_reviews(objects, self.reviews),
        }
        marker_dir = f"{self.root}/crawls/{objects.agg(_checksum(F.xxhash64(*sorted(objects.columns)))).first()[0]}"
        for name, load in loaders.items():
            if not folders.exists(self.spark, f"{marker_dir}/{name}"):
                load()
                folders.create_marker(self.spark, f"{marker_dir}/{name}")
        report = score_pending(self.reviews, model, "*", policy)
        if report.failed:
            raise RuntimeError(
                f"{report.failed} reviews are still pending, for instance after {report.sample_error}"
            )
        return self.republish(areas)

    def republish(self, areas: DataFrame) -> DataFrame:
        """Upsert new and changed sidebars. An area removed from `areas` keeps its last published sidebar.

        Returns a row for each area and reported `part` that changed, with its `old_value` and `new_value` as strings.
        """
        listings = self.listings.read()
        documents = self.reviews.read()
        published = self.sidebars.read()
        changed_districts, metrics = materialize_with_metrics(
            self._moved_districts(areas, listings, documents), count=F.count("*")
        )
        log.info("the inputs of %d districts have changed", metrics["count"])
        if not metrics["count"]:
            return _diff_sidebars(published, published.limit(0))
        stale_areas = areas.join(
            changed_districts, district("code") == F.col("district"), "left_semi"
        )
        rebuilt = build_sidebars(
            areas, listings, documents, self.stop_words, materialize(stale_areas)
        )
        is_unchanged = (F.col("id") == F.col("before.id")) & (
            F.struct(*published.columns) == F.col("before")
        )
        changed_sidebars = materialize(
            rebuilt.join(
                published.select(F.struct("*").alias("before")),
                is_unchanged,
                "left_anti",
            )
        )
        self.sidebars.upsert(changed_sidebars, receipts=changed_districts)
        return _diff_sidebars(published, changed_sidebars)

    def _moved_districts(
        self, areas: DataFrame, listings: DataFrame, documents: DataFrame
    ) -> DataFrame:
        """Return district checksums changed since the last publish. Listings are immutable, so are hashed by id."""
        identity_columns = ["id", *AREA_KEYS, "libelle"]
        # Renaming an ancestor also affects breadcrumbs outside its own district.
        ancestor_checksum = (
            areas.filter(F.col("niveau") != COMMUNE)
            .agg(_checksum(F.xxhash64(*identity_columns)))
            .first()[0]
        )
        shared_inputs = F.lit(f"{ancestor_checksum} {sorted(self.stop_words)}")
        inputs = [
            (areas, "code", identity_columns),
            (listings, "code_commune", ["annonce_id"]),
            (
                documents,
                "code_commune",
                ["idx", "comment_id", F.isnull("text_fr"), "text_fr", "sentiment"],
            ),
        ]
        hash_dfs = (
            df.select(district(code), F.xxhash64(shared_inputs, code, *fields))
            for df, code, fields in inputs
        )
        row_hashes = reduce(DataFrame.union, hash_dfs).toDF("district", "hash").dropna()
        current_checksums = row_hashes.groupBy("district").agg(
            _checksum(F.col("hash")).alias("checksum")
        )
        checksum_history = self.sidebars.receipts(_CHECKSUM_SCHEMA)
        published_checksums = checksum_history.groupBy("district").agg(
            F.max_by("checksum", "edition").alias("checksum")
        )
        changed_districts = current_checksums.join(
            published_checksums, ["district", "checksum"], "left_anti"
        )
        return changed_districts.withColumn(
            "edition", F.lit(len(self.sidebars.versions()) + 1)
        )


def _checksum(row_hash: Column) -> Column:
    return F.sum(row_hash.cast("decimal(38)"))


def _diff_sidebars(before: DataFrame, after: DataFrame) -> DataFrame:
    def unpivot_parts(sidebars: DataFrame, value_column: str) -> DataFrame:
        flattened = summarise_sidebars(sidebars).withColumn(
            "listings", F.col("listings").cast("string")
        )
        return flattened.unpivot(
            ["id", *AREA_KEYS], list(REPORTED_PARTS), "part", value_column
        )

    default_value = F.create_map(
        *(F.lit(text) for entry in REPORTED_PARTS.items() for text in entry)
    )[F.col("part")]
    joined = unpivot_parts(after, "new_value").join(
        unpivot_parts(before, "old_value").drop(*AREA_KEYS), ["id", "part"], "left"
    )
    filled = joined.withColumn("old_value", F.coalesce("old_value", default_value))
    return filled.filter("old_value != new_value").select(
        "id", *AREA_KEYS, "part", "old_value", "new_value"
    )
