"""Incremental listing load: validate extracted cards and append new listings."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.text import trim_whitespace
from terroir.plans.listings.cards import (
    LISTING_FIELDS,
    deduplicate_listings,
    extract_cards,
)
from terroir.plans.territory.hierarchy import communes
from terroir.sources import folders
from terroir.sources.appendable import (
    AppendableTable,
    ParquetTable,
    append_missing,
    set_aside,
)
from terroir.sources.pages import (
    LISTING_BUCKET,
    extract_and_materialize,
    has_pages,
    filter_by_bucket,
)
from terroir.sources.tables import SCHEMAS
from terroir.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Column length limits of the target table, in characters.
MAX_COLUMN_LENGTHS = {"titre": 255, "ville": 100, "source": 500, "code_commune": 10}


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single listing load."""

    unreadable_objects: int
    cards_extracted: int = 0
    cards_set_aside: int = 0
    listings_appended: int = 0


def open_listings_table(
    spark: SparkSession, path: str, copy_of: DataFrame | None = None
) -> ParquetTable:
    """Open the listings table at `path`, first appending any listings from `copy_of` that it is missing.

    Files are clustered by commune code, so a page for one commune or département reads few files. Also clustering
    by id lets a large city span several files, and Bloom filters on the id let a small load skip non-matching files.
    """
    cluster_cols = ["code_commune", "annonce_id"]
    table = ParquetTable(
        spark,
        path,
        SCHEMAS["proprietes"],
        cluster_by=cluster_cols,
        bloom_filters=["annonce_id"],
    )
    if copy_of is not None and folders.exists(spark, path):
        append_missing(table, copy_of, ["annonce_id"])
    elif copy_of is not None:
        table.append(copy_of)
    return table


def is_too_long() -> Column:
    """Return a predicate for cards that exceed any column length limit of the target table."""
    return reduce(
        or_,
        (
            F.zeroifnull(F.length(name)) > limit
            for name, limit in MAX_COLUMN_LENGTHS.items()
        ),
    )


def find_rule_violations(cards: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per card and validation `rule` that it violates."""
    commune_names = communes(areas).select(
        F.col("code").alias("code_commune"), "id", "libelle"
    )
    rules = {
        "too_long": is_too_long(),
        "no_price": F.col("prix").isNull(),
        "no_surface": F.zeroifnull("surface") == 0,
        "no_city": F.col("ville").isNull(),
        "unknown_commune": F.col("id").isNull(),
        # Match on the suffix because the address may prefix the commune name with a district.
        "city_mismatch": ~F.lower("city_name").endswith(F.lower("libelle")),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    return (
        cards.join(commune_names, "code_commune", "left")
        .withColumn("city_name", trim_whitespace(F.substring_index("ville", "(", 1)))
        .select(
            "source",
            "card_no",
            F.explode(violations).alias("rule"),
            "code_commune",
            "city_name",
        )
    )


@scratch_scope()
def load_listings(
    objects: DataFrame,
    table: AppendableTable,
    quarantine: str,
    loaded_at: datetime,
    by_commune: bool = False,
) -> LoadReport:
    """Extract listings from the saved result pages and append those not already in `table`.

    The load is append-only and idempotent: rerunning it after success or an interruption creates no duplicates.
    Cards exceeding the column length limits go to the `quarantine` directory. Nothing is written if there are no pages.

    A listing's id hashes its commune code, so `by_commune` checks for existing ids only in the crawled communes. Leave
    it disabled if stored codes were ever changed or lost, as those listings would be appended again.
    """
    metric_exprs = {"cards": F.count("*"), "too_long": F.count_if(is_too_long())}
    cards, metrics = extract_and_materialize(
        objects, LISTING_BUCKET, extract_cards, **metric_exprs
    )
    if cards is None:
        return LoadReport(metrics["unreadable"])

    if metrics["too_long"]:
        set_aside(cards.filter(is_too_long()), quarantine, ["source", "card_no"])
    appended_count = _append_listings(
        cards.filter(~is_too_long()), table, loaded_at, by_commune
    )
    report = LoadReport(
        metrics["unreadable"], metrics["cards"], metrics["too_long"], appended_count
    )
    log.info("%s", report)
    return report


def smoke_load(
    objects: DataFrame,
    table: AppendableTable,
    loaded_at: datetime,
    object_count: int = 3,
) -> int:
    """Smoke-test the load on the bucket's first `object_count` objects by key and return the appended row count."""
    keys = (
        filter_by_bucket(objects, LISTING_BUCKET)
        .select("object_key")
        .orderBy("object_key")
        .take(object_count)
    )
    sample = objects.filter(F.col("object_key").isin([row.object_key for row in keys]))
    if not has_pages(sample, LISTING_BUCKET):
        log.warning("no listing pages among the first %d objects", object_count)
        return 0
    return _append_listings(extract_cards(sample), table, loaded_at)


def _append_listings(
    cards: DataFrame,
    table: AppendableTable,
    loaded_at: datetime,
    by_commune: bool = False,
) -> int:
    listings = deduplicate_listings(cards).select(
        "annonce_id",
        *LISTING_FIELDS,
        "prix_m2",
        F.lit(loaded_at).alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    return append_missing(
        table,
        materialize(listings),
        ["annonce_id"],
        "code_commune" if by_commune else None,
    )
