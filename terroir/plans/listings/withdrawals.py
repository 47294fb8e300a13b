"""Detect listings missing from later crawls. The catalogue is append-only, so this table is needed to filter them out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.joins import join_lookup
from terroir.plans.crawl.visits import aggregate_visit_windows, sessionize_visits
from terroir.plans.listings.cards import deduplicate_listings, extract_cards
from terroir.sources.pages import LISTING_BUCKET, extract_and_materialize


def listing_statuses(
    saved_pages: DataFrame, stored_listings: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Return the `status`, `first_seen`, `last_seen` and `withdrawn_at` of every stored or crawled listing.

    A listing counts as seen when it is loaded and whenever it appears on a page. It is `withdrawn` as of the start
    of the first later visit to its commune with no lost pages. Otherwise it is `active` if it appears on any page,
    or `unchecked` if not. A listing that disappears and reappears is evaluated from its `last_seen`, and a
    repriced home is marked withdrawn under its old id.
    """
    cards, _ = extract_and_materialize(saved_pages, LISTING_BUCKET, extract_cards)
    crawled = deduplicate_listings(
        extract_cards(saved_pages.limit(0)) if cards is None else cards
    )
    loaded = stored_listings.select(
        "annonce_id", F.struct("code_commune", "created_at").alias("stored")
    )
    listings = crawled.join(loaded, "annonce_id", "full").withColumns(
        {
            "code_commune": F.when(F.isnull("stored"), F.col("code_commune")).otherwise(
                F.col("stored.code_commune")
            ),
            "first_seen": F.least("first_seen", "stored.created_at"),
            "last_seen": F.greatest("last_seen", "stored.created_at"),
        }
    )

    complete_visits = sessionize_visits(
        aggregate_visit_windows(saved_pages, gap_minutes), gap_minutes
    ).filter("objects = pages")
    # Visits are more than `gap_minutes` apart, so each commune's array is bounded by elapsed time, not page count.
    visit_starts = complete_visits.groupBy(F.col("code").alias("code_commune")).agg(
        F.collect_list("visit_start").alias("starts")
    )
    next_start = F.array_min(
        F.filter("starts", lambda start: start > F.col("last_seen"))
    )
    with_withdrawals = join_lookup(
        listings, visit_starts, ["code_commune"], "left"
    ).withColumn("withdrawn_at", next_start)
    status = (
        F.when(F.isnotnull("withdrawn_at"), "withdrawn")
        .when(F.isnull("cards"), "unchecked")
        .otherwise("active")
    )
    timestamp_columns = ["first_seen", "last_seen", "withdrawn_at"]
    return with_withdrawals.select(
        "annonce_id", "code_commune", status.alias("status"), *timestamp_columns
    )
