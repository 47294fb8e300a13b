"""Listing jobs and queries over a data directory."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.codes import in_commune_or_departement
from terroir.plans.listings import (
    cards,
    comparables,
    cursors,
    history,
    loading,
    paging,
    price_map,
    prices,
    valuation,
    withdrawals,
)
from terroir.sources.appendable import DatabaseTable, read_with_key_pushdown
from terroir.sources.schemas import create_request_table
from terroir.sources.sql import run_sql
from terroir.sources.tables import read_table, read_tables
from terroir.sources.text_files import read_json, write_json
from terroir.workspace import unique_folder, materialize

log = logging.getLogger(__name__)

# A fixed load time keeps trial loads reproducible. The `load-listings` command uses the current time.
TRIAL_LOAD_TIME = datetime(2025, 8, 1, tzinfo=UTC)

PRICE_RANGE_STATEMENT = """
SELECT annonce_id, titre, prix, code_commune
FROM {proprietes}
WHERE prix BETWEEN :min_price AND :max_price AND titre <> :skip_title
"""
PRICE_RANGE_PARAMETERS = {
    "min_price": 100_000,
    "max_price": 300_000,
    "skip_title": "Maison à vendre proche de l'école",
}


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per listing card from the saved result pages."""
    return cards.extract_cards(read_table(spark, data_dir, "saved_pages")).drop(
        "saved_at"
    )


def listing_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the extracted listings, recording how often and for how long each was shown."""
    return cards.deduplicate_listings(
        cards.extract_cards(read_table(spark, data_dir, "saved_pages"))
    )


def listing_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extracted cards against the load rules and return the violations."""
    saved_pages, areas = read_tables(spark, data_dir, "saved_pages", "maillage")
    return loading.find_rule_violations(cards.extract_cards(saved_pages), areas)


def listing_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loaded_at: datetime = TRIAL_LOAD_TIME,
) -> DataFrame:
    """Load the saved result pages into a copy of the listings table and return the inserted rows.

    The copy is written to `output/listings`; cards that exceed the length limits go to `output/quarantine`.
    """
    output = output or unique_folder(spark, "listing-load")
    saved_pages, stored = read_tables(spark, data_dir, "saved_pages", "proprietes")
    table = loading.open_listings_table(spark, f"{output}/listings", copy_of=stored)
    loading.load_listings(saved_pages, table, f"{output}/quarantine", loaded_at)
    loaded = table.read().filter(F.col("created_at") == loaded_at)
    return loaded.join(
        stored.filter(F.col("created_at") == loaded_at), "annonce_id", "left_anti"
    ).drop("updated_at")


def listing_lookup(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[str] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Look up whether each of `ids` is stored and when it was created. Defaults to all listings on the saved pages.

    If `table` was written by the listing load, small lookups skip the files that do not contain the ids.
    """
    if ids is None:
        requested = cards.deduplicate_listings(
            cards.extract_cards(read_table(spark, data_dir, "saved_pages"))
        )
    else:
        requested = create_request_table(spark, "annonce_id", ids)
    requested = materialize(requested.select("annonce_id").distinct())
    stored = read_with_key_pushdown(
        loading.open_listings_table(spark, table or f"{data_dir}/proprietes.parquet"),
        requested,
        "annonce_id",
    )
    results = requested.join(
        stored.join(requested, "annonce_id", "left_semi"), "annonce_id", "left"
    )
    return results.selectExpr(
        "annonce_id",
        "created_at IS NOT NULL AS stored",
        "code_commune",
        "prix",
        "created_at",
    )


def listing_smoke_load(
    spark: SparkSession, data_dir: str, output: str | None = None, object_count: int = 3
) -> DataFrame:
    """Smoke-test the listing load by loading the bucket's first `object_count` objects into a separate table."""
    table = loading.open_listings_table(
        spark, output or unique_folder(spark, "listing-smoke")
    )
    loading.smoke_load(
        read_table(spark, data_dir, "saved_pages"), table, TRIAL_LOAD_TIME, object_count
    )
    return table.read().drop("created_at", "updated_at")


def card_titles_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tiles_per_page: int = 15,
) -> DataFrame:
    """Export the parsed link titles of each result page's first `tiles_per_page` tiles as JSON and read them back."""
    output = output or unique_folder(spark, "card-titles")
    write_json(
        cards.extract_link_titles(
            read_table(spark, data_dir, "saved_pages"), tiles_per_page
        ),
        output,
    )
    return read_json(spark, output, cards.TITLES_SCHEMA)


def listing_sql_scan(
    spark: SparkSession,
    data_dir: str,
    statement: str = PRICE_RANGE_STATEMENT,
    parameters: Mapping[str, Any] = PRICE_RANGE_PARAMETERS,
    database: DatabaseTable | None = None,
) -> DataFrame:
    """Run a parameterized SQL query against the stored listings.

    In the statement, `{proprietes}` refers to the `database` table if given, otherwise to the table in `data_dir`.
    """
    listings = (
        database.read() if database else read_table(spark, data_dir, "proprietes")
    )
    return run_sql(spark, statement, parameters, proprietes=listings)


def listing_pages_by_area(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 10,
    level: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Paginate the listings of every commune and département, or of a single area."""
    return paging.paginate_by_area(
        read_table(spark, data_dir, "proprietes"), page_size, level, code
    )


def listing_page_counts(
    spark: SparkSession, data_dir: str, page: int = 2, page_size: int = 10
) -> DataFrame:
    """Compute the listing count and pagination metadata for every commune and département."""
    return paging.compute_page_counts(
        *read_tables(spark, data_dir, "proprietes", "maillage"), page, page_size
    )


def listing_page_fetch(
    spark: SparkSession,
    data_dir: str,
    page: int = 2,
    page_size: int = 100,
    level: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Fetch one page of the listing catalogue, with total item and page counts."""
    return paging.fetch_page(
        read_table(spark, data_dir, "proprietes"), page, page_size, level, code
    )


def listing_page_by_cursor(
    spark: SparkSession,
    data_dir: str,
    cursor: str | None = None,
    page_size: int = 100,
    backwards: bool = False,
    level: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Fetch the page of listings after or before `cursor`, optionally filtered to one area."""
    listings = read_table(spark, data_dir, "proprietes")
    if level and code:
        listings = listings.filter(
            in_commune_or_departement("code_commune", level, code)
        )
    return cursors.fetch_page_by_cursor(listings, cursor, page_size, backwards)


def listing_bookmarks(
    spark: SparkSession, data_dir: str, output: str | None = None, stride: int = 1000
) -> DataFrame:
    """Write the position and cursor of every `stride`-th listing to `output`, as a sparse index for deep pagination."""
    output = output or unique_folder(spark, "listing-bookmarks")
    return cursors.Bookmarks.write(
        read_table(spark, data_dir, "proprietes"), output, stride
    ).marks


def listing_deep_page(
    spark: SparkSession,
    data_dir: str,
    page: int | None = None,
    page_size: int = 100,
    bookmarks: str | None = None,
) -> DataFrame:
    """Fetch a catalogue page by number (the last by default), using saved `bookmarks` or building new ones."""
    bookmark_index = cursors.Bookmarks(
        spark.read.parquet(bookmarks)
        if bookmarks
        else listing_bookmarks(spark, data_dir)
    )
    paging.check_paging(1, page_size)
    page = (
        max(1, -(-bookmark_index.total_items() // page_size)) if page is None else page
    )
    return cursors.fetch_page_by_number(
        read_table(spark, data_dir, "proprietes"), bookmark_index, page, page_size
    )


def listing_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise asking prices per square metre for every commune, département and region."""
    return prices.compute_price_stats(
        *read_tables(spark, data_dir, "proprietes", "maillage")
    )


def listing_price_outliers(
    spark: SparkSession, data_dir: str, min_listings: int = 10, fence: float = 1.5
) -> DataFrame:
    """Find listings whose price per square metre is an outlier for their commune."""
    return prices.find_price_outliers(
        read_table(spark, data_dir, "proprietes"), min_listings, fence
    )


def asking_vs_sold_prices(
    spark: SparkSession, data_dir: str, year: int = 2024, min_each: int = 5
) -> DataFrame:
    """Compare asking prices with one year's sale prices for each commune."""
    return prices.compare_asking_to_sold(
        *read_tables(spark, data_dir, "proprietes", "valeurs_foncieres"), year, min_each
    )


def price_fill_from_neighbours(
    spark: SparkSession, data_dir: str, min_listings: int = 10, radius_m: float = 5_000
) -> DataFrame:
    """Impute missing values in the price map by propagating asking prices from communes with enough listings."""
    return price_map.impute_price_map(
        *read_tables(spark, data_dir, "proprietes", "maillage"), min_listings, radius_m
    )


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes between successive listings of the same home."""
    return history.detect_price_changes(read_table(spark, data_dir, "proprietes"))


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that are probably the same home, relisted with a slightly different price or floor area."""
    return history.group_relistings(read_table(spark, data_dir, "proprietes"))


def listing_price_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict a fair price for every listing, using `saved_model` or training a new model and saving it to `output`."""
    listings = valuation.with_train_test_split(
        read_table(spark, data_dir, "proprietes")
    )
    if saved_model:
        model = valuation.PriceModel(spark, saved_model)
    else:
        training_set = listings.filter(F.col("split") == "train")
        model = valuation.PriceModel.train(
            training_set, output or unique_folder(spark, "price-model")
        )
    predictions = model.predict(listings)
    log.info("price model %s: %s", model.path, valuation.evaluate(predictions))
    return predictions.select("annonce_id", "split", "prix", "predicted_prix")


def listing_comparables(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    tolerance: float = 0.2,
    min_sales: int = 5,
) -> DataFrame:
    """Estimate each priced listing's value from comparable sales: same commune, same property type, similar size."""
    listings, raw_sales = read_tables(
        spark, data_dir, "proprietes", "valeurs_foncieres"
    )
    return comparables.estimate_value_from_sales(
        listings, raw_sales, year, tolerance, min_sales
    )


def listing_withdrawals(
    spark: SparkSession, data_dir: str, output: str | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Detect listings missing from later crawls and write each listing's status and withdrawal time to `output`."""
    output = output or unique_folder(spark, "listing-statuses")
    statuses = withdrawals.listing_statuses(
        *read_tables(spark, data_dir, "saved_pages", "proprietes"), gap_minutes
    )
    statuses.write.parquet(output)
    return spark.read.schema(statuses.schema).parquet(output)
