"""Crawl queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from terroir.plans.crawl import frontier, inventory
from terroir.plans.crawl.frontier import (
    CRAWLED_HOST,
    HOME_PAGE,
    LISTED_HOST,
    REVIEW_SITE,
)
from terroir.sources.tables import read_table, read_tables
from terroir.sources.text_files import write_csv
from terroir.workspace import unique_folder


def city_list_clean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    home_page: str = HOME_PAGE,
    csv: str | None = None,
) -> DataFrame:
    """Clean the crawl's city list, or the one at `csv` if given, and write it as CSV to `output`."""
    raw_cities = (
        frontier.read_city_list(spark, csv)
        if csv
        else read_table(spark, data_dir, "villes")
    )
    cities = frontier.clean_city_list(raw_cities, home_page)
    frontier.write_city_list(cities, output or unique_folder(spark, "city-list"))
    return cities


def listing_crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    pages: int = 3,
    listed_host: str = LISTED_HOST,
    crawled_host: str = CRAWLED_HOST,
) -> DataFrame:
    """Expand the cleaned city list into the result-page URLs to fetch."""
    cities = frontier.clean_city_list(read_table(spark, data_dir, "villes"))
    return frontier.build_result_page_urls(cities, pages, listed_host, crawled_host)


def crawl_resume_batches(
    spark: SparkSession, data_dir: str, already_done: int = 107, batch_size: int = 10
) -> DataFrame:
    """Resume an interrupted crawl: mark fetched URLs as done and split the rest into work batches."""
    return frontier.assign_resume_batches(
        read_table(spark, data_dir, "villes"), already_done, batch_size
    )


def review_url_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = REVIEW_SITE,
) -> DataFrame:
    """Build every commune's review-page URL and write the list as CSV to `output`."""
    urls = frontier.review_urls(read_table(spark, data_dir, "maillage"), site)
    write_csv(urls, output or unique_folder(spark, "review-urls"))
    return urls


def review_next_pages(
    spark: SparkSession, data_dir: str, site: str = REVIEW_SITE
) -> DataFrame:
    """Find paginated review pages and report whether their second page is already saved."""
    return frontier.find_second_review_pages(
        read_table(spark, data_dir, "saved_pages"), site
    )


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the object store, reporting which objects are pages and how many bytes are dropped during decoding."""
    return inventory.build_object_inventory(read_table(spark, data_dir, "saved_pages"))


def crawl_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of listed cities with a saved result page, per département and overall."""
    return inventory.compute_success_rates(
        *read_tables(spark, data_dir, "villes", "saved_pages")
    )


def listing_page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive result pages to `output`, partitioned by fetch date and named by city, and list the archive."""
    archive = inventory.open_archive(
        spark, output or unique_folder(spark, "page-archive")
    )
    inventory.archive_pages(read_table(spark, data_dir, "saved_pages"), archive)
    return archive.read().drop("html", "saved_at")
