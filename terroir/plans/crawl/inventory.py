"""Crawl results: the object inventory, city list coverage, and the page archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.codes import (
    OVERALL,
    departement_code_from_commune,
    file_name,
    listing_page_code,
)
from terroir.functions.dates import utc_date, format_utc_timestamp
from terroir.functions.text import (
    WHITE_SPACE_PATTERN,
    decode_utf8,
    replaced,
    trim_whitespace,
)
from terroir.operators.joins import filter_new_rows
from terroir.plans.crawl.frontier import HOME_PAGE, filter_fetchable
from terroir.plans.listings.cards import HEADING_TEST_ID, TEST_ID_ATTRIBUTE
from terroir.sources.appendable import ParquetTable
from terroir.sources.markup import Page, first, filter_by_attribute
from terroir.sources.pages import (
    LISTING_BUCKET,
    is_html,
    is_page,
    select_pages,
    parse_pages,
)

UNKNOWN_CITY = "inconnue"
ARCHIVE_SCHEMA = (
    "source string, code string, city string, page int, archive_key string, html string, saved_at timestamp, "
    "fetch_date date"
)

# Headings have the format `<count> biens – <city>, <postcode>`, with an en dash.
_HEADING_CITY_PATTERN = rf"(?s)–(.*?)(?:,{WHITE_SPACE_PATTERN}*[0-9]{{5}}|\z)"


def build_object_inventory(objects: DataFrame) -> DataFrame:
    """Return each object's `status` and, for pages, the size, the number of undecodable bytes and the text's MD5."""
    status = (
        F.when(is_page(), "page").when(is_html(), "unreadable").otherwise("not_html")
    )
    body = F.when(is_page(), F.col("body"))
    return objects.withColumn("text", decode_utf8(body)).select(
        "bucket_name",
        "object_key",
        status.alias("status"),
        F.octet_length(body).cast("bigint").alias("n_bytes"),
        F.length("text").cast("bigint").alias("n_chars"),
        (F.octet_length(body) - F.octet_length("text"))
        .cast("bigint")
        .alias("dropped_bytes"),
        F.md5("text").alias("text_md5"),
    )


def compute_success_rates(
    cities: DataFrame, objects: DataFrame, home_page: str = HOME_PAGE
) -> DataFrame:
    """Compute the percentage of listed commune codes with a saved result page, by département and overall."""
    tasks = (
        filter_fetchable(cities, home_page)
        .select(trim_whitespace("code").alias("code"))
        .filter(F.col("code") != "")
        .distinct()
    )
    saved_codes = (
        select_pages(objects, LISTING_BUCKET)
        .select(listing_page_code("source").alias("saved_code"))
        .distinct()
    )
    per_departement = (
        tasks.join(saved_codes, F.col("code") == F.col("saved_code"), "left")
        .groupBy(departement_code_from_commune("code").alias("scope"))
        .agg(F.count("*").alias("tasks"), F.count("saved_code").alias("succeeded"))
    )
    overall = per_departement.agg(
        F.lit(OVERALL), F.zeroifnull(F.sum("tasks")), F.zeroifnull(F.sum("succeeded"))
    )
    per_scope = per_departement.filter(F.col("scope").isNotNull()).union(overall)
    return per_scope.withColumn(
        "success_rate", F.try_divide(F.col("succeeded") * 100, "tasks")
    )


def with_archive_keys(pages: DataFrame) -> DataFrame:
    """Add the `city` parsed from each listing page's heading, and an `archive_key` that is not necessarily unique."""
    pages = parse_pages(pages, _parse_heading, "text string", keep_html=True)
    heading = F.get("found.text", 0)
    city = trim_whitespace(F.regexp_extract(heading, _HEADING_CITY_PATTERN, 1))
    page_number = F.regexp_extract(
        file_name("source"), r"(?s)\A.*_page([0-9]+)_", 1
    ).try_cast("int")
    enriched = pages.withColumns(
        {
            "code": listing_page_code("source"),
            "city": F.when(heading.contains("–"), city).otherwise(UNKNOWN_CITY),
            "page": F.coalesce(page_number, F.lit(1)),
        }
    )
    key = F.format_string(
        "%s_%s_page%d_%s.html",
        "code",
        replaced("city", (" ", "_")),
        "page",
        format_utc_timestamp("saved_at"),
    )
    return enriched.withColumns(
        {"archive_key": key, "fetch_date": utc_date("saved_at")}
    ).drop("found")


def open_archive(spark: SparkSession, path: str) -> ParquetTable:
    """Open the page archive at `path`, partitioned by fetch date."""
    return ParquetTable(spark, path, ARCHIVE_SCHEMA, partition_by=["fetch_date"])


def archive_pages(objects: DataFrame, archive: ParquetTable) -> int:
    """Append the listing pages that are not yet archived, and return the number appended."""
    new_pages = filter_new_rows(
        archive.read(), select_pages(objects, LISTING_BUCKET), ["source", "saved_at"]
    )
    return archive.append(with_archive_keys(new_pages))


def _parse_heading(page: Page) -> list[tuple]:
    return [
        (
            page.text(
                first(
                    filter_by_attribute(
                        page.elements, TEST_ID_ATTRIBUTE, HEADING_TEST_ID
                    )
                )
            ),
        )
    ]
