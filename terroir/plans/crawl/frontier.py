"""Build the crawl frontier: the city list, result-page and review URLs, and work batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.codes import page_name
from terroir.functions.text import empty_as_null, replaced, slug
from terroir.operators.ordering import first_per_group, with_row_number
from terroir.plans.territory.hierarchy import communes
from terroir.sources.markup import Page, filter_by_class
from terroir.sources.pages import REVIEW_BUCKET, select_pages, parse_pages
from terroir.sources.text_files import read_csv, write_csv

# The city list uses the home page URL as a placeholder when no search page was found for a city.
HOME_PAGE = "https://www.annonces.example/"
LISTED_HOST = "www.annonces.example"
CRAWLED_HOST = "www.logis.example"
REVIEW_SITE = "https://www.avis.example"

_CITY_COLUMNS = ["libelle", "url", "code"]
_SECOND_PAGE_ENDING = "-page=2.html"


def read_city_list(
    spark: SparkSession, path: str, legacy_encoding: str | None = None
) -> DataFrame:
    """Read a city list from comma-delimited CSV and add line numbers. Column order may vary between files."""
    cities = read_csv(
        spark,
        path,
        position="line_no",
        columns=_CITY_COLUMNS,
        legacy_encoding=legacy_encoding,
    )
    return cities.select("line_no", *_CITY_COLUMNS)


def write_city_list(cities: DataFrame, path: str) -> None:
    """Write a city list as comma-delimited CSV, ordered by line number."""
    write_csv(cities.orderBy("line_no").select(*_CITY_COLUMNS), path)


def clean_city_list(cities: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Drop rows whose URL is the home page, then deduplicate by exact name, keeping the first row."""
    return first_per_group(
        cities.filter(~F.col("url").eqNullSafe(home_page)), ["libelle"], ["line_no"]
    )


def filter_fetchable(cities: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Return the rows with a non-null URL other than the home page."""
    return cities.filter(F.col("url") != home_page)


def build_result_page_urls(
    cities: DataFrame,
    num_pages: int = 3,
    listed_host: str = LISTED_HOST,
    crawled_host: str = CRAWLED_HOST,
) -> DataFrame:
    """Expand each city that has a URL into one row per result page, including the site's `location` id."""
    if num_pages < 1:
        raise ValueError(f"at least one page must be fetched, got {num_pages}")
    url = F.col("url")
    page_parameter = F.when(url.contains("?"), "&page=").otherwise("?page=")
    page_url = F.concat(
        replaced(url, (listed_host, crawled_host)),
        page_parameter,
        F.col("page").cast("string"),
    )
    expanded = cities.filter(url.isNotNull()).withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.lit(num_pages)))
    )
    with_urls = expanded.withColumns(
        {"location": _extract_location(url), "page_url": page_url}
    )
    return with_urls.select(
        "line_no", "page", "libelle", "code", "location", "page_url"
    )


def _extract_location(url: Column) -> Column:
    """URL-decode the first non-empty `locations` parameter. Return `unknown` if it is missing or invalid UTF-8."""
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    value = empty_as_null(F.regexp_extract(query, r"(?:\A|&)locations=([^&]+)", 1))
    # Invalid bytes decode to U+FFFD. Mask existing U+FFFD characters first, so any that remain indicate invalid UTF-8.
    masked = F.try_url_decode(F.regexp_replace(value, r"(?i)%EF%BF%BD|\x{FFFD}", "_"))
    return F.when(~masked.rlike(r"\x{FFFD}"), F.try_url_decode(value)).otherwise(
        "unknown"
    )


def assign_resume_batches(
    cities: DataFrame,
    num_completed: int,
    batch_size: int = 10,
    home_page: str = HOME_PAGE,
) -> DataFrame:
    """Number the fetchable rows, mark the first `num_completed` as done, and assign batch numbers to the rest."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, got {batch_size}")
    pending_position = F.col("position") - num_completed
    return with_row_number(
        filter_fetchable(cities, home_page), [], ["line_no"], "position"
    ).select(
        "line_no",
        "url",
        "position",
        (pending_position <= 0).alias("done"),
        F.when(pending_position > 0, F.ceil(pending_position / batch_size)).alias(
            "batch_no"
        ),
    )


def review_urls(areas: DataFrame, site: str = REVIEW_SITE) -> DataFrame:
    """Build the review-page URL and archive key for each commune with a non-null name."""
    name = F.concat_ws("-", "slug", "code")
    commune_slugs = (
        communes(areas)
        .filter(F.col("libelle").isNotNull())
        .select("code", "libelle", slug("libelle").alias("slug"))
    )
    return commune_slugs.withColumns(
        {
            "url": _build_review_url(site, name),
            "archive_key": F.concat(name, F.lit(".html")),
        }
    )


def find_second_review_pages(objects: DataFrame, site: str = REVIEW_SITE) -> DataFrame:
    """Return the page 2 URL of each paginated first review page, and whether it is saved. There is never a page 3."""
    pages = select_pages(objects, REVIEW_BUCKET)
    is_second_page = F.col("source").endswith(_SECOND_PAGE_ENDING)
    next_pages = (
        parse_pages(pages.filter(~is_second_page), _parse_pagination, "tag string")
        .filter(F.size("found") > 0)
        .select(
            "source",
            F.concat(
                _build_review_url(site, page_name("source")), F.lit("?page=2")
            ).alias("next_url"),
            F.regexp_replace("source", r"\.html\z", _SECOND_PAGE_ENDING).alias(
                "next_key"
            ),
        )
    )
    saved_keys = pages.filter(is_second_page).select(F.col("source").alias("saved_key"))
    joined = next_pages.join(
        saved_keys, F.col("next_key") == F.col("saved_key"), "left"
    )
    return joined.select(
        *next_pages.columns, F.col("saved_key").isNotNull().alias("already_saved")
    )


def _build_review_url(site: str, name: Column) -> Column:
    return F.concat(F.lit(f"{site}/"), name, F.lit("/avis.html"))


def _parse_pagination(page: Page) -> list[tuple]:
    return [
        (element.tag,)
        for element in filter_by_class(page.elements, "pagination", "div")
    ]
