"""Offset pagination of stored listings, always ordered by commune code and then id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import (
    AREA_KEYS,
    COMMUNE,
    DEPARTEMENT,
    in_commune_or_departement,
)
from terroir.functions.numbers import nan_as_null
from terroir.operators.ordering import (
    nulls_last,
    with_row_number,
    top_per_group,
    top_rows,
)
from terroir.plans.territory.hierarchy import expand_to_commune_and_departement

MAX_PAGE_SIZE = 100

# Pages up to this position use a top-k scan. At larger offsets, top-k would send too many rows to a single task.
SHALLOW_POSITIONS = 10_000


def paginate_by_area(
    listings: DataFrame,
    page_size: int = 10,
    level: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Paginate the listings of every commune and département, or of one area if both `level` and `code` are given."""
    check_paging(1, page_size)
    area_listings = expand_to_commune_and_departement(listings, level, code)
    index = F.col("position") - 1
    return with_row_number(
        area_listings, AREA_KEYS, ["code_commune", "annonce_id"], "position"
    ).select(
        *AREA_KEYS,
        (F.floor(index / page_size) + 1).alias("page"),
        (index % page_size + 1).cast("int").alias("row_in_page"),
        *display_columns(),
    )


def get_first_pages(listings: DataFrame, page_size: int = 10) -> DataFrame:
    """Return page 1 of `paginate_by_area` using a top-k, so each task emits at most `page_size` rows per area."""
    check_paging(1, page_size)
    area_listings = expand_to_commune_and_departement(listings)
    first_pages = top_per_group(
        area_listings,
        AREA_KEYS,
        ["code_commune", "annonce_id"],
        page_size,
        "row_in_page",
    )
    return first_pages.select(*AREA_KEYS, "row_in_page", *display_columns())


def count_listings_by_area(listings: DataFrame) -> DataFrame:
    """Return the listing count, `total_items`, for every commune and département that has listings."""
    commune_counts = listings.groupBy("code_commune").count()
    return (
        expand_to_commune_and_departement(commune_counts)
        .groupBy(*AREA_KEYS)
        .agg(F.sum("count").alias("total_items"))
    )


def compute_page_counts(
    listings: DataFrame, areas: DataFrame, page: int = 1, page_size: int = 10
) -> DataFrame:
    """Return every known commune and département with its listing count and pagination metadata for `page`."""
    check_paging(page, page_size)
    area_counts = areas.filter(F.col("niveau").isin(COMMUNE, DEPARTEMENT)).join(
        count_listings_by_area(listings), AREA_KEYS, "left"
    )
    return area_counts.fillna(0, ["total_items"]).select(
        *AREA_KEYS,
        F.lit(page).alias("page"),
        F.lit(page_size).alias("page_size"),
        "total_items",
        _total_pages(page_size).alias("total_pages"),
        (_total_pages(page_size) > page).alias("has_next"),
        F.lit(page > 1).alias("has_prev"),
    )


def fetch_page(
    listings: DataFrame,
    page: int = 1,
    page_size: int = 10,
    level: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Fetch one catalogue page with its totals, filtering by area only if both `level` and `code` are given."""
    check_paging(page, page_size)
    if level and code:
        listings = listings.filter(
            in_commune_or_departement("code_commune", level, code)
        )
    order = [*nulls_last("code_commune"), "annonce_id"]
    last_position = page * page_size
    projected = listings.select("code_commune", *display_columns())
    if last_position <= SHALLOW_POSITIONS:
        numbered = top_rows(projected, order, last_position, "position")
    else:
        numbered = with_row_number(projected, [], order, "position")
    return (
        numbered.withColumn(
            "row_in_page", F.col("position") - (last_position - page_size)
        )
        .filter(F.col("row_in_page").between(1, page_size))
        .withColumn("total_items", listings.agg(F.count("*")).scalar())
        .select(F.col("row_in_page").cast("int"), *display_columns(), "total_items")
        .withColumn("total_pages", _total_pages(page_size))
    )


def check_paging(page: int, page_size: int) -> None:
    """Raise ValueError if `page` or `page_size` is out of range."""
    if page < 1:
        raise ValueError(f"pages count from 1, got {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the page size must be between 1 and {MAX_PAGE_SIZE}, got {page_size}"
        )


def _total_pages(page_size: int) -> Column:
    return F.greatest(F.ceil(F.col("total_items") / page_size), F.lit(1))


def display_columns() -> list[Column | str]:
    """Return the listing columns displayed on a page, with NaN converted to null."""
    prix, surface, prix_m2 = (
        nan_as_null(name).alias(name) for name in ("prix", "surface", "prix_m2")
    )
    return ["annonce_id", "titre", prix, surface, "pieces", prix_m2, "ville"]
