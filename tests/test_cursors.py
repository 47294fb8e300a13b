"""Tests comparing cursor and bookmark pagination with a sorted list. The listings are synthetic."""

from dataclasses import replace

import pytest

from terroir.plans.listings import cursors, paging
from terroir.plans.listings.cursors import Bookmarks
from terroir.plans.listings.loading import open_listings_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    records,
    collect_scan_metric,
)

CODES = ["", "01004", "2A004", "69001", "69001", "69001", "é.-", None]
LISTINGS = [
    {"annonce_id": f"{index * 7919 % 2400:04}", "code_commune": CODES[index % 8]}
    for index in range(2400)
]
SORTED_LISTING_IDS = [
    row["annonce_id"]
    for row in sorted(
        LISTINGS, key=lambda row: (CODES.index(row["code_commune"]), row["annonce_id"])
    )
]


@pytest.fixture(scope="module")
def listings(spark, tmp_path_factory):
    table = replace(
        open_listings_table(spark, str(tmp_path_factory.mktemp("listings"))),
        rows_per_file=100,
    )
    table.append(make_dataframe(spark, "proprietes", LISTINGS))
    return table.read()


@pytest.fixture(scope="module")
def bookmarks(listings, tmp_path_factory) -> Bookmarks:
    return Bookmarks.write(
        listings, f"{tmp_path_factory.mktemp('marks')}/new", stride=109
    )


def collect_page_rows(page_df) -> list[dict]:
    return sorted(records(page_df), key=lambda row: row["row_in_page"])


@pytest.mark.parametrize("backwards", [False, True])
def test_cursor_pagination_returns_each_listing_once(listings, bookmarks, backwards):
    pages, cursor = [], None
    while not pages or pages[-1][0]["has_more"]:
        pages.append(
            collect_page_rows(
                cursors.fetch_page_by_cursor(
                    listings, cursor, 100, backwards, [bookmarks, None][len(pages) % 2]
                )
            )
        )
        cursor = pages[-1][0 if backwards else -1]["cursor"]
    assert [
        row["annonce_id"] for page in pages[:: -1 if backwards else 1] for row in page
    ] == SORTED_LISTING_IDS


def test_insert_between_page_fetches_does_not_duplicate_or_skip_rows(
    spark, listings, bookmarks
):
    cursor = collect_page_rows(cursors.fetch_page_by_cursor(listings))[-1]["cursor"]
    updated_df = listings.union(
        make_dataframe(spark, "proprietes", [{"annonce_id": "", "code_commune": ""}])
    )
    next_page_rows = collect_page_rows(
        cursors.fetch_page_by_cursor(updated_df, cursor, bookmarks=bookmarks)
    )
    assert [row["annonce_id"] for row in next_page_rows] == SORTED_LISTING_IDS[10:20]
    with pytest.raises(ValueError, match="new bookmarks"):
        cursors.fetch_page_by_number(updated_df, bookmarks, 2)


@pytest.mark.parametrize(
    ("page", "size"), [(1, 1), (110, 1), (22, 100), (343, 7), (25, 100)]
)
def test_bookmark_pagination_matches_offset_pagination(listings, bookmarks, page, size):
    expected = records(paging.fetch_page(listings, page, size))
    assert_same_rows(
        cursors.fetch_page_by_number(listings, bookmarks, page, size).drop("cursor"),
        expected,
    )


def test_deep_page_uses_predicate_pushdown_and_top_k_over_few_rows(
    listings, bookmarks, settings
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    deep_page_df = cursors.fetch_page_by_number(listings, bookmarks, 120)
    next_page_df = cursors.fetch_page_by_cursor(
        listings,
        collect_page_rows(deep_page_df.select("*"))[-1]["cursor"],
        bookmarks=bookmarks,
    )
    for page_df in (deep_page_df, next_page_df):
        plan = get_executed_plan(page_df)
        assert (
            "GreaterThan(code_commune,69001)" in plan
            and "TakeOrderedAndProject" in plan
            and "Exchange" not in plan
        )
        assert collect_scan_metric(page_df, "numOutputRows")[0] <= 500


@pytest.mark.parametrize("cursor", ["", "01004", "3.30", "FF.30", "-.30\n"])
def test_rejects_malformed_cursor(listings, cursor):
    with pytest.raises(ValueError):
        cursors.fetch_page_by_cursor(listings, cursor)
