"""Keyset pagination of the catalogue, which avoids computing row numbers for every page.

A cursor encodes a listing's sort key: its commune code and id. The adjacent page is fetched with a pushed-down
filter and a top-k, and listings inserted between requests do not cause others to be repeated or skipped.

Bookmarks are a sparse index of every nth listing's sort key, built once after a load. Any page lies between two of
them, so in a table clustered by commune code a page reads only one or two files, regardless of its offset.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from terroir.operators.ordering import nulls_last, with_row_number
from terroir.plans.listings.paging import MAX_PAGE_SIZE, check_paging, display_columns

_SORT_KEY = ["code_commune", "annonce_id"]
# Cursor format: `<commune code>.<id>`, both as hex-encoded UTF-8. A null commune code is encoded as a dash.
_CURSOR_PATTERN = re.compile(r"(?:-|((?:[0-9A-F]{2})*))\.((?:[0-9A-F]{2})*)")


class Place(NamedTuple):
    """A sort key in the catalogue, which is ordered by commune code (nulls last), then by id."""

    code_commune: str | None
    annonce_id: str

    @classmethod
    def of(cls, cursor: str) -> "Place":
        """Decode a cursor, raising ValueError if it is malformed."""
        if not (match := _CURSOR_PATTERN.fullmatch(cursor)):
            raise ValueError(f"{cursor!r} is not a cursor")
        return cls(
            *(
                None if part is None else bytes.fromhex(part).decode()
                for part in match.groups()
            )
        )

    def beyond(self, backwards: bool = False, inclusive: bool = False) -> Column:
        """Build a pushdown-friendly predicate for the listings after this key, or before it if `backwards`."""
        code, identifier = map(F.col, _SORT_KEY)
        id_filter = (
            identifier < self.annonce_id if backwards else identifier > self.annonce_id
        )
        if inclusive:
            id_filter |= identifier == self.annonce_id
        if self.code_commune is None:
            return (
                code.isNotNull() | id_filter if backwards else code.isNull() & id_filter
            )
        code_filter = (
            code < self.code_commune
            if backwards
            else (code > self.code_commune) | code.isNull()
        )
        return code_filter | ((code == self.code_commune) & id_filter)


@dataclass(frozen=True)
class Bookmarks:
    """A sparse catalogue index. `marks` holds each entry's `position`, `code_commune`, `annonce_id` and `cursor`."""

    marks: DataFrame

    @classmethod
    def write(cls, listings: DataFrame, path: str, stride: int = 1000) -> "Bookmarks":
        """Write bookmarks for the first listing, every `stride`-th after it and the last to a new directory."""
        if stride <= MAX_PAGE_SIZE:
            raise ValueError(
                f"bookmarks must be more than a page of {MAX_PAGE_SIZE} apart"
            )
        numbered = with_row_number(
            listings.select(*_SORT_KEY), [], _sort_order(), "position"
        )
        position = F.col("position")
        marks = numbered.filter(
            (position % stride == 1) | (position == listings.count())
        )
        marks.select("position", *_SORT_KEY, _encode_cursor()).write.parquet(path)
        return cls(listings.sparkSession.read.parquet(path))

    def total_items(self) -> int:
        """Return the catalogue's row count at the time the bookmarks were written."""
        return self.marks.agg(F.max("position")).first()[0] or 0

    def nearest(
        self, condition: Column, limit: int, backwards: bool = False
    ) -> list[Row]:
        """Return up to `limit` bookmarks matching `condition`, ordered by position (descending if `backwards`)."""
        return (
            self.marks.filter(condition)
            .orderBy(F.desc("position") if backwards else "position")
            .take(limit)
        )


def fetch_page_by_cursor(
    listings: DataFrame,
    cursor: str | None = None,
    page_size: int = 10,
    backwards: bool = False,
    bookmarks: Bookmarks | None = None,
) -> DataFrame:
    """Fetch the page after `cursor`, or before it if `backwards`. Without a cursor, fetch the first or last listings.

    Each row has its own `cursor`, and `has_more` indicates whether more listings exist in that direction. `bookmarks`
    for the same catalogue also bound the other end of the scan, and remain usable after later loads.
    """
    check_paging(1, page_size)
    range_filter = F.lit(True) if cursor is None else Place.of(cursor).beyond(backwards)
    # The last two bookmarks can be adjacent rows, but three always span more than a page.
    if bookmarks and len(marks := bookmarks.nearest(range_filter, 3, backwards)) == 3:
        range_filter &= Place.of(marks[-1].cursor).beyond(not backwards, inclusive=True)
    order = [key.desc() for key in _sort_order()] if backwards else _sort_order()
    # Each task emits at most one page plus an extra row, which is used to compute `has_more`.
    candidates = listings.filter(range_filter).orderBy(*order).limit(page_size + 1)
    page_rows = (
        candidates.withColumn("has_more", F.count("*").over(_page_window()) > page_size)
        .orderBy(*order)
        .limit(page_size)
    )
    return _format_page(page_rows, "has_more")


def fetch_page_by_number(
    listings: DataFrame, bookmarks: Bookmarks, page: int, page_size: int = 10
) -> DataFrame:
    """Fetch the same page as `paging.fetch_page`, with cursors, scanning only between the two enclosing bookmarks.

    Raises ValueError if listings were added after the bookmarks were written, since page offsets have shifted.
    """
    check_paging(page, page_size)
    total = bookmarks.total_items()
    first_position = (page - 1) * page_size + 1
    position = F.col("position")
    if total != listings.count():
        raise ValueError("the catalogue has changed: write new bookmarks")
    page_rows = listings.limit(0)
    if first_position <= total:
        (start,) = bookmarks.nearest(position <= first_position, 1, backwards=True)
        (end,) = bookmarks.nearest(
            position >= min(first_position + page_size - 1, total), 1
        )
        range_filter = Place.of(start.cursor).beyond(inclusive=True) & Place.of(
            end.cursor
        ).beyond(True, inclusive=True)
        page_rows = (
            listings.filter(range_filter)
            .orderBy(*_sort_order())
            .offset(first_position - start.position)
            .limit(page_size)
        )
    totals = {"total_items": total, "total_pages": -(-total // page_size)}
    return _format_page(
        page_rows,
        *(F.lit(value).cast("long").alias(name) for name, value in totals.items()),
    )


def _sort_order() -> list[Column]:
    return [*nulls_last("code_commune"), F.col("annonce_id")]


def _encode_cursor() -> Column:
    return F.concat(
        F.coalesce(F.hex("code_commune"), F.lit("-")), F.lit("."), F.hex("annonce_id")
    ).alias("cursor")


def _format_page(page_rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    row_in_page = F.row_number().over(_page_window().orderBy(*_sort_order()))
    return page_rows.select(
        row_in_page.alias("row_in_page"),
        *display_columns(),
        _encode_cursor(),
        *extra_cols,
    )


def _page_window() -> WindowSpec:
    """Return a single-partition window over the few rows that remain after a top-k."""
    return Window.partitionBy(F.lit(0))
