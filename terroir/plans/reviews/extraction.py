"""Extract typed review records from saved review pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import review_page_code
from terroir.functions.dates import parse_day_first
from terroir.functions.numbers import parse_decimal
from terroir.functions.text import empty_as_null
from terroir.sources.markup import (
    Element,
    Page,
    first,
    filter_by_attribute,
    filter_by_class,
)
from terroir.sources.pages import REVIEW_BUCKET, extract_numbered_records, select_pages

# On a review element this attribute holds the review id; on a vote button, 1 for likes and 0 for dislikes.
_THUMB_ATTRIBUTE = "data-pouce"

_REVIEW_STRINGS = (
    "id string, author string, day string, rating string, text_fr string, "
    "criteria array<struct<title: string, value: string>>, likes string, dislikes string, top boolean"
)


def extract_reviews(objects: DataFrame) -> DataFrame:
    """Return one row per review on each page, including duplicates, using the store's column names.

    A review without an id gets a fallback id built from its commune, author and date. Unparseable fields are null,
    except vote counts, which default to 0.
    """
    reviews = extract_numbered_records(
        select_pages(objects, REVIEW_BUCKET),
        _parse_reviews,
        _REVIEW_STRINGS,
        "review_no",
    )
    fallback_id = F.concat_ws(
        "-",
        *(
            F.coalesce(name, F.lit("None"))
            for name in ("code_commune", "author", "day")
        ),
    )
    return reviews.withColumn("code_commune", review_page_code("source")).select(
        "source",
        "review_no",
        F.coalesce(empty_as_null("id"), fallback_id).alias("comment_id"),
        "code_commune",
        "author",
        parse_decimal("rating").alias("note_total"),
        _ratings_by_criterion("criteria").alias("notes"),
        parse_day_first("day").alias("date"),
        "text_fr",
        *(
            F.zeroifnull(F.col(vote_col).try_cast("int")).alias(vote_col)
            for vote_col in ("likes", "dislikes")
        ),
        "top",
        "saved_at",
    )


def format_ratings(ratings_col: str) -> Column:
    """Format a map of ratings as `title=value` pairs, sorted by title and joined by `;`."""
    pairs = F.transform(
        F.sort_array(F.map_entries(ratings_col)),
        lambda entry: F.concat_ws("=", entry.key, entry.value),
    )
    return F.array_join(pairs, ";")


def _ratings_by_criterion(criteria_col: str) -> Column:
    """Map criterion titles to integer ratings, dropping non-integers and keeping the last value for each title."""
    typed_criteria = F.col(criteria_col).try_cast(
        "array<struct<title: string, value: int>>"
    )
    reversed_criteria = F.reverse(
        F.filter(typed_criteria, lambda entry: entry.value.isNotNull())
    )
    deduplicated = F.filter(
        reversed_criteria,
        lambda entry, i: F.array_position(reversed_criteria.title, entry.title)
        == i + 1,
    )
    return F.map_from_entries(deduplicated)


def _parse_reviews(page: Page) -> list[tuple]:
    return [
        _parse_review(page, review)
        for review in filter_by_class(page.elements, "commentaire", "div")
    ]


def _parse_review(page: Page, review: Element) -> tuple:
    descendants = [element for element in page.inside(review) if element.classes]

    def get_first_text(elements: list[Element]) -> str | None:
        return page.trimmed_text(first(elements), " ")

    def find_spans(containers: list[Element]) -> list[Element]:
        return [
            element
            for container in containers
            for element in page.inside(container)
            if element.tag == "span"
        ]

    criteria = [
        span
        for span in find_spans(filter_by_class(descendants, "notes", "div"))
        if "title" in span.attributes
    ]
    vote_buttons = filter_by_class(descendants, "pouce")
    return (
        review.attributes.get(_THUMB_ATTRIBUTE),
        get_first_text(filter_by_class(descendants, "auteur")),
        get_first_text(filter_by_class(descendants, "date")),
        get_first_text(filter_by_class(descendants, "note_total")),
        get_first_text(filter_by_class(descendants, "description", "p")),
        [(span.attributes["title"], get_first_text([span])) for span in criteria],
        get_first_text(
            find_spans(filter_by_attribute(vote_buttons, _THUMB_ATTRIBUTE, "1"))
        ),
        get_first_text(
            find_spans(filter_by_attribute(vote_buttons, _THUMB_ATTRIBUTE, "0"))
        ),
        "topcommentaire" in review.classes,
    )
