"""Extract typed listing cards from saved result pages and deduplicate them by listing id."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import listing_page_code
from terroir.functions.numbers import format_decimal
from terroir.functions.text import WHITE_SPACE_PATTERN, trim_whitespace
from terroir.sources.markup import Element, Page, first, filter_by_attribute
from terroir.sources.pages import LISTING_BUCKET, extract_numbered_records, select_pages

# The `data-testid` values used to select elements of a result page.
TEST_ID_ATTRIBUTE = "data-testid"
HEADING_TEST_ID = "serp-title-variant-b-testid"
TILE_TEST_ID = "serp-core-classified-card-testid"
LINK_TEST_ID = "card-mfe-covering-link-testid"
CARD_TEST_ID = "cardmfe-description-box-text-test-id"
KEY_FACTS_TEST_ID = "classified-card-key-facts"
ADDRESS_TEST_ID = "cardmfe-description-box-address"

# Keywords that identify a card's title line, and the link title format: type - city - price - details.
TITLE_KEYWORD_PATTERN = re.compile(
    "vendre|louer|appartement|maison|duplex|studio", re.IGNORECASE
)
LINK_TITLE_PATTERN = rf"(?d)\A(.*?) - (.*?) - ([0-9{WHITE_SPACE_PATTERN}]+€) - (.*)"

LISTING_FIELDS = [
    "titre",
    "prix",
    "surface",
    "pieces",
    "ville",
    "source",
    "code_commune",
    "taille_terrain",
]
TITLE_PARTS = ["type", "ville", "prix", "details"]
TITLES_SCHEMA = "source string, tile_no int, raw_title string, type string, ville string, prix string, details string"

_SPACE_PATTERN = r"[ \x{A0}\x{202F}]"
_NUMBER_PATTERN = rf"(?<![0-9])[0-9]++(?:{_SPACE_PATTERN}[0-9]{{3}})*+(?:[.,][0-9]++)?"
_PRICE_LABEL_PATTERN = rf"\A[0-9{WHITE_SPACE_PATTERN}]+€\z"
_RAW_CARD_SCHEMA = (
    "text string, labels array<string>, titre string, ville string, key_facts string"
)


def extract_cards(objects: DataFrame) -> DataFrame:
    """Extract one row per card from each listing page, keeping duplicates. Missing or unparseable fields are null."""
    cards = extract_numbered_records(
        select_pages(objects, LISTING_BUCKET), _parse_cards, _RAW_CARD_SCHEMA, "card_no"
    )
    price_label = F.get(
        F.filter("labels", lambda label: label.rlike(_PRICE_LABEL_PATTERN)), 0
    )
    rooms = F.regexp_extract(
        "text", rf"(?iu)(?<![0-9])([0-9]++){WHITE_SPACE_PATTERN}+pièce", 1
    )
    return cards.select(
        "source",
        "card_no",
        listing_page_code("source").alias("code_commune"),
        "titre",
        F.regexp_replace(price_label, "[^0-9]", "").try_cast("double").alias("prix"),
        _extract_number_before_unit("text", "m²").alias("surface"),
        rooms.try_cast("int").alias("pieces"),
        "ville",
        _extract_number_before_unit(
            "key_facts", f"m²{_SPACE_PATTERN}de{_SPACE_PATTERN}terrain"
        ).alias("taille_terrain"),
        "saved_at",
    )


def listing_id() -> Column:
    """Hash price, surface, commune and city into an id. A price change yields a new id; a title change does not."""
    parts = [
        format_decimal("prix"),
        format_decimal("surface"),
        F.col("code_commune"),
        F.col("ville"),
    ]
    return F.substring(
        F.md5(F.concat_ws("_", *(F.coalesce(part, F.lit("None")) for part in parts))),
        1,
        16,
    )


def deduplicate_listings(cards: DataFrame) -> DataFrame:
    """Deduplicate by listing id, keeping the first card by page key and position and counting occurrences."""
    first_card = F.min_by(F.struct(*LISTING_FIELDS), F.struct("source", "card_no"))
    listings = cards.groupBy(listing_id().alias("annonce_id")).agg(
        first_card.alias("card"),
        F.count("*").alias("cards"),
        F.min("saved_at").alias("first_seen"),
        F.max("saved_at").alias("last_seen"),
    )
    price_per_m2 = F.when(
        F.col("card.surface") > 0, F.col("card.prix") / F.col("card.surface")
    )
    return listings.select(
        "annonce_id",
        "card.*",
        price_per_m2.alias("prix_m2"),
        "cards",
        "first_seen",
        "last_seen",
    )


def extract_link_titles(objects: DataFrame, tiles_per_page: int = 15) -> DataFrame:
    """Extract link titles from each page's first tiles, splitting those that match the format into four fields."""
    tiles = extract_numbered_records(
        select_pages(objects, LISTING_BUCKET),
        _parse_tiles,
        "raw_title string",
        "tile_no",
    )
    title = F.col("raw_title")
    parts = [
        F.when(
            title.rlike(LINK_TITLE_PATTERN),
            trim_whitespace(F.regexp_extract(title, LINK_TITLE_PATTERN, group)),
        ).alias(name)
        for group, name in enumerate(TITLE_PARTS, start=1)
    ]
    first_tiles = tiles.filter((F.col("tile_no") <= tiles_per_page) & title.isNotNull())
    return first_tiles.select("source", "tile_no", title, *parts)


def _extract_number_before_unit(text_col: str, unit_pattern: str) -> Column:
    number = F.regexp_extract(
        text_col, f"({_NUMBER_PATTERN}){_SPACE_PATTERN}?{unit_pattern}", 1
    )
    return F.translate(F.regexp_replace(number, _SPACE_PATTERN, ""), ",", ".").try_cast(
        "double"
    )


def _parse_cards(page: Page) -> list[tuple]:
    return [
        _parse_card(page, card)
        for card in filter_by_attribute(page.elements, TEST_ID_ATTRIBUTE, CARD_TEST_ID)
    ]


def _parse_card(page: Page, card: Element) -> tuple:
    descendants = page.inside(card)
    lines = (
        element
        for element in descendants
        if element.tag == "div" and "css-" in element.attributes.get("class", "")
    )
    return (
        page.text(card),
        [
            element.attributes["aria-label"]
            for element in (card, *descendants)
            if "aria-label" in element.attributes
        ],
        page.trimmed_text(
            first(
                line for line in lines if TITLE_KEYWORD_PATTERN.search(page.text(line))
            ),
            "",
        ),
        page.trimmed_text(
            first(filter_by_attribute(descendants, TEST_ID_ATTRIBUTE, ADDRESS_TEST_ID)),
            "",
        ),
        page.text(
            first(
                filter_by_attribute(descendants, TEST_ID_ATTRIBUTE, KEY_FACTS_TEST_ID)
            )
        ),
    )


def _parse_tiles(page: Page) -> list[tuple]:
    tiles = filter_by_attribute(page.elements, TEST_ID_ATTRIBUTE, TILE_TEST_ID)
    links = [
        first(filter_by_attribute(page.inside(tile), TEST_ID_ATTRIBUTE, LINK_TEST_ID))
        for tile in tiles
    ]
    return [(link.attributes.get("title") if link else None,) for link in links]
