"""Build one sidebar document per map area, containing its breadcrumb, listings and top review terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS
from terroir.functions.text import STOP_WORDS, distinct_tokens
from terroir.operators.evaluation import get_shuffle_partitions, spread
from terroir.plans.listings.paging import get_first_pages, count_listings_by_area
from terroir.plans.reviews.labels import POLAR_LABELS
from terroir.plans.reviews.terms import get_top_terms_per_group, count_reviews_per_token
from terroir.plans.territory.hierarchy import (
    build_breadcrumbs,
    expand_to_commune_and_departement,
)
from terroir.workspace import materialize, materialize_with_metrics

SIDEBAR_STOP_WORDS = (*STOP_WORDS, "plus", "très")
PAGE_SIZE, TOP_TERMS, TERMS_PER_SIDE = 10, 5, 10

_TERMS = "array<struct<rank: int, token: string>>"
SIDEBAR_SCHEMA = f"""id string, niveau string, code string, libelle string,
    breadcrumb array<struct<step: int, step_niveau: string, step_code: string, step_libelle: string>>,
    listings bigint,
    first_page array<struct<row_in_page: int, annonce_id: string, titre: string, prix: double, surface: double,
        pieces: int, prix_m2: double, ville: string>>,
    top_terms {_TERMS}, positive_terms {_TERMS}, negative_terms {_TERMS}"""

_IDENTITY = ["id", *AREA_KEYS, "libelle"]
_TERM_LISTS = ["top_terms", "positive_terms", "negative_terms"]

# A mention is a (review, token) pair. Sizing term-count tasks by mention count bounds their memory usage.
_MENTIONS_PER_TASK = 100_000
# Areas above this threshold would skew a single task, so they are aggregated across multiple tasks.
_MOST_MENTIONS_GATHERED = _MENTIONS_PER_TASK // 5


def district(code: str) -> Column:
    """Return the code prefix shared by a commune and its département. A sidebar only reads its own district."""
    return F.substring(code, 1, 2)


def build_sidebars(
    areas: DataFrame,
    listings: DataFrame,
    documents: DataFrame,
    stop_words: Sequence[str] = SIDEBAR_STOP_WORDS,
    asked: DataFrame | None = None,
) -> DataFrame:
    """Build `breadcrumb`, `listings`, `first_page` and three term lists for all `areas`, or the `asked` subset.

    Listings and reviews count toward their commune and the département derived from its code, so regions have none.
    Lists with no data are empty arrays. An area's sidebar is independent of which other areas are requested.
    """
    if asked is not None:
        prefixes = asked.select(district("code").alias("start")).distinct()
        in_district = district("code_commune") == F.col("start")
        listings, documents = (
            df.join(prefixes, in_district, "left_semi") for df in (listings, documents)
        )
    array_sources = {
        "breadcrumb": (build_breadcrumbs(areas), "step"),
        "first_page": (get_first_pages(listings, PAGE_SIZE), "row_in_page"),
    }
    sidebars = (
        (areas if asked is None else asked)
        .select(*_IDENTITY)
        .join(count_listings_by_area(listings), AREA_KEYS, "left")
    )
    for name, (df, sort_key) in array_sources.items():
        entries = F.sort_array(
            F.collect_list(F.struct(sort_key, *df.drop(*AREA_KEYS, sort_key).columns))
        )
        sidebars = sidebars.join(
            df.groupBy(*AREA_KEYS).agg(entries.alias(name)), AREA_KEYS, "left"
        )
    sidebars = sidebars.join(
        _compute_top_terms(documents, stop_words), AREA_KEYS, "left"
    )
    array_columns = (
        F.coalesce(name, F.array()).alias(name)
        for name in [*array_sources, *_TERM_LISTS]
    )
    return sidebars.select(
        *_IDENTITY, F.zeroifnull("total_items").alias("listings"), *array_columns
    )


def summarise_sidebars(sidebars: DataFrame) -> DataFrame:
    """Flatten each sidebar, converting its arrays to space-separated codes, ids or tokens."""
    return sidebars.select(
        *_IDENTITY,
        F.array_join("breadcrumb.step_code", " ").alias("breadcrumb"),
        "listings",
        F.array_join("first_page.annonce_id", " ").alias("first_page"),
        *(F.array_join(f"{name}.token", " ").alias(name) for name in _TERM_LISTS),
    )


def _compute_top_terms(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute each area's three term lists in one scan of the text. Omit counts, which change with every review.

    Small areas have nearly as many distinct terms as mentions, so each is sent to one partition, then counted and
    ranked without another shuffle. Large areas repeat their terms, so they use map-side aggregation instead.
    """
    tokenised = spread(documents).withColumn(
        "tokens", distinct_tokens("text_fr", stop_words)
    )
    review_words = tokenised.select(
        "code_commune",
        "sentiment",
        F.array_join("tokens", " ").alias("words"),
        F.size("tokens").alias("mentions"),
    )
    reviews, metrics = materialize_with_metrics(
        review_words, mentions=F.zeroifnull(F.sum("mentions"))
    )
    area_reviews = expand_to_commune_and_departement(reviews.filter("mentions > 0"))

    mention_counts = area_reviews.groupBy(*AREA_KEYS).agg(
        F.sum("mentions").alias("mentions")
    )
    large_areas = materialize(
        mention_counts.filter(F.col("mentions") > _MOST_MENTIONS_GATHERED).select(
            *AREA_KEYS
        )
    )
    num_partitions = max(
        get_shuffle_partitions(reviews), metrics["mentions"] // _MENTIONS_PER_TASK
    )
    small_area_reviews = area_reviews.join(
        large_areas, AREA_KEYS, "left_anti"
    ).repartition(num_partitions, *AREA_KEYS)
    large_area_reviews = area_reviews.join(large_areas, AREA_KEYS, "left_semi")

    def collect_terms(part: str, limit: int) -> Column:
        entry = F.when(
            (F.col("part") == part) & (F.col("rank") <= limit),
            F.struct("rank", "token"),
        )
        return F.sort_array(F.collect_list(entry)).alias(f"{part}_terms")

    ranked = _rank_terms(small_area_reviews).union(_rank_terms(large_area_reviews))
    return ranked.groupBy(*AREA_KEYS).agg(
        collect_terms("top", TOP_TERMS),
        *(collect_terms(label, TERMS_PER_SIDE) for label in POLAR_LABELS),
    )


def _rank_terms(reviews: DataFrame) -> DataFrame:
    """Return the top `words` per area and `part`: "top" covers all reviews, and each polar label covers its own."""
    top, label = F.lit("top"), F.col("sentiment")
    parts = F.when(label.isin(*POLAR_LABELS), F.array(top, label)).otherwise(
        F.array(top)
    )
    keys = [*AREA_KEYS, "part"]
    counts = count_reviews_per_token(
        reviews.withColumn("part", F.explode(parts)),
        keys,
        token_list=F.split("words", " "),
    )
    return get_top_terms_per_group(counts, keys, max(TOP_TERMS, TERMS_PER_SIDE))
