"""Raw sales indexed by commune name for substring search.

Sorting does not help with substring matching, so a naive search scans every lot. There are far fewer names than
lots, so the search runs against a catalogue of distinct names instead, and Spark's dynamic partition pruning then
reads only the partitions that contain matching names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.text import strip_accents
from terroir.sources.shelves import ShelvedTable
from terroir.workspace import materialize

_INDEX_KEY = ["shelf", "nom_commune"]


def publish_sales(index: ShelvedTable, raw_sales: DataFrame) -> None:
    """Write all rows to the index unchanged, including duplicates and rows without a commune name."""
    index.publish(
        raw_sales,
        ["nom_commune"],
        lambda df: df.groupBy(*_INDEX_KEY).agg(F.count("*").alias("lots")),
    )


def suggest_names(
    index: ShelvedTable, search_terms: Sequence[str], normalize: bool = False
) -> DataFrame:
    """Return the commune names containing each search term, with their lot counts, reading only the catalogue."""
    return (
        _find_matching_names(index, search_terms, normalize)
        .groupBy("text", "nom_commune")
        .agg(F.sum("lots").alias("lots"))
    )


def search_sales(
    index: ShelvedTable, search_terms: Sequence[str], normalize: bool = False
) -> DataFrame:
    """Return the rows whose commune name contains each literal search term. Set `normalize` to ignore case and accents."""
    # Materializing lets Spark broadcast the matches when they are small. The filter is reapplied because dynamic
    # partition pruning requires a filter on this side of the join.
    matches = materialize(_find_matching_names(index, search_terms, normalize)).filter(
        _contains_text(normalize)
    )
    lots = index.rows()
    return lots.join(matches, _INDEX_KEY).select("text", *lots.drop("shelf").columns)


def _find_matching_names(
    index: ShelvedTable, search_terms: Sequence[str], normalize: bool
) -> DataFrame:
    exploded_terms = F.explode(F.lit(sorted(set(search_terms))).cast("array<string>"))
    return (
        index.catalogue()
        .withColumn("text", exploded_terms)
        .filter(_contains_text(normalize))
    )


def _contains_text(normalize: bool) -> Column:
    name, search_term = (
        strip_accents(F.lower(column)) if normalize else F.col(column)
        for column in ("nom_commune", "text")
    )
    return name.contains(search_term)
