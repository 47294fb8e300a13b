"""Ranked search of areas by name.

Matching is case-insensitive, accent-sensitive unless `fold_accents` is set, and has no wildcards. `match_rank` is
1 for an exact match, 2 for a prefix match, 3 for a substring match and 4 for a name that contains every
word of the term.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName
from terroir.functions.codes import AREA_KEYS
from terroir.functions.text import WHITE_SPACE_PATTERN, trim_whitespace, strip_accents
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import first_per_group, top_per_group
from terroir.plans.territory.hierarchy import filter_by_level

MIN_TERM_LENGTH = 2

# N-gram lengths used to index names. Each word is looked up by the longest n-grams that fit in it.
_NGRAM_LENGTHS = [1, 2, 3, 4, 6, 8, 12, 18]
_TIE_BREAK_COLUMNS = ["niveau", "libelle", "code"]
_OUTPUT_COLUMNS = ["term", "result_no", "match_rank", *AREA_KEYS, "libelle"]


def search(
    areas: DataFrame,
    terms: Sequence[str],
    level: str | None = None,
    limit: int = 10,
    fold_accents: bool = False,
) -> DataFrame:
    """Return the top `limit` areas for each term in a short list, using a single scan of the names."""
    names = _get_normalized_names(areas, level, fold_accents)
    search_terms = F.transform(
        F.lit(list(dict.fromkeys(terms))).cast("array<string>"),
        lambda term: F.struct(
            term.alias("term"),
            _normalize_text(trim_whitespace(term), fold_accents).alias("needle"),
        ),
    )
    return _select_top_matches(
        names.select("*", F.inline(search_terms)).filter(_is_searchable("term")),
        "term",
        limit,
    ).select(*_OUTPUT_COLUMNS)


def search_by_terms(
    areas: DataFrame,
    terms: DataFrame,
    level: str | None = None,
    limit: int = 10,
    fold_accents: bool = False,
) -> DataFrame:
    """Return the top `limit` areas for each distinct `term` in a DataFrame of any size.

    A matching name contains every n-gram of every word of the term. An equi-join on each term's rarest
    n-gram therefore narrows down the candidate names without missing any match.
    """
    terms = terms.filter(_is_searchable("term")).select("term").distinct()
    terms = terms.withColumn(
        "needle", _normalize_text(trim_whitespace("term"), fold_accents)
    )
    # Areas with the same name tie on every term, so only the first `limit` of them can appear in the results.
    names = top_per_group(
        _get_normalized_names(areas, level, fold_accents),
        ["name"],
        _TIE_BREAK_COLUMNS,
        limit,
    ).drop("rank")
    ngram_index = _explode_ngrams(
        names.withColumn("length", F.explode(F.lit(_NGRAM_LENGTHS))), "name"
    )

    words = terms.select("needle", F.explode(_words("needle")).alias("word"))
    ngram_length = F.array_max(
        F.filter(F.lit(_NGRAM_LENGTHS), lambda length: length <= F.length("word"))
    )
    term_ngrams = _explode_ngrams(words.withColumn("length", ngram_length), "word")
    ngram_counts = join_lookup(
        term_ngrams,
        ngram_index.groupBy("fragment").count().hint("merge"),
        ["fragment"],
        "left",
    )
    rarest_ngrams = first_per_group(
        ngram_counts, ["needle"], [F.asc_nulls_first("count"), "fragment"]
    )

    candidates = join_lookup(
        ngram_index.hint("merge"),
        rarest_ngrams.select("needle", "fragment"),
        ["fragment"],
    )
    return join_lookup(
        terms, _select_top_matches(candidates, "needle", limit), ["needle"]
    ).select(*_OUTPUT_COLUMNS)


def _normalize_text(text: ColumnOrName, fold_accents: bool) -> Column:
    return strip_accents(F.lower(text)) if fold_accents else F.lower(text)


def _is_searchable(term_col: str) -> Column:
    return F.length(trim_whitespace(term_col)) >= MIN_TERM_LENGTH


def _words(text_col: str) -> Column:
    return F.split(text_col, f"{WHITE_SPACE_PATTERN}+")


def _get_normalized_names(
    areas: DataFrame, level: str | None, fold_accents: bool
) -> DataFrame:
    named_areas = (filter_by_level(areas, level) if level else areas).filter(
        F.col("libelle").isNotNull()
    )
    return named_areas.select(
        *AREA_KEYS, "libelle", _normalize_text("libelle", fold_accents).alias("name")
    )


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per distinct character n-gram of `text_col`, where n is the row's `length`."""
    start_positions = F.sequence(F.lit(1), F.length(text_col) - F.col("length") + 1)
    return (
        df.filter(F.length(text_col) >= F.col("length"))
        .withColumn("start", F.explode(start_positions))
        .withColumn("fragment", F.substr(text_col, "start", "length"))
        .filter(F.position("fragment", text_col) == F.col("start"))
        .drop("start", "length")
    )


def _select_top_matches(candidates: DataFrame, group_col: str, limit: int) -> DataFrame:
    name, search_term = F.col("name"), F.col("needle")
    match_rank = (
        F.when(name == search_term, 1)
        .when(name.startswith(search_term), 2)
        .when(name.contains(search_term), 3)
        .when(F.forall(_words("needle"), lambda word: name.contains(word)), 4)
    )
    matches = candidates.withColumn("match_rank", match_rank).filter(
        F.col("match_rank").isNotNull()
    )
    return top_per_group(
        matches, [group_col], ["match_rank", *_TIE_BREAK_COLUMNS], limit, "result_no"
    )
