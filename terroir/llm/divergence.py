"""Audit vocabulary divergence between the sources of a corpus, per language.

Each source assigns a smoothed probability p, scaled by 10^9, to every term in its language's vocabulary. All terms
unseen in that source get the same probability z. The L1 distance between sources a and b is the sum of |p_a - p_b| over
the vocabulary. It is computed from the nonzero counts alone:

    distance = sum |p_a - z_b| + sum |p_b - z_a| - V |z_a - z_b| + corrections

The two sums need only each source's probability histogram, and are exact for terms that occur in at most one of the
two sources. Terms that occur in both need a correction. Corrections are computed from frequent-pattern trees (FP-trees)
over the per-term count vectors, where the many terms with similar counts share prefixes. All arithmetic is on integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.llm.corpus import null_as_empty
from terroir.llm.pattern_tree import PatternTree
from terroir.llm.words import sizes_to_offsets, iter_batch_slices, split_words
from terroir.operators.evaluation import get_shuffle_partitions, spread
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import top_per_group
from terroir.workspace import materialize

PROBABILITY_SCALE = 10**9

# All non-alphabetic ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_GROUP_KEYS = ["lang", "source"]
_PAIR_KEYS = [*_GROUP_KEYS, "other"]
_COUNTS_SCHEMA = "lang string, source string, term string, count bigint, docs bigint"


@dataclass(frozen=True)
class TermDistributions:
    """Smoothed term probabilities for each language and source.

    `used` has one row per observed (`lang`, `source`, `term`), with the term's probability in the source (`share`) and
    in the language (`lang_share`), and the source's unseen-term probability (`unused`). `sources` has one row per
    (`lang`, `source`), with `unused`, the number of unseen terms (`n_unused`) and the language's `vocabulary` size.
    """

    used: DataFrame
    sources: DataFrame


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Report, per `lang` and `source`, the distances to the language's other sources and the overrepresented terms.

    Where `part` is "pair", `item` is another source and `value` is the distance to it. Where `part` is "term", `item`
    is one of the `top_terms` terms whose probability most exceeds the language-wide probability, and `value` is the
    difference. `rank` starts at 1 and orders by descending value, with ties broken by item. See
    `compute_term_distributions` for tokenization and edge cases.
    """
    distributions = compute_term_distributions(docs, min_documents, smoothing)
    sort_order = [F.desc("value"), "item"]
    pairs = compute_source_distances(distributions).selectExpr(
        *_GROUP_KEYS, "'pair' AS part", "other AS item", "distance AS value"
    )
    term_deltas = distributions.used.selectExpr(
        *_GROUP_KEYS, "'term' AS part", "term AS item", "share - lang_share AS value"
    )
    ranked_pairs = pairs.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*sort_order)),
    )
    return ranked_pairs.union(
        top_per_group(
            term_deltas.filter("value > 0"), _GROUP_KEYS, sort_order, top_terms
        )
    )


def compute_term_distributions(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5
) -> TermDistributions:
    """Count the terms in `docs` (`lang`, `source`, `text`) and convert the counts to smoothed probabilities.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V
    terms that appear in at least `min_documents` of its rows. Given N occurrences of vocabulary terms, a term with
    count c gets the scaled probability 1 + floor(10^9 (c + `smoothing`) / (N + `smoothing` V)).

    A null language, source or text is treated as an empty string. Sources with no terms are still included, and if V
    is 0 all distances are 0. Long texts are never truncated, and duplicate rows are counted each time. Ids and other
    columns are ignored, and empty input returns no rows.
    """
    if smoothing < 1:
        raise ValueError("smoothing is a whole number from 1")
    texts = docs.select(
        *(null_as_empty(name).alias(name) for name in [*_GROUP_KEYS, "text"])
    )
    partial_counts = spread(texts).mapInArrow(_count_terms, _COUNTS_SCHEMA)
    counts = partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")
    )
    # After aggregation a term has one row per source, so frequent terms do not skew this window.
    term_window = Window.partitionBy("term", "lang")
    counts_with_totals = counts.withColumns(
        {
            "docs": F.sum("docs").over(term_window),
            "lang_count": F.sum("count").over(term_window),
        }
    )
    vocab_counts = materialize(
        counts_with_totals.filter(F.col("docs") >= min_documents).drop("docs")
    )

    source_totals = vocab_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("total"), F.count("*").alias("n_used")
    )
    lang_totals = vocab_counts.groupBy("lang").agg(
        F.sum("count").alias("lang_total"), F.count_distinct("term").alias("vocabulary")
    )
    sources = (
        texts.select(*_GROUP_KEYS).distinct().join(source_totals, _GROUP_KEYS, "left")
    )
    sources = join_lookup(sources, lang_totals, ["lang"], "left").fillna(0)

    def smoothed_probability(count: str, total: str) -> Column:
        scaled = f"CAST({count} + {smoothing} AS DECIMAL(20)) * {PROBABILITY_SCALE}"
        return F.expr(
            f"1 + {scaled} DIV greatest({total} + {smoothing} * vocabulary, 1)"
        )

    sources = materialize(
        sources.withColumn("unused", smoothed_probability("0", "total"))
    )
    probabilities = [
        smoothed_probability("count", "total").alias("share"),
        smoothed_probability("lang_count", "lang_total").alias("lang_share"),
    ]
    return TermDistributions(
        materialize(
            vocab_counts.join(sources, _GROUP_KEYS).select(
                *_GROUP_KEYS, "term", "unused", *probabilities
            )
        ),
        sources.selectExpr(
            *_GROUP_KEYS, "unused", "vocabulary - n_used AS n_unused", "vocabulary"
        ),
    )


def compute_source_distances(distributions: TermDistributions) -> DataFrame:
    """Compute the L1 `distance` for each (`source`, `other`) pair within a `lang`. Two billion means no overlap."""
    contributions = _baseline_distances(distributions).union(
        _shared_term_corrections(distributions.used)
    )
    symmetrized = contributions.selectExpr(
        "lang", "stack(2, source, other, other, source) AS (source, other)", "amount"
    )
    return symmetrized.groupBy(*_PAIR_KEYS).agg(F.sum("amount").alias("distance"))


def _baseline_distances(distributions: TermDistributions) -> DataFrame:
    """Compute each source's |p - z| contributions against every other source's z.

    The source that sorts first in each pair also subtracts V |z_a - z_b|.
    """
    histogram = distributions.used.groupBy(*_GROUP_KEYS, "share").agg(
        F.count("*").alias("terms"), F.lit(0).alias("taken_off")
    )
    histogram = histogram.union(
        distributions.sources.select(*_GROUP_KEYS, "unused", "n_unused", "vocabulary")
    )
    # The report has a row per pair of sources in a language. Salt the join key to spread a language over many tasks.
    num_salts = get_shuffle_partitions(histogram)
    join_keys = ["lang", "salt"]
    salted = histogram.withColumn(
        "salt", F.pmod(F.hash("source", "share"), num_salts)
    ).repartition(num_salts, *join_keys)
    explode_salts_expr = f"explode(sequence(0, {num_salts - 1})) AS salt"
    other_sources = distributions.sources.selectExpr(
        "lang", "source AS other", "unused", explode_salts_expr
    )
    amount = F.expr("abs(share - unused) * (terms - IF(source < other, taken_off, 0))")
    return (
        salted.join(other_sources, join_keys)
        .filter("source != other")
        .select(*_PAIR_KEYS, amount.alias("amount"))
    )


def _shared_term_corrections(observed_terms: DataFrame) -> DataFrame:
    """Compute the distance corrections for terms that occur in both sources of a pair.

    Each term becomes a path of its sorted sources, each with the probability derived from its count. Sorting brings
    paths with a common prefix into the same tree. Corrections are additive, so the paths can be split at any point
    into trees of bounded size.
    """
    path = F.sort_array(F.collect_list(F.struct("source", "share", "unused"))).alias(
        "path"
    )
    path_counts = (
        observed_terms.groupBy("lang", "term")
        .agg(path)
        .filter(F.size("path") > 1)
        .groupBy("lang", "path")
        .count()
    )
    # Range partitioning samples its keys, so use hashes of increasingly long prefixes instead of the full paths.
    prefix_hashes = [
        F.xxhash64("lang", F.slice("path", 1, length)) for length in (1, 2, 4)
    ] + [F.xxhash64("path")]
    partitioned = (
        materialize(path_counts)
        .repartitionByRange(get_shuffle_partitions(observed_terms), *prefix_hashes)
        .sortWithinPartitions("lang", "path")
    )
    return partitioned.mapInArrow(
        _compute_pair_corrections,
        "lang string, source string, other string, amount bigint",
    )


def _compute_pair_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_rows = batch.filter(pc.equal(batch["lang"], lang))
            for corrections in _tree_corrections(
                lang_rows["path"], lang_rows["count"].to_numpy()
            ):
                yield from corrections.add_column(
                    0, "lang", pa.repeat(lang, len(corrections))
                ).to_batches()


def _tree_corrections(
    paths: pa.ListArray, path_counts: np.ndarray
) -> Iterator[pa.Table]:
    """Yield (`source`, `other`, `amount`) tables, visiting each node-ancestor pair in the FP-tree of `paths` once."""
    source_names, probabilities, unseen_probabilities = paths.flatten().flatten()
    encoded = source_names.dictionary_encode()
    source_ids, probabilities = (
        encoded.indices.to_numpy().astype(np.int64),
        probabilities.to_numpy(),
    )
    _, first_indices, items = np.unique(
        source_ids * (PROBABILITY_SCALE + 2) + probabilities,
        return_index=True,
        return_inverse=True,
    )
    tree = PatternTree.of_rows(
        items, sizes_to_offsets(paths.value_lengths().to_numpy()), path_counts
    )
    source, p, z = (
        values[first_indices[tree.items]]
        for values in (source_ids, probabilities, unseen_probabilities.to_numpy())
    )
    for a, b in tree.nodes_and_ancestors():
        correction = (
            abs(p[a] - p[b]) - abs(p[a] - z[b]) - abs(z[a] - p[b]) + abs(z[a] - z[b])
        )
        weighted = pa.table(
            {
                "source": source[a],
                "other": source[b],
                "amount": tree.weights[a] * correction,
            }
        )
        pair_totals = weighted.group_by(
            ["source", "other"], use_threads=False
        ).aggregate([("amount", "sum")])
        decoded = {
            side: encoded.dictionary.take(pair_totals[side])
            for side in ("source", "other")
        }
        yield pa.table({**decoded, "amount": pair_totals["amount_sum"]})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts and document frequencies per language and source for each chunk of texts."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        chunk = chunk.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        words = split_words(chunk["text"], _SEPARATORS)
        encoded = words.spellings.dictionary_encode()
        doc_indices = np.repeat(np.arange(len(chunk)), np.diff(words.bounds))
        term_doc_keys, counts = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(chunk) + doc_indices,
            return_counts=True,
        )
        term_ids, doc_indices = np.divmod(term_doc_keys, len(chunk))
        keys = [
            term_ids,
            *(
                chunk[name].dictionary_encode().indices.to_numpy()[doc_indices]
                for name in _GROUP_KEYS
            ),
        ]
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        yield pa.record_batch(
            {
                **{
                    name: chunk[name].take(doc_indices[group_starts])
                    for name in _GROUP_KEYS
                },
                "term": encoded.dictionary.cast(pa.binary())
                .view(pa.string())
                .take(term_ids[group_starts]),
                "count": np.add.reduceat(counts, group_starts),
                "docs": np.diff(group_starts, append=len(term_doc_keys)),
            }
        )
