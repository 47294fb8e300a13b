"""Benchmark decontamination of training documents using winnowing fingerprints.

Documents and benchmark items are fingerprinted and joined on the fingerprint. Each match is then expanded to its
surrounding windows, which are compared word for word, so hashing causes no false negatives or false positives. A
fixed-size bitmap of the benchmark fingerprints lets tasks filter out nearly all non-matching fingerprints before they
are written; full texts are not shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm.corpus import document_key, key_by_document
from terroir.llm.hash_filter import FILTER_BITS, HashFilter
from terroir.llm.winnowing import FINGERPRINTS_TYPE, winnow
from terroir.llm.words import TokenizedTexts, iter_batch_slices, split_words
from terroir.operators.evaluation import (
    with_column_once,
    get_shuffle_partitions,
    spread,
)
from terroir.operators.joins import join_lookup
from terroir.workspace import materialize, materialize_with_metrics

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram_words: int = 6,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Find every occurrence in `docs` of `window` consecutive words of a `benchmark` item (`item_id`, `text`).

    A shorter item is treated as a single window. Text is split into words on non-alphanumeric ASCII characters, and
    A-Z is lowercased. `gram_words` (the k-gram size) and `filter_bits` (the bitmap has 2 ** `filter_bits` bits) affect
    only performance.

    Returns one row per input row: the `document` key, `doc_id`, `n_words`, `n_hit` (the number of words covered by a
    match), the maximal `spans` of matched words (zero-based word offsets, `start` inclusive and `end` exclusive) and
    `items` (the sorted IDs of the matched items).

    Null texts have zero words, and long texts are never truncated. An item with a null ID counts as contamination but
    is omitted from `items`; items that share an ID are listed once. Duplicate documents get identical results. Other
    columns are ignored. Empty `docs` yields no rows, and an empty benchmark yields no matches.
    """
    fingerprinted_docs, occurrences, benchmark_windows = _find_candidate_windows(
        docs, benchmark, window, gram_words, filter_bits
    )
    # Many items often share the same instruction, so join occurrences to a hash of each item set to avoid fan-out.
    window_items = benchmark_windows.groupBy("window").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    window_items = materialize(
        window_items.withColumn("item_set", _hash_array("items"))
    )
    matches = occurrences.join(window_items.select("window", "item_set"), "window")
    overlaps = materialize(_with_items(materialize(_overlaps(matches)), window_items))
    return (
        fingerprinted_docs.drop("fingerprints")
        .join(overlaps, "document", "left")
        .select(
            "document",
            "document.doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "items")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram_words: int = 6,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, preserving all columns."""
    _, occurrences, benchmark_windows = _find_candidate_windows(
        docs, benchmark, window, gram_words, filter_bits
    )
    contaminated = occurrences.join(
        benchmark_windows.select("window").distinct(), "window", "left_semi"
    ).select("document")
    return (
        key_by_document(docs)
        .join(materialize(contaminated.distinct()), "document", "left_anti")
        .select("row.*")
    )


def _find_candidate_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    gram_words: int,
    filter_bits: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprinted documents, their windows around each fingerprint match, and the benchmark windows."""
    if min(window, gram_words) < 1:
        raise ValueError("windows and k-grams have at least one word")
    items, metrics = materialize_with_metrics(
        _fingerprint_benchmark(benchmark, window, gram_words),
        spans=F.collect_set(F.least("n_words", F.lit(window))),
    )
    item_fingerprints = items.select("item_id", F.inline("fingerprints"))
    spans = sorted({window, *metrics["spans"]} - {0})
    hash_filter = HashFilter.of(item_fingerprints, F.col("fingerprint"), filter_bits)
    fingerprinted_docs = materialize(
        _fingerprint_documents(docs, spans, gram_words, hash_filter)
    )
    join_keys = materialize(item_fingerprints.select("fingerprint").distinct())
    hits = fingerprinted_docs.select("document", F.inline("fingerprints")).join(
        join_keys, "fingerprint", "left_semi"
    )
    # Expand both sides before joining them, so a document is never paired with an item that shares only a k-gram.
    return (
        fingerprinted_docs,
        _expand_to_windows(hits),
        _expand_to_windows(item_fingerprints),
    )


def _with_items(overlaps: DataFrame, window_items: DataFrame) -> DataFrame:
    """Resolve each document's `item_sets` to `items`, expanding each distinct combination of sets only once."""
    combinations = overlaps.select(
        "combination", F.explode("item_sets").alias("item_set")
    ).distinct()
    item_sets = window_items.select("item_set", "items").dropDuplicates(["item_set"])
    joined = join_lookup(
        combinations.repartition(get_shuffle_partitions(overlaps), "combination"),
        item_sets,
        ["item_set"],
    )
    exploded = joined.select("combination", F.explode("items").alias("item"))
    items_by_combination = exploded.groupBy("combination").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return join_lookup(
        overlaps.drop("item_sets"), items_by_combination, ["combination"], "left"
    )


def _hash_array(column_name: str) -> Column:
    return F.unhex(F.sha2(F.to_json(column_name), 256))


def _fingerprint_benchmark(
    benchmark: DataFrame, window: int, gram_words: int
) -> DataFrame:
    def compute_fingerprints(words: TokenizedTexts) -> pa.ListArray:
        item_spans = np.minimum(np.diff(words.bounds), window)
        return winnow(
            words,
            {span: item_spans == span for span in {window, *item_spans.tolist()} - {0}},
            gram_words,
        )

    return _fingerprint_rows(benchmark.select("item_id", "text"), compute_fingerprints)


def _fingerprint_documents(
    docs: DataFrame, spans: list[int], gram_words: int, hash_filter: HashFilter
) -> DataFrame:
    def compute_fingerprints(words: TokenizedTexts) -> pa.ListArray:
        all_texts_mask = np.ones(len(words.bounds) - 1, bool)
        return winnow(
            words, dict.fromkeys(spans, all_texts_mask), gram_words, hash_filter.admits
        )

    return _fingerprint_rows(
        spread(docs.select("doc_id", "text")).select(document_key(), "text"),
        compute_fingerprints,
    )


def _fingerprint_rows(
    df: DataFrame, fingerprints: Callable[[TokenizedTexts], pa.ListArray]
) -> DataFrame:
    """Tokenize and fingerprint each row, mapping (key, `text`) to (key, `n_words`, `fingerprints`)."""
    key_field = df.schema[0]

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            words = split_words(chunk["text"], _SEPARATORS)
            columns = {
                "n_words": np.diff(words.bounds),
                "fingerprints": fingerprints(words),
            }
            yield pa.record_batch({key_field.name: chunk[key_field.name], **columns})

    schema = f"{key_field.name} {key_field.dataType.simpleString()}, n_words bigint, fingerprints {FINGERPRINTS_TYPE}"
    return df.mapInArrow(fingerprint_batches, schema)


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per `window` that selected it, with that window's `start` offset."""
    shifted = fingerprints.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("span")))
    )
    window = F.array_join(F.slice("words", F.col("shift") + 1, F.col("span")), " ")
    return shifted.withColumns(
        {"window": window, "start": F.col("start") + F.col("shift")}
    )


def _overlaps(occurrences: DataFrame) -> DataFrame:
    """Merge each document's matched windows into maximal spans."""
    doc_matches = occurrences.groupBy("document").agg(
        F.collect_set(F.struct("start", "span")).alias("windows"),
        F.sort_array(F.collect_set("item_set")).alias("item_sets"),
    )
    window_positions = F.expr(
        "transform(windows, window -> sequence(window.start, window.start + window.span - 1))"
    )
    hit_positions = F.sort_array(F.array_distinct(F.flatten(window_positions)))
    starts = F.expr("filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)")
    ends = F.expr("filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)")
    spans = F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    columns = {
        "n_hit": F.size("hit").cast("long"),
        "spans": spans,
        "combination": _hash_array("item_sets"),
    }
    return (
        with_column_once(doc_matches, "hit", hit_positions)
        .withColumns(columns)
        .drop("windows", "hit")
    )
