"""Line-level deduplication across documents, using only DataFrame functions.

Line hashes are added to a `LineIndex` in batches. Each batch is anti-joined (sort-merge) against the runs of earlier
batches to find its previously unseen lines. Texts are shuffled at most once, to join them with the line numbers to
remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    key_by_document,
    null_as_empty,
)
from terroir.llm.line_index import LineIndex
from terroir.operators.evaluation import with_column_once, spread
from terroir.operators.joins import join_lookup
from terroir.workspace import materialize, scratch_folder

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_duplicate_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    index: LineIndex | None = None,
) -> DataFrame:
    """Drop lines whose key occurs in at least `min_documents` documents, except from the one with the largest id.

    Lines are split on line feeds. A key is the line with ASCII whitespace trimmed and A-Z lowercased; lines with keys
    shorter than `min_length` code points are always kept. Keys are compared by their SHA-256 truncated to 128 bits.
    The result does not depend on the number of `batches`. For incremental deduplication, pass the `index` of earlier
    deliveries: their documents are counted too and keep the lines they own, and `docs` are added to the index.
    Rerunning a delivery, whether it succeeded or was interrupted, is idempotent.

    Returns one row per input row: its `document` key, a `row` struct with the original columns, `kept_text`,
    `n_lines` and `n_dropped`. A null or empty text is one empty line. Rows with the same id count as one document, as
    do all rows with a null id, which rank last. Texts are never truncated. Empty input returns no rows.
    """
    occurrences = materialize(_extract_line_occurrences(docs, min_length))
    line_docs = occurrences.select("line_hash", "document.doc_id")
    # An existing index can be far larger than this delivery, so filter it to the delivery's lines before any shuffle.
    delivery, line_filter = (
        (_batch_checksum(line_docs), line_docs) if index else ("", None)
    )
    index = index or LineIndex(docs.sparkSession, scratch_folder(docs.sparkSession))
    index.add(
        *map(line_docs.where, _descending_id_ranges(docs, batches)), delivery=delivery
    )

    duplicates = materialize(
        index.entries(line_filter)
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    flagged = occurrences.join(duplicates, "line_hash").filter(
        ~F.col("document.doc_id").eqNullSafe(F.col("owner"))
    )
    flagged_by_doc = materialize(
        flagged.groupBy("document").agg(F.collect_set("line_no").alias("lost"))
    )
    return _remove_flagged_lines(
        key_by_document(docs).join(flagged_by_doc, "document", "left")
    )


def filter_by_retained_ratio(
    cleaned: DataFrame, docs: DataFrame, min_ratio: float = 0.2
) -> DataFrame:
    """Filter leftover fragments out of `cleaned`, the output of `drop_duplicate_lines` for `docs`.

    Line deduplication strips the long lines from a duplicate document, and later deduplication stages would not match
    the remainder. A row with dropped lines is therefore removed if it retains less than `min_ratio` of its characters
    or only whitespace, or if a larger id has identical original text. Rows with no dropped lines are always kept,
    including null and empty texts.
    """
    keys = materialize(docs.select(document_key())).select("document", "document.*")
    repeated_texts = (
        keys.groupBy("text_hash")
        .agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = (
        join_lookup(keys, repeated_texts, ["text_hash"])
        .filter("NOT doc_id <=> last_id")
        .select("document")
        .distinct()
    )
    flagged = cleaned.join(
        materialize(duplicates.withColumn("is_copy", F.lit(True))), "document", "left"
    )
    is_too_short = F.length(F.btrim("kept_text", F.lit(ASCII_WHITESPACE))) < F.greatest(
        min_ratio * F.length("row.text"), F.lit(1)
    )
    return flagged.filter(
        (F.col("n_dropped") == 0) | (F.isnull("is_copy") & ~is_too_short)
    ).drop("is_copy")


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the `document`, `line_no` and `line_hash` of every line long enough to be deduplicated."""
    keyed = spread(docs.select("doc_id", "text")).select(document_key(), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = with_column_once(
        lines, "line", F.btrim("line", F.lit(ASCII_WHITESPACE))
    ).filter(F.length("line") >= min_length)
    # `lower` is far faster than `translate`, but it would also lowercase non-ASCII letters.
    is_ascii = F.length("line") == F.octet_length("line")
    key = F.when(is_ascii, F.lower("line")).otherwise(
        F.translate("line", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return lines.select(
        "document",
        "line_no",
        F.unhex(F.substring(F.sha2(key, 256), 1, 32)).alias("line_hash"),
    )


def _batch_checksum(line_docs: DataFrame) -> str:
    """Return a checksum of a delivery's line hashes and ids, independent of row order and partitioning."""
    return str(
        line_docs.agg(
            F.sum(F.xxhash64("line_hash", "doc_id").cast("decimal(38)"))
        ).first()[0]
        or 0
    )


def _descending_id_ranges(docs: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split the ids into ranges of roughly equal size.

    Ranges are in descending order, so the first batch containing a line also has the largest id for that line.
    """
    quantiles = F.percentile_approx(
        "doc_id", [i / batches for i in range(batches)], 25 * batches
    )
    boundaries = set((docs.agg(quantiles).first()[0] or [])[1:])
    batch_index = sum(
        (F.when(F.col("doc_id") > boundary, 0).otherwise(1) for boundary in boundaries),
        F.lit(0),
    )
    return [batch_index == i for i in range(len(boundaries) + 1)]


def _remove_flagged_lines(df: DataFrame) -> DataFrame:
    text = null_as_empty("row.text")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "lost"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return with_column_once(df, "lines", F.split(text, "\n")).select(
        "document",
        "row",
        F.when(F.isnull("lost"), text).otherwise(cleaned_text).alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("lost")).cast("long").alias("n_dropped"),
    )
