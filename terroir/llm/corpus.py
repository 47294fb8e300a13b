"""Corpus table schemas and the conventions shared by all document operators.

A document table has `doc_id` and `text`. Both are nullable and may contain duplicates. Additional columns may have
any name, including names that the operators use for intermediate columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.ordering import first_per_group
from terroir.session import limit_arrow_batches
from terroir.workspace import materialize_with_metrics

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# ASCII whitespace: space and U+0009 to U+000D.
ASCII_WHITESPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply `limit_arrow_batches`, then read `<name>.parquet` from `data_dir` with its declared schema."""
    limit_arrow_batches(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def null_as_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(name, F.lit(""))


def document_key() -> Column:
    """Build `document`, a compact key for joining results back to their source rows.

    The key is never null and distinguishes different texts that share an ID. Duplicate rows have the same key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def key_by_document(docs: DataFrame) -> DataFrame:
    """Key rows by `document`, nesting their columns in the struct `row` to avoid clashes with intermediate columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def row_hash() -> Column:
    """Hash the struct `row` for tie-breaking. Casting to string first makes fields of any type hashable."""
    return F.xxhash64(F.col("row").cast("string"))


def keep_group_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one full row per `document` key that `leads` marks as its group's representative.

    `groups` must have one row per row of `docs`. Only keys with rows to drop are joined back to the texts.
    """
    key_counts = groups.groupBy("document", "leads").count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("count > 1 OR NOT leads"), repeated=F.count_if("leads")
    )
    keyed_docs = key_by_document(docs)
    deduplicated = keyed_docs.join(duplicate_keys, "document", "left_anti")
    if metrics["repeated"]:
        duplicate_representatives = keyed_docs.join(
            duplicate_keys.filter("leads"), "document", "left_semi"
        )
        deduplicated = deduplicated.union(
            first_per_group(duplicate_representatives, ["document"], [row_hash()])
        )
    return deduplicated.select("row.*")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. A null ID is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
