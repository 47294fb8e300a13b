"""Read the crawlers' object store from its table or from a directory tree.

An object is a row (`object_key`, `bucket_name`, `body`, `saved_at`). A page is an object whose key ends
in `.html` and whose body could be read.
"""

import logging
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from terroir.functions.text import decode_utf8
from terroir.operators.evaluation import spread
from terroir.session import limit_arrow_batches
from terroir.sources.markup import Page
from terroir.sources.trees import read_tree
from terroir.workspace import materialize_with_metrics, observe_metrics

log = logging.getLogger(__name__)

LISTING_BUCKET = "web-scraping"
REVIEW_BUCKET = "comment"


def is_html() -> Column:
    """Return a predicate matching object keys that end in `.html` (case-sensitive)."""
    return F.col("object_key").endswith(".html")


def is_page() -> Column:
    """Return a predicate matching HTML objects with a non-null, possibly empty, body."""
    return is_html() & F.col("body").isNotNull()


def read_object_tree(
    spark: SparkSession, root: str, bucket: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Read a directory tree as the objects of one bucket, keyed by path relative to `root`.

    Every file becomes an object, regardless of name or size. Only `.html` files are opened, and unreadable ones
    get a null body instead of failing the job. An optional `inventory` lists the files, as in `trees.read_tree`.
    """
    files = read_tree(spark, root, ".html", inventory)
    return files.select(
        "object_key", F.lit(bucket).alias("bucket_name"), "body", "saved_at"
    )


def filter_by_bucket(objects: DataFrame, bucket: str) -> DataFrame:
    """Return the objects in `bucket`."""
    return objects.where(F.col("bucket_name") == bucket)


def select_pages(objects: DataFrame, bucket: str) -> DataFrame:
    """Return a bucket's pages as (`source`, `saved_at`, `html`), dropping invalid UTF-8 bytes."""
    pages = filter_by_bucket(objects, bucket).where(is_page())
    return pages.select(
        F.col("object_key").alias("source"),
        "saved_at",
        decode_utf8("body").alias("html"),
    )


def has_pages(objects: DataFrame, bucket: str) -> bool:
    """Return whether a bucket contains any pages. The scan stops at the first match."""
    return not filter_by_bucket(objects, bucket).where(is_page()).isEmpty()


def extract_and_materialize(
    objects: DataFrame,
    bucket: str,
    extract: Callable[[DataFrame], DataFrame],
    **metrics: Column
) -> tuple[DataFrame | None, dict[str, Any]]:
    """Run `extract` on a bucket and return the materialized result (None if there are no pages) and its metrics.

    The same pass computes `metrics` on the extracted rows and counts `unreadable` objects, logging a warning if any.
    """
    objects = filter_by_bucket(objects, bucket)
    is_unreadable = is_html() & F.col("body").isNull()
    input_metrics = {
        "pages": F.count_if(is_page()),
        "unreadable": F.count_if(is_unreadable),
        "example": F.min(F.when(is_unreadable, F.col("object_key"))),
    }
    observed_df, observation = observe_metrics(objects, **input_metrics)
    extracted_df, stats = materialize_with_metrics(
        extract(observed_df), extracted=F.count("*"), **metrics
    )
    # Spark prunes empty plan branches along with their observations, so recompute the metrics in that case.
    stats |= (
        observation.get
        if stats["extracted"]
        else dict(zip(input_metrics, objects.agg(*input_metrics.values()).first()))
    )
    if not stats["pages"]:
        log.warning("no pages in %s", bucket)
        extracted_df = None
    if stats["unreadable"]:
        log.warning(
            "skipped %d unreadable objects in %s, such as %s",
            stats["unreadable"],
            bucket,
            stats["example"],
        )
    return extracted_df, stats


def parse_pages(
    pages: DataFrame,
    parser: Callable[[Page], list[tuple]],
    fields: str,
    keep_html: bool = False,
) -> DataFrame:
    """Replace each page's `html` with `found`, an array of the records that `parser` extracts from it.

    `fields` is the record schema as a DDL string. Pages are parsed in the tasks that scan them, so only the extracted
    strings are shuffled. This applies `limit_arrow_batches` to the session, so a Python worker holds only a few
    megabytes of pages at a time, regardless of partition size.
    """
    limit_arrow_batches(pages.sparkSession)
    records_type = ArrayType(StructType.fromDDL(fields))
    arrow_type = to_arrow_type(records_type)
    passthrough_fields = [
        field for field in pages.schema if keep_html or field.name != "html"
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [parser(Page(html.as_py())) for html in batch["html"]]
            yield batch.select(passthrough_cols).append_column(
                "found", pa.array(records, arrow_type)
            )

    return spread(pages).mapInArrow(
        parse_batches, StructType(passthrough_fields).add("found", records_type)
    )


def extract_numbered_records(
    pages: DataFrame, parser: Callable[[Page], list[tuple]], fields: str, number: str
) -> DataFrame:
    """Return one row per record that `parser` extracts, numbered from 1 within each page."""
    passthrough_cols = [name for name in pages.columns if name != "html"]
    records = parse_pages(pages, parser, fields).select(
        *passthrough_cols, F.posexplode("found").alias("index", "record")
    )
    return records.select(
        *passthrough_cols, (F.col("index") + 1).alias(number), "record.*"
    )
