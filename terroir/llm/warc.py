"""Write web pages as WARC archives and read archives, including segmented records.

Tasks stream the files, so memory use depends on record size rather than archive size. A record's segments may be
spread across files in any order. Only segments are shuffled, keyed by the ID of their origin record.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terroir.llm import warc_format
from terroir.llm.corpus import null_as_empty
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import first_per_group, repeated
from terroir.sources import folders

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
# Maps column names to WARC header fields. `Page-ID` is our own extension.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}
_STORED_FIELDS = _FIELDS | _SEGMENT_FIELDS
_STORED_SCHEMA = (
    "".join(f"{name} string, " for name in _STORED_FIELDS) + "payload binary"
)
_DECODED_SCHEMA = (
    "".join(f"{name} string, " for name in _FIELDS)
    + "payload binary, payload_digest string, error string"
)
_BATCH_BYTES, _BATCH_RECORDS = 4 * 2**20, 2000
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    folder: str,
    segment_bytes: int = 16 * 1024,
    chunk_bytes: int = 4096,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> int:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder and return the record count.

    Payloads are deduplicated: the row with the largest ID becomes a response and the rest become revisit records. A
    response is an HTTP message in chunks of `chunk_bytes`, segmented if it exceeds `segment_bytes`. Each task writes
    one `.warc.gz` file with a gzip member per record, using a temporary name until the file is complete.

    Null HTML is treated as empty. Null IDs sort lowest, and ties are broken by the greatest URL. Duplicate rows also
    become revisits. A null URL is written as `about:blank`, and characters not allowed in a URI are percent-encoded.
    Other columns are ignored, and empty input produces an empty folder.
    """
    folders.create_folder(pages.sparkSession, folder)
    folder = folders.qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = folders.resolve_arrow_path(folder)
        filename = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
        temp_path = f"{path}/_{uuid.uuid4().hex}.open"
        num_written = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            for batch in chain([first_batch], batches):
                records = (
                    _serialize_page(page, date, segment_bytes, chunk_bytes)
                    for page in batch.to_pylist()
                )
                archive.writelines(
                    zlib.compress(record, compression_level, _GZIP_WBITS)
                    for record in chain(*records)
                )
                num_written += len(batch)
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"pages": [num_written]})

    return (
        _plan_records(pages)
        .mapInArrow(write_partition, "pages bigint")
        .agg(F.zeroifnull(F.sum("pages")))
        .first()[0]
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder`, returning one row per logical record.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `date`, `content_type`, `refers_to` (a record ID),
    `payload`, `payload_digest` (base32 SHA-1) and `error`. HTTP headers and transfer framing are removed. A revisit
    has a null payload and keeps its declared digest.

    Nothing is dropped silently. A record with missing or conflicting segments, a total length mismatch, malformed
    framing or a digest mismatch has an `error` and no payload; identical segments are deduplicated. Segments with no
    origin or record ID are never reassembled and produce a single error row in total. A corrupt file yields its records
    up to the corruption, then a row with only an `error`. The result is empty if there are no files.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).select("path")
    # Reading the files twice is cheaper than shuffling or materializing the many unsegmented records.
    unsegmented = _flat_map_records(
        files,
        lambda file: map(
            _decode_record, _read_stored_records(file["path"], segments=False)
        ),
        _DECODED_SCHEMA,
    )
    segments = _flat_map_records(
        files,
        lambda file: _read_stored_records(file["path"], segments=True),
        _STORED_SCHEMA,
    )
    records = unsegmented.union(
        _flat_map_records(
            _reassemble_segments(segments),
            lambda record: [_decode_record(record)],
            _DECODED_SCHEMA,
        )
    )
    casts = {
        "page_id": F.col("page_id").try_cast("long"),
        "date": F.col("date").try_cast("timestamp"),
    }
    return records.withColumns(casts).drop("declared_digest")


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the referenced response, and add its page ID as `original_page_id`.

    A revisit whose response is missing or has a different digest gets an `error`. `records` is scanned three times, so
    materialize the columns you need from `read_archives` first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    valid_records = records.where(~is_revisit & F.isnull("error"))
    responses = valid_records.groupBy(
        F.col("record_id").alias("refers_to"), "payload_digest"
    )
    originals = responses.agg(F.first(F.struct("page_id", *columns)).alias("original"))
    resolved_columns = {
        **{name: F.col("original")[name] for name in columns},
        "original_page_id": F.col("original.page_id"),
        "error": F.coalesce(
            "error", F.when(F.isnull("original"), "the revisited record is missing")
        ),
    }
    revisits = join_lookup(
        records.where(is_revisit), originals, ["refers_to", "payload_digest"], "left"
    ).withColumns(resolved_columns)
    return records.where(~is_revisit).unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )


def _plan_records(pages: DataFrame) -> DataFrame:
    """Return one row per record. `copy` 0 is the response and has the `payload`; duplicate payloads aren't shuffled."""
    payload = null_as_empty("html").cast("binary")
    digests = {"content": F.sha2("payload", 256), "sha1": F.sha1("payload")}
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        digests
    )
    responses = first_per_group(
        hashed, ["content"], [F.desc("page_id"), F.desc("url")]
    ).withColumn("copy", F.lit(0))

    counts = hashed.groupBy("page_id", "url", "content", "sha1").count()
    page_key = F.struct("page_id", "url")
    counts = join_lookup(
        counts,
        counts.groupBy("content").agg(F.max(page_key).alias("response")),
        ["content"],
    )
    counts = counts.withColumn(
        "count", F.col("count") - (page_key == F.col("response")).cast("int")
    ).where("count > 0")
    revisits = repeated(
        counts, ["content", "page_id", "url"], F.lit(1), F.col("count"), "copy"
    )
    return responses.unionByName(
        revisits.drop("count", "response"), allowMissingColumns=True
    )


def _serialize_page(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterable[bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_format.record_id(page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{warc_format.format_digest(bytes.fromhex(page['sha1']))}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        "Page-ID": page["page_id"],
    }
    if not page["copy"]:
        block = warc_format.build_http_response(page["payload"], chunk_bytes)
        yield from warc_format.build_segmented_records(fields, block, segment_bytes)
        return
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": warc_format.record_id(
            repr([page[name] for name in ("content", "page_id", "url", "copy")])
        ),
        "WARC-Refers-To": fields["WARC-Record-ID"],
        "WARC-Profile": _REVISIT_PROFILE,
    }
    yield warc_format.record(fields | revisit_fields, warc_format.HTTP_HEAD)


def _read_stored_records(path: str, segments: bool) -> Iterator[dict]:
    """Yield a file's raw records: only segments if `segments` is true, otherwise only unsegmented records."""
    fs, fs_path = folders.resolve_arrow_path(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 2**20
    ) as file:
        try:
            for fields, block in warc_format.parse_records(
                gzip.open(file) if path.endswith(".gz") else file
            ):
                if (_SEGMENT_FIELDS["number"] in fields) == segments:
                    yield {
                        name: fields.get(field)
                        for name, field in _STORED_FIELDS.items()
                    } | {"payload": block}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not segments:
                yield {"error": f"{path}: {error}"}


def _flat_map_records(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map rows to records with `func`, emitting batches bounded by `payload` size and record count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(row)
        ):
            buffer.append(record)
            buffered_bytes += len(record["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Collect each record's distinct segments in order. Each group is one record, so payload size bounds its size."""
    segment_number = F.col("number").try_cast("int")
    total_length = F.col("total").try_cast("long")
    origin_id = F.coalesce("origin", "record_id")
    segment = F.when(
        origin_id.isNotNull(), F.struct(segment_number.alias("number"), "payload")
    )
    grouped = segments.groupBy(origin_id.alias("record_id")).agg(
        F.max(F.when(segment_number == 1, F.struct(*_FIELDS))).alias("first"),
        F.sort_array(F.collect_set(segment)).alias("segments"),
        F.collect_set(total_length).alias("totals"),
    )
    actual_length = F.aggregate(
        "segments.payload",
        F.lit(0).cast("long"),
        lambda acc, block: acc + F.length(block),
    )
    is_complete = (
        F.col("segments.number") == F.sequence(F.lit(1), F.size("segments"))
    ) & (F.size("totals") > 0)
    error = F.when(~is_complete, "segments are missing or conflict").when(
        F.col("totals") != F.array(actual_length),
        "the segments do not add up to the total length",
    )
    fields = (
        F.col("first")[name].alias(name) for name in _FIELDS if name != "record_id"
    )
    return grouped.select(
        "record_id",
        *fields,
        F.col("segments.payload").alias("blocks"),
        error.alias("error"),
    )


def _decode_record(record: dict) -> dict:
    """Decode and verify the payload of a raw record, or of one reassembled from `blocks`."""
    algorithm, _, expected = (
        (record.get("declared_digest") or "").upper().partition(":")
    )
    without_payload = {**record, "payload": None}
    if record.get("error") or record["record_type"] == "revisit":
        return {**without_payload, "payload_digest": expected or None}
    payload = b"".join(record["blocks"]) if "blocks" in record else record["payload"]
    if (record["content_type"] or "").lower().startswith("application/http"):
        try:
            payload = warc_format.extract_http_payload(payload)
        except ValueError as error:
            return {**without_payload, "error": str(error)}
    sha1 = hashlib.sha1(payload)
    digest = warc_format.format_digest(sha1.digest())
    if algorithm == "SHA1" and expected not in (digest, sha1.hexdigest().upper()):
        return {
            **without_payload,
            "error": "the payload does not have the declared digest",
        }
    return {**record, "payload": payload, "payload_digest": digest}
