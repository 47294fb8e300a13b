"""Tests for writing WARC archives and reassembling segmented records. The corrupt records are synthetic."""

import gzip
import io
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terroir.llm import warc, warc_format
from terroir.llm.corpus import SCHEMAS
from terroir.workspace import materialize
from tests.llm.corpora import EDGE_CASE_PAGES, with_conflicting_columns
from tests.support import make_dataframe, records, collect_sorted_tuples

PAYLOAD = bytes(range(256)) * 2


def segments(
    name: str,
    block: bytes = warc_format.build_http_response(PAYLOAD, 50),
    **extra_headers,
) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2025-05-01T12:00:00Z",
        "WARC-Target-URI": "https://a.example/",
        "Content-Type": "application/http; msgtype=response",
    }
    return list(warc_format.build_segmented_records(headers | extra_headers, block, 60))


@settings(deadline=None)
@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert (
        warc_format.extract_http_payload(
            warc_format.build_http_response(payload, chunk_bytes)
        )
        == payload
    )


def test_extract_http_payload_handles_transfer_encoding_variants():
    header_template = b"HTTP/1.1 200 OK\r\ntransfer-encoding: %b\r\n\r\n"
    compressed = gzip.compress(b"text")
    body = b"A;name=value\r\n0123456789\r\n02 \r\n\r\n\r\n0\r\nExpires: never\r\n\r\n"
    assert (
        warc_format.extract_http_payload(header_template % b"Chunked" + body)
        == b"0123456789\r\n"
    )
    single_chunk = b"%x\r\n%b\r\n0\r\n\r\n" % (len(compressed), compressed)
    assert (
        warc_format.extract_http_payload(
            header_template % b"gzip, chunked" + single_chunk
        )
        == b"text"
    )
    assert warc_format.extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + body) == body


def test_parse_records_lowercases_header_names_and_unfolds_values():
    stream = io.BytesIO(
        b"WARC/1.0\r\nwarc-TYPE: one\r\n\ttwo\r\nContent-Length:2\r\n\r\nab\r\n\r\n"
    )
    assert list(warc_format.parse_records(stream)) == [
        ({"warc-type": "one two", "content-length": "2"}, b"ab")
    ]


def test_archive_round_trip_preserves_page_bytes(spark, tmp_path):
    output_dir = str(tmp_path / "crawl é 100%")
    pages_df = with_conflicting_columns(
        make_dataframe(spark, SCHEMAS["pages"], EDGE_CASE_PAGES)
    )
    assert warc.write_archives(
        pages_df, output_dir, segment_bytes=1000, chunk_bytes=77
    ) == len(EDGE_CASE_PAGES)
    actual_df = warc.resolve_revisits(
        materialize(warc.read_archives(spark, output_dir))
    )
    expected_df = pages_df.selectExpr(
        "page_id", "binary(ifnull(html, '')) AS payload", "string(NULL) AS error"
    )
    assert collect_sorted_tuples(
        actual_df, "page_id", "payload", "error"
    ) == collect_sorted_tuples(expected_df)

    all_headers = [
        headers
        for path in tmp_path.glob("*/*")
        for headers, _ in warc_format.parse_records(gzip.open(path))
    ]
    assert (
        len({headers["warc-record-id"] for headers in all_headers})
        == len(all_headers)
        > 300
    )
    assert {headers["warc-type"] for headers in all_headers} == {
        "response",
        "continuation",
        "revisit",
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_dir)


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    conflicting = segments("conflicting")
    wrong_length = segments("miscounted")
    raw_records = [
        *segments("scattered"),
        *segments("repeated") * 2,
        *segments("headless")[1:],
        *segments("endless")[:-1],
        *segments("gap")[:2],
        *segments("gap")[3:],
        *conflicting,
        conflicting[3][:-5] + b"?\r\n\r\n",
        *wrong_length[:-1],
        wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1"),
        *segments("unframed", warc_format.build_http_response(PAYLOAD, 50)[:-20]),
        *segments("altered", **{"WARC-Payload-Digest": "sha1:" + "A" * 32}),
    ]
    random.Random(0).shuffle(raw_records)
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "plain.warc").write_bytes(b"".join(raw_records[::2]))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records[1::2]))
    )
    actual = collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path)), "record_id", "payload", "error"
    )
    assert actual == sorted(
        [
            *((name, PAYLOAD, None) for name in ("scattered", "repeated")),
            *(
                (name, None, "segments are missing or conflict")
                for name in ("headless", "endless", "gap", "conflicting")
            ),
            ("miscounted", None, "the segments do not add up to the total length"),
            ("unframed", None, "the chunked framing is broken"),
            ("altered", None, "the payload does not have the declared digest"),
        ]
    )


def test_truncated_files_and_unresolved_revisits_are_reported(spark, tmp_path):
    resource = warc_format.record(
        {"WARC-Type": "resource", "WARC-Record-ID": "note"}, b"kept"
    )
    revisit = warc_format.record(
        {"WARC-Type": "revisit", "WARC-Record-ID": "lost", "WARC-Refers-To": "gone"},
        b"",
    )
    (tmp_path / "cut.warc").write_bytes(resource + resource[:-6])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(revisit) + gzip.compress(resource)[:15]
    )
    actual = records(
        warc.resolve_revisits(materialize(warc.read_archives(spark, str(tmp_path))))
    )
    assert {
        row["record_id"]: row["payload"] or row["error"]
        for row in actual
        if row["record_id"]
    } == {
        "note": b"kept",
        "lost": "the revisited record is missing",
    }
    assert (
        sum("cut.warc" in row["error"] for row in actual if not row["record_id"]) == 2
    )


def test_segments_without_record_id_are_not_reassembled(spark, tmp_path):
    without_ids = re.sub(
        rb"WARC-(Record|Segment-Origin)-ID: .*\n", b"", b"".join(segments("lost"))
    )
    (tmp_path / "mixed.warc").write_bytes(without_ids + b"".join(segments("named")))
    actual = collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path)), "record_id", "payload", "error"
    )
    assert actual == [
        (None, None, "segments are missing or conflict"),
        ("named", PAYLOAD, None),
    ]


def test_skewed_revisits_are_written_by_multiple_tasks(spark, tmp_path):
    pages_df = spark.range(40_001).selectExpr(
        "bigint(NULL) AS page_id", "string(NULL) AS url", "'same' AS html"
    )
    assert warc.write_archives(pages_df, str(tmp_path)) == 40_001
    archives = [
        warc_format.parse_records(gzip.open(path)) for path in tmp_path.iterdir()
    ]
    ids_per_file = [
        {headers["warc-record-id"] for headers, _ in archive} for archive in archives
    ]
    assert (
        len(set().union(*ids_per_file)) == 40_001
        and max(map(len, ids_per_file)) < 40_000
    )
