"""Tests that WARC archives round-trip regardless of payload content and split boundaries."""

import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from glycotrace.llm import warc
from glycotrace.llm.corpus import PAGES_SCHEMA
from glycotrace.llm.warc_records import Archive, encode_record
from tests.llm.made_up_corpus import to_multiset
from tests.support import create_df, to_sorted_tuples

# Complete, valid synthetic WARC records to embed in another record's payload.
DECOYS = (
    encode_record({"WARC-Type": "response", "Page-ID": 666}, b"decoy", compress=False)
    * 40
)
EDGE_CASE_PAGES = [
    *(
        (page_id, "http://example.org/copy", "é" * 500)
        for page_id in (3, 9, 9, 5, None)
    ),
    *((page_id, "http://example.org/small", "x" * 999) for page_id in (10, 11)),
    (12, None, None),
    (13, "http://example.org/a b\r\nWARC-Type: fake", ""),
    (14, "http://example.org/nested", DECOYS.decode()),
    (15, "http://example.org/merging", DECOYS.decode().removesuffix("\r\n\r\n")),
    (
        16,
        "http://example.org/torn",
        "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n" * 200,
    ),
    (17, "http://example.org/long", " ".join(map(str, range(5000)))),
]


def expected_records(pages: list[tuple]) -> Counter:
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and response_id != page_id
        type_and_ref = ("revisit", response_id) if is_revisit else ("response", None)
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref
        ] += 1
    return expected


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path, compress):
    pages_df = create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).withColumns(
        {"key": F.lit(1), "payload": F.lit(2)}
    )
    archives_df = warc.write_archives(
        pages_df.coalesce(1), str(tmp_path), compress, archive_bytes=12_000
    )
    records_df = warc.read_archives(archives_df, split_bytes=1100)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert to_multiset(records_df, *columns) == expected_records(EDGE_CASE_PAGES)
    expected_payloads = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert (
        to_multiset(warc.resolve_revisits(records_df), "page_id", "payload")
        == expected_payloads
    )


def test_output_follows_warc_spec_and_uncommitted_files_are_ignored(spark, tmp_path):
    pages_df = create_df(spark, [(1, "http://example.org/", "hello")], PAGES_SCHEMA)
    ((path, _),) = to_sorted_tuples(warc.write_archives(pages_df, str(tmp_path)))
    header, _, body = gzip.decompress(Path(path).read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N" in header
    assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    assert body.endswith(b"hello\r\n\r\n")

    (tmp_path / "shard-of-a-lost-task.warc.gz").write_bytes(Path(path).read_bytes())
    assert (
        warc.read_archives(warc.list_committed_archives(spark, str(tmp_path))).count()
        == 1
    )


def test_reads_third_party_and_corrupt_archives(spark, tmp_path):
    folded_record = (
        b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    inner_member = encode_record({"WARC-Type": "metadata"}, b"decoy", compress=True)
    outer_record = encode_record(
        {"WARC-Type": "resource"}, inner_member * 5, compress=False
    )
    # Level 0 stores the inner gzip members verbatim; the truncated record is intentionally corrupt.
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(outer_record, 0) * 3)
    (tmp_path / "b.warc").write_bytes(
        folded_record * 9 + folded_record[:-3] + DECOYS[:300]
    )
    (tmp_path / "c.warc").write_bytes(b"not an archive")
    records_df = warc.read_archives(
        warc.find_archives(spark, f"{tmp_path}/*.warc*"), split_bytes=130
    )
    assert to_multiset(records_df, "record_type") == {
        ("resource",): 3,
        ("warcinfo",): 9,
        ("damaged",): 2,
    }
    assert to_sorted_tuples(records_df.filter("record_type = 'damaged'"), "offset") == [
        (0,),
        (9 * len(folded_record),),
    ]


def test_single_member_archive_is_decompressed_incrementally():
    block = random.Random(0).randbytes(3 << 20)
    record = encode_record({"WARC-Type": "resource"}, block, compress=False)
    gzip_member = gzip.compress(record * 8, 0)
    archive = Archive(
        io.BufferedReader(io.BytesIO(gzip_member * 2)), 2 * len(gzip_member), True
    )
    records = archive.read(0)
    assert next(records).block == block and archive.tell() < 2 * len(record)
    assert [parsed.block for parsed in records] == [
        block
    ] * 7 and archive.tell() == len(gzip_member)


def test_multi_record_members_and_extra_newlines_do_not_drop_records(spark, tmp_path):
    headers = ({"WARC-Type": "resource", "Page-ID": page_id} for page_id in range(100))
    raw_records = [
        encode_record(header, DECOYS[:400], compress=False) for header in headers
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(raw_records)))
    (tmp_path / "b.warc").write_bytes(b"\r\n".join(raw_records) + b"\n" * 9000)
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n") for record in raw_records)
    )
    # Intentionally truncated file.
    (tmp_path / "d.warc.gz").write_bytes(gzip.compress(b"".join(raw_records), 0)[:-100])
    records_df = warc.read_archives(
        warc.find_archives(spark, f"{tmp_path}/*.warc*"), split_bytes=4000
    )
    expected = Counter([(page_id, "resource") for page_id in range(100)] * 4)
    expected += {(99, "resource"): -1, (None, "damaged"): 1}
    assert to_multiset(records_df, "page_id", "record_type") == expected


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.read_archives(
        warc.write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    ).isEmpty()


def test_replaces_invalid_utf8_bytes_in_url(spark, tmp_path):
    # Intentionally corrupt URL.
    pages_df = spark.sql(
        "SELECT 1L AS page_id, concat('http://a/', string(X'FF')) AS url, '' AS html"
    )
    records_df = warc.read_archives(warc.write_archives(pages_df, str(tmp_path)))
    assert to_sorted_tuples(records_df, "url") == [("http://a/%EF%BF%BD",)]
