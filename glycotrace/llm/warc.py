"""Write web pages to WARC archives, and read archives of any size in parallel.

An archive has no index, and a record's magic bytes can also appear inside a payload, even as part
of a complete, valid record. True record boundaries can only be found by following the chain of
records from the start of the file. Each task therefore lists the candidate records in its split
with their successors' offsets. Pointer jumping, first within each split and then across splits,
finds the records reachable from offset zero, and only those are read.
"""

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.llm.batches import (
    BATCH_BYTES,
    Columns,
    iter_rows,
    map_partitions,
    to_columns,
)
from glycotrace.llm.corpus import text_or_empty
from glycotrace.llm.shards import (
    create_file,
    new_shard_name,
    open_file,
    read_manifest,
    write_manifest,
)
from glycotrace.llm.warc_records import (
    Archive,
    MalformedRecord,
    Record,
    encode_header,
    encode_record,
    parse_http_message,
)
from glycotrace.operators.kernels import spread
from glycotrace.storage.scratch import materialize

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 8 << 20
DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ROW_BYTES = 512
_URL_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORDS_SCHEMA = """
    path string, offset bigint, record_type string, record_id string, date string, url string,
    page_id bigint, refers_to_record string, refers_to bigint, payload_bytes bigint,
    payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and list the new archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id``
    is written as a response, and the rest, including null ids, as revisits of it. Duplicate rows
    produce duplicate records of the same type. A null ``html`` is treated as empty, a null ``url``
    becomes ``about:blank``, and invalid URL characters are percent-encoded. Other columns are ignored,
    and an empty table produces no archives. Files roll over after the record that reaches
    ``archive_bytes``, so a page is always a single record regardless of its size.
    """
    url = text_or_empty("url").alias("url")
    payload = text_or_empty("html").cast("binary").alias("payload")
    rows = pages.select("page_id", url, payload).withColumn(
        "key", F.sha2("payload", 256)
    )
    large_pages = rows.filter(F.octet_length("payload") >= min_revisit_bytes)
    payload_groups = large_pages.groupBy("key").agg(
        F.max("page_id").alias("response"), F.count("*").alias("n")
    )
    rows = rows.join(
        materialize(payload_groups.filter("n > 1").drop("n")), "key", "left"
    ).drop("key")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            _encode_page_record(page, timestamp, compress)
            for page in iter_rows(batches)
        )
        for shard_index, first_record in zip(count(), records):
            name = new_shard_name(shard_index) + (".warc.gz" if compress else ".warc")
            size = 0
            with create_file(f"{archive_dir}/{name}") as file:
                for record in chain([first_record], records):
                    size += file.write(record)
                    if size >= archive_bytes:
                        break
            yield {"name": [name], "size": [size]}

    write_manifest(
        map_partitions(rows, write_partition, "name string, size bigint"), archive_dir
    )
    return list_committed_archives(pages.sparkSession, archive_dir)


def list_committed_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path`` and ``size`` of each archive ``write_archives`` committed to a directory."""
    manifest = read_manifest(spark, archive_dir)
    return manifest.select(
        F.concat(F.lit(f"{archive_dir}/"), "name").alias("path"), "size"
    )


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` and ``size`` of archives from any source that match a glob pattern."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path", "length AS size")
    )


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the listed archives into one row per record, treating ``.gz`` files as gzip-compressed.

    Records in the same gzip member share its ``offset`` and are streamed by one task, since a
    member is not splittable. Blank lines between records are skipped.

    ``payload`` is the body for an HTTP message and the whole block otherwise. It is null for a
    revisit, whose ``payload_bytes`` and SHA-1 ``payload_digest`` come from its headers and describe
    the original payload. A malformed record produces one ``DAMAGED`` row at its offset; the rest of
    that file is skipped because its records cannot be distinguished from payload bytes.
    """
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    ends = F.least(F.col("start") + split_bytes, "size")
    files = archives.filter("size > 0").select("path", "size").distinct()
    splits = materialize(files.withColumn("start", starts).withColumn("end", ends))

    schema = "path string, offset bigint, successor bigint, exit bigint"
    candidates = materialize(
        map_partitions(spread(splits), _scan_candidate_records, schema)
    )
    file_starts = splits.filter("start = 0").selectExpr("path", "start AS offset")
    entry_offsets = find_split_entry_offsets(candidates, file_starts)
    reachable_splits = splits.join(
        entry_offsets.withColumn("start", F.expr(f"offset - offset % {split_bytes}")),
        ["path", "start"],
    )
    return map_partitions(spread(reachable_splits), _read_chains, _RECORDS_SCHEMA)


def find_split_entry_offsets(candidates: DataFrame, reachable: DataFrame) -> DataFrame:
    """Return the offsets at which the record chains starting from ``reachable`` enter each split.

    Each iteration adds the jump targets of all reachable offsets and doubles every jump's length, so
    a file of n splits takes about log2(n) iterations. Only candidates at a starting offset or a jump
    target are considered.
    """
    join_keys = ["path", "offset"]
    exits = candidates.filter(F.isnotnull("exit")).select(*join_keys, "exit")
    targets = exits.selectExpr("path", "exit AS offset").union(reachable)
    jumps = materialize(exits.join(targets, join_keys, "left_semi"))
    while True:
        new_offsets = materialize(
            reachable.join(jumps, join_keys).selectExpr("path", "exit AS offset")
        )
        if new_offsets.isEmpty():
            return reachable
        reachable = reachable.union(new_offsets)
        next_jumps = jumps.selectExpr("path", "offset AS exit", "exit AS beyond")
        doubled_jumps = jumps.join(next_jumps, ["path", "exit"]).selectExpr(
            *join_keys, "beyond AS exit"
        )
        jumps = materialize(doubled_jumps)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it references, if that record is present."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    payloads = non_revisits.selectExpr("record_id AS refers_to_record", "payload")
    revisits = records.filter(is_revisit).drop("payload")
    referenced_payloads = payloads.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record"
    )
    originals = materialize(referenced_payloads.dropDuplicates(["refers_to_record"]))
    return non_revisits.unionByName(
        revisits.join(originals, "refers_to_record", "left")
    )


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    digest = hashlib.sha1(page["payload"])

    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hexdigest()}').urn}>"
        )

    is_revisit = page["response"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["response"])
        fields["Refers-To-Page-ID"] = page["response"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    return encode_record(fields, block, compress)


@contextmanager
def _open(split: dict) -> Iterator[Archive]:
    with io.BufferedReader(open_file(split["path"])) as file:
        yield Archive(file, split["size"], compressed=split["path"].endswith(".gz"))


def _scan_candidate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Find every well-formed record in each split, and the offset where its chain exits the split.

    ``exit`` is null if the chain breaks or reaches the end of the file.
    """
    for split in iter_rows(batches):
        with _open(split) as archive:
            candidate_offsets = archive.magic_offsets(split["start"], split["end"])
            links = [
                (offset, end)
                for offset in candidate_offsets
                if (end := archive.successor(offset))
            ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        has_next = np.isin(successors, offsets)
        tail_indices = np.where(
            has_next, np.searchsorted(offsets, successors), np.arange(len(links))
        )
        while (tail_indices[tail_indices] != tail_indices).any():
            tail_indices = tail_indices[tail_indices]
        exits = successors[tail_indices]
        yield {
            "path": [split["path"]] * len(links),
            "offset": offsets,
            "successor": successors,
            "exit": pa.array(
                exits, mask=(exits < split["end"]) | (exits >= split["size"])
            ),
        }


def _read_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for split in iter_rows(batches):
        for offset, record in _iter_split_records(split):
            rows.append(
                {"path": split["path"], "offset": offset, **_record_to_row(record)}
            )
            buffered_bytes += len(record.block) + _ROW_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield to_columns(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield to_columns(rows)


def _iter_split_records(split: dict) -> Iterator[tuple[int, Record]]:
    with _open(split) as archive:
        offset = split["offset"]
        try:
            while offset < split["end"]:
                yield from ((offset, record) for record in archive.read(offset))
                offset = archive.tell()
        except MalformedRecord:
            yield offset, Record({"warc-type": DAMAGED}, b"")


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_http_message(record.block) if is_http else ({}, record.block)
    )
    if fields.get("warc-type") in ("revisit", DAMAGED):
        payload = None
        size = _try_parse_int(http_headers.get("content-length"))
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _try_parse_int(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _try_parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _try_parse_int(text: str | None) -> int | None:
    try:
        return None if text is None else int(np.int64(text))
    except (ValueError, OverflowError):
        return None


def _parse_sha1_digest(header_value: str) -> str | None:
    """Convert a Base32 or Base16 ``sha1:<digest>`` value to hex; return ``None`` for anything else."""
    algorithm, _, encoded = header_value.lower().partition(":")
    try:
        digest = (
            base64.b32decode(encoded, True)
            if len(encoded) == 32
            else bytes.fromhex(encoded)
        )
    except ValueError:
        return None
    return digest.hex() if algorithm == "sha1" else None
