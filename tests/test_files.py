"""Test parallel reads and writes of single files, and handling of empty and unreadable files."""

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from glycotrace.plans import ingest
from glycotrace.sources import exports, joined_files
from glycotrace.sources.csv_records import read_records
from glycotrace.sources.listing import list_files
from tests.support import (
    at,
    create_df,
    max_partition_fraction,
    session_setting,
    to_sorted_tuples,
)

FIELD_PATTERN = re.compile(r'"(?:[^"]|"")*"(?=,|\r?\n|\r?\Z)\r?|[^,\n]*')
GI_RATINGS_SCHEMA = "subject_id bigint, row_no bigint, time_begin timestamp_ntz, gi_food string, gi double"
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def reference_records(text: str) -> list[str]:
    """Split CSV text into records in a single sequential pass."""
    records, start, pos = [], 0, 0
    while start < len(text):
        pos = FIELD_PATTERN.match(text, pos).end() + 1
        if text[pos - 1 : pos] != ",":
            records.append(text[start : pos - 1].removesuffix("\r"))
            start = pos
    return records


@pytest.fixture
def remote(spark, tmp_path) -> str:
    """Return a ViewFs URI for ``tmp_path`` that only Hadoop file systems can open."""
    mount_table = f"m{zlib.crc32(bytes(tmp_path))}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./in", f"file:{tmp_path}")
    return f"viewfs://{mount_table}/in"


@pytest.mark.parametrize("split_bytes", [1 << 20, 701, 97])
def test_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(5)
    tokens = ['"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "é", "ab"]
    texts = ["".join(rng.choices(tokens, k=1200)) for _ in range(3)]
    texts.append('h\n1,"' + "a,b\n" * 200 + '",2\n\n3,"never closed\n' + "c\n" * 200)
    texts.append('h\n1,"\n' + '","\n' * 101 + '"\n",\n' * 60)
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    with session_setting(spark, SPLIT_SIZE_SETTING, str(split_bytes)):
        records_df = read_records(spark, str(tmp_path))
    expected = [
        record for text in texts for record in enumerate(reference_records(text))
    ]
    assert [row[1:] for row in to_sorted_tuples(records_df)] == expected


def test_single_file_is_read_in_parallel(spark, tmp_path, unmerged_tasks):
    lines = (f'{n},"two\nlines"\n' if n % 2 else f"{n},one\n" for n in range(20_000))
    (tmp_path / "catalog.csv").write_text("".join(lines))
    with session_setting(spark, SPLIT_SIZE_SETTING, "8000"):
        records_df = read_records(spark, str(tmp_path))
    assert (
        records_df.filter("number = int(substring_index(line, ',', 1))").count()
        == 20_000
    )
    assert max_partition_fraction(records_df) < 0.3


def test_concatenated_parts_match_single_writer_output(spark, tmp_path, remote):
    foods = [None, "", ' é, "x" ', "two\r\nlines", "back\\slash", "#1"]
    rows = [
        (
            1 + (n % 50 == 0),
            3 * n - 4,
            at("08:00") if n % 7 else None,
            foods[n % 6],
            n / 8 or None,
        )
        for n in range(900)
    ]
    ratings_df = create_df(spark, rows, GI_RATINGS_SCHEMA).repartition(4)
    columns = "subject_id", "string(time_begin) time_begin", "gi_food GI_Food", "gi GI"
    sorted_df = ratings_df.repartition(1).sortWithinPartitions("subject_id", "row_no")
    writer = sorted_df.selectExpr(*columns).write.partitionBy("subject_id")
    writer.csv(str(tmp_path / "plain"), **exports._CSV_OPTIONS)
    exports.write_ratings(ratings_df, str(tmp_path / "mounted"), part_rows=100)
    exports.write_ratings(ratings_df, f"{remote}/appended", part_rows=100)

    def read_contents(dir_name: str) -> list[bytes]:
        return [
            file.read_bytes() for file in sorted(tmp_path.glob(f"{dir_name}/*/[!.]*"))
        ]

    assert (
        read_contents("mounted") == read_contents("appended") == read_contents("plain")
    )
    assert (tmp_path / "mounted" / "subject_id=2" / "GI_2.csv").exists()
    with pytest.raises(FileExistsError):
        exports.write_ratings(ratings_df, str(tmp_path / "mounted"))


def test_large_file_write_is_parallel_and_atomic(spark, tmp_path, monkeypatch):
    lines_df = spark.range(20_000).selectExpr("id AS place", "string(id) AS line")
    assert (
        max_partition_fraction(
            joined_files.build_parts_with_offsets(lines_df, [], "n", 100)
        )
        < 0.3
    )
    original_write = joined_files._write_at
    output_dir = tmp_path / "numbers"

    def fail_midway(*args, **kwargs):
        assert kwargs["offset"] < 50_000, "stopped by the test"
        original_write(*args, **kwargs)

    monkeypatch.setattr(joined_files, "_write_at", fail_midway)
    with pytest.raises(Exception, match="stopped by the test"):
        joined_files.write_file_per_key(
            lines_df, [], str(output_dir), F.lit("n.csv"), "n", 100
        )
    assert not output_dir.exists()

    monkeypatch.setattr(
        joined_files,
        "_write_at",
        lambda *a, **k: [original_write(*a, **k), original_write(*a, **k)],
    )
    joined_files.write_file_per_key(
        lines_df, [], str(output_dir), F.lit("n.csv"), "n", 100
    )
    assert (output_dir / "n.csv").read_text().split("\n") == [
        "n",
        *map(str, range(20_000)),
        "",
    ]


def test_listings_include_empty_files_at_any_depth(spark, tmp_path, remote):
    sizes = {
        "a.csv": 0,
        "50% of/b c.csv": 3,
        "x/y/z/d.csv": 0,
        "_draft/e.csv": 1,
        "x/.f.csv": 1,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"." * size)
        os.utime(tmp_path / name, (7, 7))
    for root in (f"file:{tmp_path}", remote):
        expected = [
            (f"{root}/{name}", size, 7_000_000)
            for name, size in list(sizes.items())[:3]
        ]
        assert to_sorted_tuples(list_files(spark, root)) == sorted(expected)


def test_audit_distinguishes_missing_empty_and_unreadable_files(spark, tmp_path):
    def build_csv(metric: str) -> str:
        return f"datetime, {metric}\n" + "2021-03-14 08:00:00, 1.5\n" * 3

    subject_dir = tmp_path / "files" / "001"
    subject_dir.mkdir(parents=True)
    texts = {
        "HR_001": "",
        "EDA_001": build_csv("eda"),
        "IBI_001": "﻿" + build_csv("ibi")[:-1],
    }
    for name, text in (texts | {"TEMP_001": build_csv("temp"), "ACC_002": ""}).items():
        (subject_dir / f"{name}.csv").write_text(text)
    # Write an invalid checksum file to simulate a read failure caused by disk corruption.
    (subject_dir / ".TEMP_001.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )

    audit_df = ingest.upload_load_audit(spark, tmp_path, csv_dir=tmp_path / "files")
    assert audit_df.count() == 16
    assert to_sorted_tuples(audit_df.filter("status != 'missing'").drop("file_id")) == [
        (1, "eda", 1, 3, 0, "ok"),
        (1, "hr", 1, 0, 0, "empty"),
        (1, "ibi", 1, 3, 0, "ok"),
        (1, "temp", 1, 0, 0, "unreadable"),
        (2, "acc", 1, 0, 0, "empty"),
    ]
    with pytest.raises(Exception, match="TEMP_001"):
        ingest.ingest_wrist_files(spark, tmp_path, csv_dir=tmp_path / "files")
