"""Tests for upload ingestion, compared against a reference reader built on Python's csv module."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from glycotrace.plans import ingest
from glycotrace.storage.table import Table
from tests.plain_csv import WRIST_KINDS, read_files, read_rows
from tests.support import (
    assert_rows_equal,
    records,
    session_setting,
    stop_before_write,
    to_sorted_tuples,
    write_tables,
)

INGEST_CASES = [
    (ingest.ingest_wrist_files, WRIST_KINDS, "uploaded_samples"),
    (ingest.ingest_glucose_files, "Dexcom", "uploaded_readings"),
    (ingest.ingest_food_log_files, "Food_Log", "uploaded_items"),
    (ingest.ingest_gi_files, "GI", "uploaded_ratings"),
]
parametrize_ingest_jobs = pytest.mark.parametrize(
    "job, kinds, table", INGEST_CASES, ids=[case[2] for case in INGEST_CASES]
)


@parametrize_ingest_jobs
def test_parses_valid_rows_and_quarantines_invalid_rows(
    spark, study, tmp_path, job, kinds, table
):
    uploads = study.rows("upload_files")
    assert_rows_equal(job(spark, study.dir, tmp_path), read_rows(uploads, kinds))

    quarantine_df = Table(spark, tmp_path / f"{table}_quarantine").read().dropna()
    invalid_keys = [
        (file["file_id"], row_no)
        for file in read_files(uploads, kinds)
        for row_no in file["bad"]
    ]
    assert to_sorted_tuples(quarantine_df, "file_id", "row_no") == sorted(invalid_keys)


@parametrize_ingest_jobs
def test_directory_ingest_preserves_row_order_across_input_splits(
    spark, made_up_study, tmp_path, job, kinds, table
):
    uploads = {
        upload["file_path"]: upload
        for upload in made_up_study.rows("upload_files")[::-1]
    }
    for path, upload in uploads.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes((upload["file_text"] or "").encode())

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "9000"):
        loaded_df = job(spark, made_up_study.dir, csv_dir=str(tmp_path))

    expected = [
        {**row, "file_id": None} for row in read_rows(list(uploads.values()), kinds)
    ]
    assert_rows_equal(
        [{**row, "file_id": None} for row in records(loaded_df)], expected
    )


def test_wrist_samples_are_partitioned_by_metric(spark, made_up_study, tmp_path):
    ingest.ingest_wrist_files(spark, made_up_study.dir, tmp_path)
    heart_rate_df = spark.read.parquet(f"{tmp_path}/uploaded_samples/*/metric=hr")
    assert set(to_sorted_tuples(heart_rate_df, "channel")) == {("hr",)}


def test_rerun_after_interrupted_ingest_is_idempotent(spark, made_up_study, tmp_path):
    uploads = made_up_study.table("upload_files")
    output_dir = tmp_path / "output"
    pq.write_table(uploads[:2], tmp_path / "upload_files.parquet")
    with stop_before_write("uploaded_samples"):
        ingest.ingest_wrist_files(spark, tmp_path, output_dir)

    pq.write_table(uploads, tmp_path / "upload_files.parquet")
    files = list(read_files(uploads.to_pylist(), WRIST_KINDS))
    for _ in range(2):
        loaded_df = ingest.ingest_wrist_files(spark, tmp_path, output_dir)
        assert_rows_equal(loaded_df, [row for file in files for row in file["rows"]])
        quarantine = Table(spark, output_dir / "uploaded_samples_quarantine")
        assert quarantine.read().count() == sum(len(file["bad"]) for file in files)
        assert quarantine.versions() == [0, 1]


def test_upload_load_audit(spark, study):
    metrics = {"Dexcom": "glu", "Food_Log": "food"} | {
        k: k.lower() for k in WRIST_KINDS.split("|")
    }
    files = list(read_files(study.rows("upload_files"), "|".join(metrics)))
    counts = Counter((file["subject_id"], file["kind"]) for file in files)
    latest_files = {(file["subject_id"], file["kind"]): file for file in files}
    expected = []
    for subject in {subject for subject, _ in counts}:
        for kind, metric in metrics.items():
            file = latest_files.get(
                (subject, kind), {"file_id": None, "n_lines": 0, "bad": []}
            )
            status = "damaged" if file["bad"] else "ok" if file["n_lines"] else "empty"
            expected.append(
                {
                    "subject_id": subject,
                    "metric": metric,
                    "n_files": counts[subject, kind],
                }
                | {
                    "file_id": file["file_id"],
                    "n_lines": file["n_lines"],
                    "n_bad": len(file["bad"]),
                }
                | {"status": status if counts[subject, kind] else "missing"}
            )
    assert_rows_equal(ingest.upload_load_audit(spark, study.dir), expected)


def merge_action(before: dict | None, after: dict, *columns: str) -> dict:
    changed = before and any(before[name] != after[name] for name in columns)
    return {
        "merge_action": (
            "inserted" if not before else "updated" if changed else "unchanged"
        )
    }


def test_demographics_upsert(spark, study):
    existing = {row["subject_id"]: row for row in study.rows("participants")}
    for row in existing.values():
        row["hba1c"] = row["hba1c"] if row["hba1c"] == row["hba1c"] else None
    merged = dict(existing)
    null_row = dict.fromkeys(study.table("participants").column_names)
    for record in read_rows(study.rows("upload_files"), "Demographics"):
        update = {name: record[name] for name in ("subject_id", "gender", "hba1c")}
        merged[record["subject_id"]] = (
            existing.get(record["subject_id"], null_row) | update
        )
    expected = [
        r | merge_action(existing.get(key), r, "gender", "hba1c")
        for key, r in merged.items()
    ]
    assert_rows_equal(ingest.demographics_upsert(spark, study.dir), expected)


def test_glucose_upload_merge(spark, study):
    def index_by_key(rows):
        columns = ("subject_id", "ts", "glucose", "file_id")
        return {
            (r["subject_id"], r["ts"]): {name: r.get(name) for name in columns}
            for r in rows
        }

    existing = index_by_key(study.expected("glucose_readings"))
    merged = dict(existing)
    for file in read_files(study.rows("upload_files"), "Dexcom"):
        merged |= index_by_key(
            row for row in file["rows"][::-1] if row["glucose"] is not None
        )
    expected = [
        row | merge_action(existing.get(key), row, "glucose")
        for key, row in merged.items()
    ]
    assert_rows_equal(ingest.glucose_upload_merge(spark, study.dir), expected)


@pytest.mark.parametrize(
    "job", [ingest.demographics_upsert, ingest.glucose_upload_merge]
)
@pytest.mark.parametrize("first", [0, 1])
def test_upserts_are_idempotent_and_independent_of_batch_order(
    spark, made_up_study, tmp_path, job, first
):
    data_dir = shutil.copytree(made_up_study.dir, tmp_path / "data")
    uploads = made_up_study.table("upload_files")
    for batch in (uploads[first::2], uploads[1 - first :: 2], uploads):
        pq.write_table(batch, data_dir / "upload_files.parquet")
        merged_df = job(spark, data_dir, tmp_path / "output")
    assert_rows_equal(merged_df, job(spark, made_up_study.dir))


@pytest.mark.parametrize(
    "job, table, path, text",
    [
        (
            ingest.ingest_wrist_files,
            "samples",
            "HR_1.csv",
            "datetime,hr\n{0},-1e999\n{0},1e2",
        ),
        (
            ingest.ingest_gi_files,
            "ratings",
            "GI_1.csv",
            "time_begin,GI_Food,GI\n{0},,1e999\n{0},,",
        ),
    ],
)
def test_infinite_values_are_quarantined(spark, tmp_path, job, table, path, text):
    write_tables(
        tmp_path, upload_files=[(1, path, None, text.format("2021-03-14 08:00:00"))]
    )
    assert to_sorted_tuples(job(spark, tmp_path, tmp_path), "row_no") == [(1,)]
    quarantine = Table(spark, tmp_path / f"uploaded_{table}_quarantine")
    assert to_sorted_tuples(quarantine.read(), "row_no") == [(0,)]
