"""Tests that the CLI's output tables and files persist after scratch storage is cleaned up."""

from collections import Counter

import numpy as np
import pytest

from glycotrace.llm import cli, token_files
from glycotrace.storage.table import Table
from tests.llm.made_up_corpus import documents_from_texts, generate_prose
from tests.support import records, to_sorted_tuples

TEXTS = [generate_prose(1), None, generate_prose(2, 300), generate_prose(1)]


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)
    documents_from_texts(spark, TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_job(name: str):
        cli.main([name, str(tmp_path), str(tmp_path / "output")])
        return Table(spark, str(tmp_path / "output" / name)).read()

    return run_job


def test_training_sequences_contain_document_token_ids(run, plain_ids):
    (sequence,) = records(run("training_sequences"))
    segments = np.split(np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:])
    actual = {
        doc_id: ids.tolist() for doc_id, ids in zip(sequence["doc_ids"], segments)
    }
    assert actual == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(TEXTS)
    }


def test_only_duplicate_texts_share_a_fingerprint(run):
    counts = Counter(to_sorted_tuples(run("document_fingerprints"), "fingerprint"))
    assert sorted(counts.values()) == [1, 1, 2]


def test_each_run_writes_its_files_to_a_new_folder(spark, run, tmp_path):
    for run_index in range(2):
        report_df = run("token_file_round_trip")
        folder = (
            tmp_path
            / "output"
            / "token_file_round_trip_files"
            / f"export-{run_index:06d}"
        )
        stored_df = token_files.read_token_files(spark, str(folder))
        assert to_sorted_tuples(stored_df, "doc_id", "start") == to_sorted_tuples(
            report_df, "doc_id", "start"
        )
