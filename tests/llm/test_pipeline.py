"""End-to-end tests that each pipeline stage's output propagates to the next stage."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from glycotrace.llm.tokenizing import resolve_vocabulary_path
from glycotrace.storage.scratch import materialize
from glycotrace.storage.table import Table
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_multiset,
    generate_prose,
)
from tests.support import records, stop_before_write


def test_each_stage_produces_expected_output(spark, plain_ids):
    # Synthetic rows: a fake credential, low-quality text and a duplicate.
    injected_rows = [
        (20, f"{generate_prose(20)} token = madeUpValue", "en", "wiki"),
        (21, " | ".join(generate_prose(21).split()), "en", "web"),
        (222, generate_prose(100, 200), "en", "web"),
    ]
    clean_rows = [
        (seed, generate_prose(seed, 200), "en", "web") for seed in range(100, 130)
    ]
    df = documents(spark, [*EDGE_CASE_ROWS, *injected_rows, *clean_rows], clashing=True)
    schema, outputs = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == schema
        df = materialize(stage(spark, df, "unused"))
        outputs.append(records(df))

    filtered, deduplicated, masked, mixed, _ = (
        Counter(row["doc_id"] for row in rows) for rows in outputs
    )
    assert filtered == Counter([6, 6, 6, None, -(2**62), 20, 222, *range(100, 130)])
    assert filtered - deduplicated == Counter([6, 222]) and masked == deduplicated
    assert mixed[20] == 3 and set(mixed) <= set(masked)
    assert not any("madeUpValue" in row["text"] for row in outputs[3])

    expected_tokens = Counter()
    packed_tokens = Counter()
    for row in outputs[3]:
        expected_tokens[row["doc_id"]] += len(plain_ids(row["text"])) + 1
    for piece in outputs[4]:
        packed_tokens[piece["doc_id"]] += piece["length"]
    assert packed_tokens == expected_tokens


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


def test_run_resumes_and_rebuilds_only_invalidated_stages(spark, tmp_path):
    rows = [
        (n, generate_prose(n, 200), "en", "wiki" if n < 12 else "web")
        for n in range(10, 30)
    ]
    documents(spark, [*EDGE_CASE_ROWS[:5], *rows]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = str(tmp_path / "output")
    vocabulary_path = tmp_path / "vocabulary.json"
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path()))
    tokenizer.save(str(vocabulary_path))

    def get_stage_table(name: str) -> Table:
        return Table(spark, f"{output_dir}/{name}")

    def run(**options) -> list[int]:
        packing_options = {
            "vocabulary": vocabulary_path,
            "capacity": 256,
            "with_ids": True,
        }
        corpus_pipeline.run(
            spark,
            str(tmp_path),
            output_dir,
            best_fit_packing=packing_options,
            **options,
        )
        return [
            len(get_stage_table(name).versions()) for name, _ in corpus_pipeline.STAGES
        ]

    with stop_before_write("source_mixing"):
        run()
    assert run() == run() == [1, 1, 1, 1, 1]
    assert run(source_mixing={"seed": 1}) == [1, 1, 1, 2, 2]
    tokenizer.add_tokens([" the "])
    tokenizer.save(str(vocabulary_path))
    assert run(source_mixing={"seed": 1}) == [1, 1, 1, 2, 3]

    pieces, actual = {}, {}
    for sequence in records(get_stage_table("best_fit_packing").read()):
        parts = np.split(np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:])
        pieces |= zip(
            zip(sequence["doc_ids"], sequence["copies"], sequence["pieces"]), parts
        )
    for piece_key in sorted(pieces):
        actual.setdefault(piece_key[:2], []).extend(pieces[piece_key])
    mixed = to_multiset(get_stage_table("source_mixing").read(), "doc_id", "text")
    assert (10, 2) in actual and actual == {
        (doc_id, copy): [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for (doc_id, text), copies in mixed.items()
        for copy in range(copies)
    }
