"""A five-stage pipeline from raw documents to the layout of packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is
written as Parquet to shared storage and read back by the next stage, so losing an executor never
recomputes an earlier stage. All stages except the last preserve their input columns, including any
extra ones. All stages process texts of any length in full and return no rows for empty input.
"""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from glycotrace.llm import credentials, jobs, mixing, packing, quality, simhash
from glycotrace.llm.corpus import read_documents
from glycotrace.llm.tokenizing import resolve_vocabulary_path
from glycotrace.plans.study import Stage, Study


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    rules: quality.QualityRules = quality.QualityRules(),
) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language.

    Duplicate rows get the same result. Nulls in other columns do not cause a row to be dropped.
    """
    return quality.filter_by_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last. Null and empty texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs, shingle_words, max_distance)


def mask_secrets(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    mask: str = credentials.MASK,
    detectors: Sequence[credentials.Detector] = credentials.DETECTORS,
    reach: int = credentials.MAX_LINK_DISTANCE,
) -> DataFrame:
    """Mask credentials in each text, keeping all rows, including duplicates. Nulls stay null."""
    return credentials.mask_credentials(docs, mask, detectors, reach)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    weights: Mapping[str | None, float] | Sequence[float] = jobs.WEIGHT_CYCLE,
    budget: float = 1.0,
    max_copies: int = mixing.MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their ``doc_id``.

    ``weights`` is a mapping keyed by source name, or a sequence cycled over the sorted sources.
    Null counts as a source of its own. Null texts and texts without words are dropped.
    """
    weight_fn = (
        mixing.named_weights if isinstance(weights, Mapping) else mixing.cyclic_weights
    )
    plan = mixing.plan_mix(
        docs, weight_fn(weights), budget=budget, max_copies=max_copies, seed=seed
    )
    return mixing.apply_mix(docs, plan)


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    vocabulary: str | None = None,
    end_id: int = jobs.SEQUENCE_END_ID,
    capacity: int = packing.SEQUENCE_CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """Assign each document piece to a training sequence, numbering duplicates in ``copy``.

    A null or empty text yields only the end token, and long texts are split into pieces. If
    ``with_ids`` is set, return one row per sequence with its token ids instead of one per piece.
    """
    pieces = packing.pack_documents(docs, end_id, capacity, vocabulary, with_ids)
    return packing.assemble_sequences(pieces) if with_ids else pieces


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    **options: Mapping[str, object],
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    ``options`` are keyed by stage name, e.g. ``source_mixing={"seed": 1}``. Each result is written
    under its stage's name, then the stage's scratch data is removed. A rerun with the same
    ``output_dir`` reuses stored results up to the first stage that is incomplete or whose
    documents, options or vocabulary have changed, and rebuilds that stage and all later ones.
    """
    if unknown := options.keys() - dict(STAGES).keys():
        raise ValueError(f"no stage is named {', '.join(sorted(unknown))}")
    study = Study(spark, sf_dir, output_dir)
    docs = read_documents(spark, sf_dir)
    cache_key_parts = []
    for name, stage in STAGES:
        stage_options = {**(stage.__kwdefaults__ or {}), **options.get(name, {})}
        cache_key_parts.append(stage_options)
        if "vocabulary" in stage_options:
            vocabulary_bytes = resolve_vocabulary_path(
                stage_options["vocabulary"]
            ).read_bytes()
            cache_key_parts.append(hashlib.sha256(vocabulary_bytes).digest())
        build = partial(stage, spark, docs, sf_dir, **stage_options)
        docs = study.ensure(Stage(name, ("documents",)), build, *cache_key_parts)
    return docs
