"""Command-line interface: ``python -m glycotrace.llm <job> <data_dir> <output_dir>``."""

import argparse
import inspect
from collections.abc import Sequence

from glycotrace.llm import jobs
from glycotrace.plans.study import Study
from glycotrace.session import create_session
from glycotrace.storage.scratch import scratch_scope

TABLE_JOBS = (
    jobs.quality_report,
    jobs.near_duplicates,
    jobs.credential_scan,
    jobs.license_report,
    jobs.language_model_scores,
    jobs.document_fingerprints,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.training_sequences,
    jobs.training_triples,
)
FILE_JOBS = (
    jobs.archive_round_trip,
    jobs.token_file_round_trip,
    jobs.compressed_vectors,
    jobs.shuffled_shards,
    jobs.shuffled_sequences,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="glycotrace.llm", description="Run one job on a corpus."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in (*TABLE_JOBS, *FILE_JOBS):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.add_argument("data_dir", help="folder of the corpus's tables")
        subparser.add_argument("output_dir", help="folder for what the job writes")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing its rows to ``<name>`` and files to a new folder in ``<name>_files``."""
    options = _build_parser().parse_args(argv)
    job, name = options.job, options.job.__name__
    spark = create_session(f"glycotrace {name}")
    study = Study(spark, options.data_dir, options.output_dir)
    export_args = [study.new_export_folder(f"{name}_files")] if job in FILE_JOBS else []
    with scratch_scope(spark):
        study.publish(
            name, inspect.unwrap(job)(spark, options.data_dir, *export_args)
        ).show()
