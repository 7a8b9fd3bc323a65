"""Job that imports a set of device files as a standalone study."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.operators.profiles import value_counts
from glycotrace.operators.selection import (
    deduplicate_by_precedence,
    union_all,
    union_tagged,
)
from glycotrace.plans.study import OPTIONAL_TABLES, Study, tidy
from glycotrace.sources import layouts
from glycotrace.sources.layouts import (
    DEMOGRAPHICS,
    DIARY,
    MONITOR,
    RATINGS,
    WRIST,
    Layout,
)
from glycotrace.sources.lines import get_latest_files
from glycotrace.sources.tables import AXES, read_table, write_table
from glycotrace.storage.scratch import materialize


@tidy
def study_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    diary_shift_days: Mapping[int | str, int] | None = None,
    held_out: Sequence[int] = (),
    forecast_excluded: Sequence[int] = (),
) -> DataFrame:
    """Build a new study's tables from each participant's latest files and return the row counts.

    The tables are written to ``<output_dir>/study/export-<number>``, which any job can use as
    ``data_dir``. The catalog and the labelled food names are copied from ``data_dir``, or left
    empty if absent; ``ingest_catalog_file`` can add a catalog later.

    The participants are those in ``data_dir``, if any, plus anyone with an uploaded file or a
    demographics record. The last three options override participant settings by subject ID;
    otherwise existing settings are preserved. Minute-precision heart rate timestamps are detected
    from the data.
    """
    study = Study(spark, data_dir, output_dir)
    source = study.uploads(csv_dir)
    export_dir = study.new_export_folder("study")
    file_layouts = (WRIST, MONITOR, DIARY, RATINGS, DEMOGRAPHICS)
    latest_files = get_latest_files(
        source, [metric for layout in file_layouts for metric in layout.metrics]
    )

    def parse(layout: Layout) -> DataFrame:
        file_filter = None if layout is DEMOGRAPHICS else latest_files
        return materialize(layout.parse(source.lines(layout.metrics, file_filter)))

    parsed = study.together(*(partial(parse, layout) for layout in file_layouts))
    samples, events, items, ratings, demographics = map(layouts.good_lines, parsed)
    participants = _merge_participants(
        study.optional("participants"), latest_files, demographics, samples
    )
    tables = {
        "participants": _with_settings(
            participants, diary_shift_days, held_out, forecast_excluded
        ),
        "glucose_export": events,
        "wrist_acc": layouts.pivot_channels(samples.filter("metric = 'acc'"), AXES),
        "wrist_signals": layouts.one_row_per_channel(samples.filter("metric != 'acc'")),
        "food_log": items,
        "diary_gi": ratings,
    }
    copied_tables = {
        name: study.optional(name) for name in ("gi_catalog", *OPTIONAL_TABLES)
    }
    copied_tables["upload_files"] = study.optional("upload_files").limit(0)
    study.together(
        lambda: study.publish(
            "study_quarantine", union_all(map(layouts.bad_lines, parsed))
        ),
        *(
            partial(write_table, df, export_dir, name)
            for name, df in (tables | copied_tables).items()
        ),
    )
    counts = {
        t: value_counts(read_table(spark, export_dir, t), "subject_id", "n_rows")
        for t in tables
    }
    return study.report("study_import", union_tagged(counts, "table_name"))


def _merge_participants(
    existing: DataFrame, files: DataFrame, demographics: DataFrame, samples: DataFrame
) -> DataFrame:
    """Merge existing participants with those in the uploads and apply their latest demographics."""
    latest_demographics = deduplicate_by_precedence(
        demographics, ["subject_id"], "received_at", "file_id", "row_no"
    )
    hr_precision = (
        samples.filter("metric = 'hr'")
        .groupBy("subject_id")
        .agg(F.expr("if(count(*) > 1, bool_and(second(ts) = 0), NULL) AS on_minutes"))
    )
    return (
        existing.join(
            files.select("subject_id").dropna().distinct(), "subject_id", "full"
        )
        .join(
            latest_demographics.selectExpr("subject_id", "(gender, hba1c) AS sent"),
            "subject_id",
            "full",
        )
        .join(hr_precision, "subject_id", "left")
        .withColumns(
            {c: F.expr(f"nvl2(sent, sent.{c}, {c})") for c in ("gender", "hba1c")}
        )
        .withColumn("hr_minute_stamps", F.coalesce("on_minutes", "hr_minute_stamps"))
    )


def _with_settings(
    participants: DataFrame,
    diary_shift_days: Mapping[int | str, int] | None,
    held_out: Sequence[int],
    forecast_excluded: Sequence[int],
) -> DataFrame:
    subject_col = F.col("subject_id")
    shift_col = F.zeroifnull("diary_shift_days")
    for subject_id, days in (diary_shift_days or {}).items():
        shift_col = F.when(subject_col == int(subject_id), days).otherwise(shift_col)
    flags = {"held_out": held_out, "forecast_excluded": forecast_excluded}
    return participants.withColumn("diary_shift_days", shift_col).withColumns(
        {
            name: subject_col.isin(list(ids)) | F.expr(f"{name} IS TRUE")
            for name, ids in flags.items()
        }
    )
