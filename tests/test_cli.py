"""Test the command-line interface and importing a study from CSV files."""

from collections import Counter

import pytest

from glycotrace import cli
from glycotrace.plans.importing import study_import
from glycotrace.plans.ingest import demographics_upsert
from glycotrace.sources.tables import read_table
from glycotrace.storage.table import Table
from tests.plain_csv import WRIST_KINDS, read_files
from tests.support import at, records, to_sorted_tuples

# Synthetic input files for one participant.
FILES = {
    "data/Demographics.csv": "ID,Gender,HbA1c\n7,FEMALE,5.6\n",
    "data/007/Dexcom_007.csv": (
        "Timestamp (YYYY-MM-DDThh:mm:ss),Event Type,Glucose Value (mg/dL)\n,Device,\n"
        "2021-03-14T08:02:00,EGV,100\n2021-03-14T08:47:00,EGV,150\n2021-03-14T08:5\n"
    ),
    "data/007/HR_007.csv": "datetime, hr\n3/14/21 8:00,60\n3/14/21 8:00,\n3/14/21 8:01,80\n",
    "data/007/ACC_007.csv": "datetime, acc_x, acc_y, acc_z\n"
    + "2021-03-14 08:10:00,0,0,64\n" * 20,
    "data/007/Food_Log_007.csv": (
        "date,time,time_begin,searched_food,total_carb\n"
        "2021-03-13,08:00,2021-03-13 08:00:00,Oats,40"
    ),
    "gi/GI_7.csv": "time_begin,GI_Food,GI\n2021-03-13 08:00:00,Oats,55\n",
}


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_csv_import_to_meal_dataset_end_to_end(spark, run, tmp_path):
    csv_dir = tmp_path / "files"
    output_dir = tmp_path / "output"
    for path, text in FILES.items():
        (csv_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (csv_dir / path).write_text(text)

    run(
        "study_import",
        csv_dir,
        output_dir,
        "--csv-dir",
        csv_dir,
        "--diary-shift-days",
        '{"7": 1}',
    )
    study_dir = output_dir / "study" / "export-000000"
    run("meal_response", study_dir, output_dir, "--threshold", "140")
    run("glucose_percentiles", study_dir, output_dir, "--percentiles", "[50]")

    assert to_sorted_tuples(read_table(spark, study_dir, "participants")) == [
        (7, "FEMALE", 5.6, 1, True, False, False)
    ]
    assert Table(spark, output_dir / "study_quarantine").read().count() == 1
    (meal,) = records(Table(spark, output_dir / "meal_response").read())
    expected = {
        "time_begin": at("08:00"),
        "gl": 22,
        "diff_glucose": 50,
        "high_glucose": True,
    }
    assert meal.items() >= {**expected, "mean_hr": 70, "mean_acc": 0}.items()
    assert to_sorted_tuples(
        Table(spark, output_dir / "glucose_percentiles").read()
    ) == [(7, 2, 125)]


def test_import_includes_all_participants_and_uses_latest_files(spark, study):
    files = list(
        read_files(study.rows("upload_files"), f"{WRIST_KINDS}|Dexcom|Food_Log|GI")
    )
    table_by_kind = dict(
        ACC="wrist_acc", Dexcom="glucose_export", Food_Log="food_log", GI="diary_gi"
    )
    subject_rows = [
        *files,
        *study.rows("participants"),
        *records(demographics_upsert(spark, study.dir)),
    ]
    expected = Counter({("participants", row["subject_id"]) for row in subject_rows})
    for (subject, kind), file in {
        (f["subject_id"], f["kind"]): f for f in files
    }.items():
        expected[table_by_kind.get(kind, "wrist_signals"), subject] += file[
            "n_lines"
        ] - len(file["bad"])
    counts = to_sorted_tuples(study_import(spark, study.dir))
    assert {(table, subject): n for table, subject, n in counts} == +expected
