"""A small edge-case study dataset. All participants, values and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.support import write_tables

MINUTE = timedelta(minutes=1)

# Subject ID -> (first reading time, reading count). The recordings span both DST transitions and
# the Unix epoch. Subject 4 has constant values, 6 is not enrolled and 7 has only a food log.
RECORDINGS = {
    1: (datetime(2021, 3, 10, 9, 2, 30), 2000),
    2: (datetime(2021, 11, 3, 23, 55), 1500),
    3: (datetime(1969, 12, 30, 12, 7, 30), 700),
    4: (datetime(2022, 1, 1), 600),
    5: (datetime(2022, 6, 1, 4), 1),
    6: (datetime(2022, 7, 1, 6), 80),
    8: (datetime(2022, 8, 1, 6), 14),
}
PARTICIPANTS = [
    (1, "FEMALE", 5.5, None, True, False, False),
    (2, "male ", nan, 150, False, None, None),
    (3, "", 5.5, 0, True, True, False),
    (4, None, inf, None, None, False, False),
    (5, "FEMALE", None, None, None, None, True),
    (7, "MALE", 6.1, -3),
    (8, "MALE", 6.0),
    (9, "MALE", 5.9),
]
FOODS = [
    "Rice",
    "Brown  RICE",
    "(Acme's) Frosted Flakes",
    "frosted flakes",
    "Partly Skimmed Milk 2%",
    "Crème brûlée",
    "ice",
    "a.*b",
    "Acme Deluxe Extra white bread",
    "Acme Deluxe Extra whit brea",
    "Acme Extra c++ bar",
    "pie pie apple",
    "Zzz",
    "()",
    " ",
    "",
    None,
]
CATALOG = [
    (0, "Bread, white", "75", "30", "15", "11.3"),
    (1, "Rice, brown ", " 50 ", "150", "33", "n/a"),
    (2, "Rice, brown", "54±3", "150", "<5", "16"),
    (3, None, "40", "1", "1", "1"),
    (5, "CRÈME BRÛLÉE", "41.5", None, "20", "8"),
    (6, 'Flakes, "frosted" (Acme)', "55", "30", "26", "14"),
    (7, "Milk, partly skimmed 2%", "n/a", "250", "12", "4"),
    (8, "Pineapple pie", "59", "80", "30", "18"),
    (9, "Bar, c++", "61", "40", "20", "12"),
    (10, "Rice, brown", "66", "150", "33", "22"),
]

_HTML_ROW_TEMPLATE = "<tr><td>{}</td><td>{}</td><td></td><td></td><td></td><td>30</td><td>15</td><td>{}</td></tr>"
_HTML_TABLE_HEADER = "<table><tr><th>Food</th></tr>"
PAGES = [
    (
        1,
        datetime(2022, 1, 2),
        _HTML_TABLE_HEADER
        + _HTML_ROW_TEMPLATE.format("Bread, white", "75", "11.3") * 2
        + "</table>",
    ),
    (
        2,
        None,
        _HTML_TABLE_HEADER
        + _HTML_ROW_TEMPLATE.format("Bread, white", "10", "1")
        + _HTML_ROW_TEMPLATE.format("Bar, c++", "62", ""),
    ),
    (
        3,
        datetime(2022, 1, 2),
        _HTML_TABLE_HEADER
        + _HTML_ROW_TEMPLATE.format(
            '<a href="/f?a=1" title="x > y"><b> Mac &amp;amp; "cheese", </b></a>',
            "64",
            "<5",
        )
        + "<tr><td colspan=8>advert</td></tr><!-- <tr><td>hidden</td></tr> -->"
        + _HTML_ROW_TEMPLATE.format("Oats<sup>1</sup>", "55", "<i></i>")
        + _HTML_ROW_TEMPLATE.format("Caf&#233; &#x27;au lait&#x27;", " 30 ", "<br>4")
        .upper()
        .replace("&#X", "&#x")
        + _HTML_ROW_TEMPLATE.format("Two\nlines &eacute;", "<b>1</b><b>2</b>", "&lt;1")
        + "</table>",
    ),
    (4, datetime(2022, 1, 3), None),
    (5, datetime(2022, 1, 3), "<h1>Try again later</h1><track>"),
]

_DEXCOM_HEADER = "Timestamp (YYYY-MM-DDThh:mm:ss),Event Type,Glucose Value (mg/dL)"
_FOOD_LOG_HEADER = (
    "date, time_of_day, time_begin, time_end, logged_food, amount, unit, searched_food, "
    "calorie, total_carb, dietary_fiber, sugar, protein, total_fat"
)
_EARLY = datetime(2023, 1, 1)
_LATE = datetime(2023, 1, 2)
UPLOADS = [
    (
        "data/001/ACC_001.csv",
        _EARLY,
        "\ndatetime, acc_x, acc_y, acc_z\r\n2021-03-14 02:30:00.031250, -1.0,NaN,\r\n\r\n"
        "2021-02-30 00:00:00,1,2,3\n2021-03-14 02:30:01,1,2\n  \n2021-03-14 02:30:02,1,ERR,3\n"
        "2021-03-14 24:00:00,1,2,3\n2021-03-14 02:30:03.1234567,1,2,3\n2021-03-14 02:30:04 ,4,5,6",
    ),
    (
        "data/001/HR_001.csv",
        _LATE,
        "datetime, hr\n3/14/21 2:30,70\n3/14/21 2:30,70\n13/1/21 2:30,1\n",
    ),
    (
        "data/001/HR_001.csv",
        _EARLY,
        "datetime, hr\n2021-03-14 02:30:00,inf\n1/2/21 23:59,60.5\n",
    ),
    ("data/001/EDA_001.csv", None, "datetime, eda\n2021-03-14 02:30:00,0.5\n"),
    ("data/001/EDA_001.csv", _EARLY, "datetime, eda\n"),
    ("data/1002/TEMP_1002.csv", _EARLY, None),
    ("data/1002/BVP_1002.csv", _EARLY, ""),
    (
        "data/1002/IBI_1002.csv",
        _EARLY,
        "datetime,ibi\n" + "2021-01-01 00:00:00,0.8\n" * 4001,
    ),
    ("data/001/EDA_001.csv.bak", _LATE, "datetime, eda\n2021-03-14 02:30:00,9\n"),
    ("data/001/my_HR_001.csv", _LATE, "datetime, hr\n2021-03-14 02:30:00,9\n"),
    (
        "data/004/Dexcom_004.csv",
        _LATE,
        f'Note,{_DEXCOM_HEADER}\n"rise, ""fast""",,Alert,\n,2022-01-01T00:00:00,EGV,100\n'
        ',2022-01-01T00:05:00,"EGV", 111 \n,2022-01-01T00:05:00,EGV,112\n'
        ",2022-01-01T00:10:00,EGV,Low\n"
        ',2022-01-01 00:15:00,EGV,90\n"torn,2022-01-01T00:20:00,EGV,5\n,2031-01-01T00:00:00,EGV,95',
    ),
    (
        "data/004/Dexcom_004.csv",
        None,
        f"{_DEXCOM_HEADER}\n2022-01-01T00:05:00,EGV,1\n2022-01-01T00:10:00,EGV,2",
    ),
    ("data/011/Dexcom_011.csv", _EARLY, "Time,Event Type\n2022-01-01T00:00:00,EGV\n"),
    (
        "data/002/Food_Log_002.csv",
        _EARLY,
        f'{_FOOD_LOG_HEADER}\r\n2021-06-01, 08:00, 2021-06-01 08:00:00, , "Toast, ""dry"" ", 1, slice , NaN, '
        "70, 13.5, , 1, 2, 0\r\n2021-06-01,,about noon,,a,,,a,1,1,1,1,1,1\r\n,,,,,,,,,,,,,\r\n"
        f'2021-06-01,,,,b,,,b,trace,1,1,1,1,1\r\n,,,,"{"long, note " * 2000}",,,,,,,,,\r\n',
    ),
    (
        "data/003/Food_Log_003.csv",
        _EARLY,
        "2021-06-02,09:00,2021-06-02 09:00:00,Phở,1,bowl,Phở,400,50,3,20\n" * 2
        + "2021-06-02,09",
    ),
    (
        "gi/GI_3.csv",
        _EARLY,
        'time_begin,GI_Food,GI\n2021-06-02 09:00:00,"Rice, brown ",119\nNaN,High,NaN\n'
        '2021-06-01 09:00:00,"Rice,\n2021-06-01 09:00,Low,28\n2021-06-01 09:00:00,Low,5±1\n'
        'NaN,Low,28,"torn\nNaN,"Low" fat,"28',
    ),
    (
        "data/Demographics.csv",
        _LATE,
        "Gender,HbA1c,ID\nX,1,1\nFEMALE,5.5,001\n,NaN,7\nMALE,tbd,8\n",
    ),
    (
        "data/Demographics.csv",
        None,
        "ID,Gender,HbA1c\n1,MALE,9\n2,male,\n12, MALE ,6\n,MALE,6\nx,MALE,6",
    ),
    ("data/Demographics.csv", _LATE, "ID,Gender\n9,FEMALE\n"),
]


def write_study(data_dir: Path) -> Path:
    rng = random.Random(7)
    tables = {name: [] for name in ("glucose_export", "wrist_acc", "wrist_signals")}
    food_log, diary_gi = [], []
    for subject_id, (start, num_readings) in {
        **RECORDINGS,
        7: (datetime(2022, 9, 1), 300),
    }.items():
        food_items = _generate_food_log(rng, subject_id, start, num_readings)
        food_log += food_items
        diary_gi += _generate_gi_ratings(rng, food_items)
        if subject_id in RECORDINGS:
            reading_times = _generate_reading_times(
                rng, subject_id, start, num_readings
            )
            tables["glucose_export"] += _generate_dexcom_export(
                rng, subject_id, reading_times
            )
            tables["wrist_acc"] += _generate_accelerometer_rows(
                rng, subject_id, reading_times
            )
            tables["wrist_signals"] += _generate_signal_rows(
                rng, subject_id, reading_times
            )
    for rows in (*tables.values(), food_log):
        rng.shuffle(rows)
    return write_tables(
        data_dir,
        **tables,
        participants=PARTICIPANTS,
        food_log=food_log,
        diary_gi=[*diary_gi, (10, 0, None, "High", 85.0)],
        gi_catalog=CATALOG,
        catalog_pages=PAGES,
        upload_files=[(file_id, *upload) for file_id, upload in enumerate(UPLOADS)],
        food_matches=[
            ("Rice", 'Rice, "brown" ', 50.0),
            ("ice", None, nan),
            ("", "Nothing", 1.0),
        ],
        food_guesses=[
            ("Rice", "Low"),
            ("Zzz", "Med"),
            ("a.*b", "low"),
            ("", "Low"),
            ("Jam", "High"),
        ],
    )


def _generate_reading_times(
    rng: random.Random, subject_id: int, start: datetime, num_readings: int
) -> list[datetime]:
    intervals = [300, 299, 301, 150, 450, 449, 750, 7500]
    weights = [300, 20, 20, 3, 3, 2, 2, 1]
    reading_times = [start]
    for interval in rng.choices(intervals, weights, k=num_readings - 1):
        reading_times.append(
            reading_times[-1]
            + timedelta(seconds=300 if subject_id in (2, 4) else interval)
        )
    return reading_times


def _generate_dexcom_export(
    rng: random.Random, subject_id: int, reading_times: list[datetime]
) -> list[tuple]:
    glucose, rows = 120.0, [(None, "Device", None), (None, "EGV", "100")]
    for ts in reading_times:
        glucose = (
            100 if subject_id == 4 else max(41, 0.93 * glucose + 9 + rng.gauss(0, 11))
        )
        rows.append(
            (ts, "EGV", rng.choice(["{:.0f}", "{:.1f}", " {:.0f} "]).format(glucose))
        )
    for ts in rng.sample(reading_times, min(len(reading_times), 12)):
        raw_value = rng.choice(
            ["Low", "High", "", None, "-5", "1e2", "90.", "99\n", "٩٠"]
        )
        event_type = rng.choice(["egv", "EGV ", "Calibration", None])
        rows += [
            (ts, "EGV", "333"),
            (ts + MINUTE, "EGV", raw_value),
            (ts + MINUTE, event_type, "150"),
        ]
    numbered_rows = [(subject_id, 2 * i, *row) for i, row in enumerate(rows)]
    return numbered_rows + numbered_rows[::40]


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return rng.choice([None, nan, inf]) if rng.random() < 0.004 else value


def _generate_burst_timestamps(
    rng: random.Random, reading_ts: datetime
) -> list[datetime | None]:
    offsets = rng.sample([-300, -200, -60.5, -1, -0.000001, 0, 0.000001], 3)
    return [
        None if rng.random() < 0.005 else reading_ts + timedelta(seconds=s)
        for s in offsets
    ]


def _generate_accelerometer_rows(
    rng: random.Random, subject_id: int, reading_times: list[datetime]
) -> list[tuple]:
    def sample_axis() -> float | None:
        return (
            64.0
            if subject_id == 4
            else _maybe_corrupt(rng, float(rng.randint(-128, 127)))
        )

    samples = [
        (ts, sample_axis(), sample_axis(), sample_axis())
        for reading_ts in reading_times
        for ts in _generate_burst_timestamps(rng, reading_ts)
    ]
    return [(subject_id, 3 * i, *row) for i, row in enumerate(samples + samples[5:25])]


def _generate_signal_rows(
    rng: random.Random, subject_id: int, reading_times: list[datetime]
) -> list[tuple]:
    rows = []
    for metric, mean in {
        "hr": 70,
        "eda": 2,
        "temp": 33,
        "bvp": 0,
        "ibi": 1,
        "HR": 70,
    }.items():
        burst_times = (
            reading_times if metric in ("hr", "eda", "temp") else reading_times[::50]
        )
        sample_times = [
            None,
            *(
                ts
                for reading_ts in burst_times
                for ts in _generate_burst_timestamps(rng, reading_ts)
            ),
        ]
        if metric == "hr" and subject_id in (1, 3):
            sample_times = [
                ts and ts.replace(second=0, microsecond=0) for ts in sample_times
            ]
        values = [
            nan,
            *(_maybe_corrupt(rng, rng.gauss(mean, 2)) for _ in sample_times[2:]),
            None,
        ]
        rows += [
            (subject_id, metric, 20 * i, *row)
            for i, row in enumerate(zip(sample_times, values))
        ]
    return rows


def _generate_food_log(
    rng: random.Random, subject_id: int, start: datetime, num_readings: int
) -> list[tuple]:
    meal_ts = start.replace(minute=0, second=0) - timedelta(
        days=150 * (subject_id == 2), hours=6
    )
    end = meal_ts + (5 * num_readings + 900) * MINUTE
    food_items = []
    while meal_ts < end:
        for _ in range(rng.randint(1, 3)):
            time_begin = None if rng.random() < 0.03 else meal_ts
            time_end = rng.choice(
                [None, None, "02:30", "08:10:05", "24:00", "8:10", "later", ""]
            )
            log_date = rng.choice([f"{meal_ts:%Y-%m-%d}"] * 8 + ["2021-02-30", None])
            nutrients = [
                rng.choice([round(rng.uniform(0, 70), 1)] * 30 + [None, nan, 900.0])
                for _ in range(6)
            ]
            food_items.append(
                (
                    log_date,
                    "08:00",
                    time_begin,
                    time_end,
                    " typed ",
                    "1",
                    None,
                    rng.choice(FOODS),
                    *nutrients,
                )
            )
        meal_ts += rng.choice([120, 120, 119, 125, 180, 240, 301]) * MINUTE
    return [
        (subject_id, row_no, *item)
        for row_no, item in enumerate(food_items, -(subject_id == 3))
    ]


def _generate_gi_ratings(rng: random.Random, food_items: list[tuple]) -> list[tuple]:
    return [
        (
            subject_id,
            row_no,
            rng.choice([time_begin] * 20 + [None]),
            "Some food",
            rng.choice([float(rng.randint(20, 110))] * 20 + [nan]),
        )
        for subject_id, row_no, _, _, time_begin, *_ in food_items
        if row_no >= 0 and rng.random() < 0.97
    ]
