"""Reference parser that reads uploaded files one at a time with Python's csv module."""

import csv
import re
from collections.abc import Iterator
from datetime import datetime

from glycotrace.sources.tables import NUTRIENTS

WRIST_KINDS = "ACC|BVP|EDA|HR|IBI|TEMP"
_SHORT_FOOD_LOG_COLUMNS = "date time time_begin logged_food amount unit searched_food calorie total_carb sugar protein"


def _text(cell: str | None) -> str | None:
    return None if cell in ("", "NaN") else cell


def _parse_number(cell: str | None) -> float | None:
    if _text(cell) and not re.fullmatch(r"-?\d+(\.\d+)?", cell):
        raise ValueError(cell)
    return _text(cell) and float(cell)


def _parse_timestamp(
    cell: str | None, separator: str = " ", fraction: str = ""
) -> datetime | None:
    if cell is not None and not re.fullmatch(
        rf"\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d{fraction}", cell
    ):
        raise ValueError(cell)
    return cell and datetime.fromisoformat(cell)


def _parse_wrist_row(cells: dict) -> list[dict]:
    (_, raw_ts), *channels = (
        (name.strip(" "), cell.strip(" ")) for name, cell in cells.items()
    )
    if re.fullmatch(r"\d\d?/\d\d?/\d\d \d\d?:\d\d", raw_ts):
        ts = datetime.strptime(raw_ts, "%m/%d/%y %H:%M")
    else:
        ts = _parse_timestamp(raw_ts, fraction=r"(\.\d{1,6})?")
    return [
        {"channel": name, "ts": ts, "sample_value": _parse_number(cell)}
        for name, cell in channels
    ]


def _parse_dexcom_row(cells: dict) -> list[dict]:
    raw_ts = cells["Timestamp (YYYY-MM-DDThh:mm:ss)"]
    raw_value = cells["Glucose Value (mg/dL)"]
    glucose = float(raw_value) if re.fullmatch(r"\d+(\.\d+)? *", raw_value) else None
    return (
        [{"ts": _parse_timestamp(raw_ts, "T"), "glucose": glucose}]
        if cells["Event Type"] == "EGV"
        else []
    )


def _parse_food_log_row(cells: dict) -> list[dict]:
    text_columns = ("time_end", "logged_food", "amount", "unit", "searched_food")
    row = {
        "log_date": _text(cells["date"]),
        "log_time": _text(cells.get("time", cells.get("time_of_day"))),
        "time_begin": _parse_timestamp(_text(cells["time_begin"])),
        **{name: _text(cells.get(name)) for name in text_columns},
        **{name: _parse_number(cells.get(name)) for name in NUTRIENTS},
    }
    return [row]


def _parse_gi_row(cells: dict) -> list[dict]:
    raw_ts, food, gi = cells.values()
    return [
        {
            "time_begin": _parse_timestamp(_text(raw_ts)),
            "gi_food": _text(food),
            "gi": _parse_number(gi),
        }
    ]


def _parse_demographics_row(cells: dict) -> list[dict]:
    gender = _text(cells["Gender"].strip(" "))
    hba1c = _parse_number(cells["HbA1c"])
    return [{"subject_id": int(cells["ID"]), "gender": gender, "hba1c": hba1c}]


_PARSERS = {
    "Dexcom": _parse_dexcom_row,
    "Food_Log": _parse_food_log_row,
    "GI": _parse_gi_row,
    "Demographics": _parse_demographics_row,
}


def read_files(uploads: list[dict], kind_pattern: str) -> Iterator[dict]:
    """Yield matching files, oldest first, with parsed ``rows`` and malformed row numbers (``bad``)."""
    for upload in sorted(
        uploads, key=lambda u: (u["received_at"] or datetime.min, u["file_id"])
    ):
        name_match = re.fullmatch(
            rf"({kind_pattern})(?:_(\d+))?\.csv", upload["file_path"].split("/")[-1]
        )
        if not name_match:
            continue
        lines = [line for line in re.split(r"\r?\n", upload["file_text"] or "") if line]
        records = list(
            enumerate(
                (next(csv.reader([line], skipinitialspace=True)) for line in lines), -1
            )
        )
        is_headerless = (
            not records or name_match[1] == "Food_Log" and records[0][1][0] != "date"
        )
        header = _SHORT_FOOD_LOG_COLUMNS.split() if is_headerless else records.pop(0)[1]
        file_metadata = {
            "file_id": upload["file_id"],
            "subject_id": name_match[2] and int(name_match[2]),
        }
        rows, bad_row_numbers = [], []
        for row_no, cells in records:
            try:
                parsed = _PARSERS.get(name_match[1], _parse_wrist_row)(
                    dict(zip(header, cells, strict=True))
                )
                rows += [{**file_metadata, "row_no": row_no, **row} for row in parsed]
            except (KeyError, ValueError):
                bad_row_numbers.append(row_no)
        yield {
            **file_metadata,
            "kind": name_match[1],
            "n_lines": len(records),
            "rows": rows,
            "bad": bad_row_numbers,
        }


def read_rows(uploads: list[dict], kind_pattern: str) -> list[dict]:
    return [row for file in read_files(uploads, kind_pattern) for row in file["rows"]]
