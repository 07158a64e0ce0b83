"""A small synthetic dataset that covers edge cases.

The data is skewed, with a third of the readings and reports belonging to one meter. Dates fall before and after the
Unix epoch, values use full double precision, and every nullable column contains nulls.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from tests.building import NAN, to_raw_readings, parse_utc, write_part
from voltsift import schema

_METERS = ["HOT", "HOT", "HOT", "A", "a", "A ", "Ž", "B", None]
_DAYS = [
    "1969-12-31",
    "1970-01-01",
    "2024-03-10",
    "2024-03-11",
    "2024-04-07",
    "2024-05-13",
]
_CLASSES = ["0", "0", "0", "1", "2", "10", "1+2", "2+1", "Ａ", "\U0001f600"]
_TIME_CELLS = [
    *[
        None,
        "",
        "  ",
        "\t",
        "2024-03-05",
        " 2024-03-05 08:10 ",
        "2024-03-05T08:10:30",
        "2024-02-29",
        "2023-02-29",
    ],
    *[
        "2024-03-05 24:00",
        "2024-03-05 08:10:60",
        "2024-3-5",
        "2024-03-05\n",
        "2024-03-05 08",
        "2024-03-05Z",
    ],
]
_CODE_CELLS = [
    *[None, " ", "2", "02", " 2.7 ", "-0.5", "+3", "2.", ".5", "1e2", "2,0", "٣"],
    *["9223372036854775807.9", "9223372036854775808", "-9223372036854775808"],
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    for _ in range(3):
        write_part(
            data_dir,
            "meter_readings",
            schema.MEASUREMENTS,
            _generate_readings(rng, 2800),
        )
    raw = to_raw_readings(_generate_readings(rng, 4000))
    raw = [
        (eic, device, time and time + rng.choice([0] * 9 + [999]), *rest)
        for eic, device, time, *rest in raw
    ]
    raw += [("NEW", None, 1, *[None] * 6)] * 144
    write_part(
        data_dir,
        "raw_readings",
        schema.RAW_READINGS,
        [row for row in raw if row[0] != "B"],
    )
    write_part(
        data_dir, "fault_log", schema.DATED_FAULT_REPORTS, _generate_reports(rng)
    )
    write_part(
        data_dir,
        "fault_catalog",
        schema.FAULT_CATALOG,
        [(1, "b"), (1, "a"), (2, None), (None, "x"), (7, "é")],
    )
    cell_choices = [[*_METERS, "", " "], _TIME_CELLS, _TIME_CELLS, _CODE_CELLS]
    sheet_rows = [(*map(rng.choice, cell_choices), "x") for _ in range(600)]
    write_part(
        data_dir,
        "fault_sheet",
        dict.fromkeys(["fault_type", "from", "to.", "eic", "status"], "string"),
        sheet_rows,
    )
    archive_schema = {
        "eic": "string",
        "day": "date",
        "n_samples": "bigint",
        "target_binary": "int",
    }
    archive_schema |= dict.fromkeys(schema.statistic_columns(), "double") | {
        "target_multiclass": "string"
    }
    write_part(
        data_dir,
        "day_archive",
        archive_schema,
        [_generate_archived_day(rng, i) for i in range(120)],
    )
    write_part(
        data_dir,
        "scored_days",
        schema.SCORED_DAYS,
        [_generate_scored_day(rng) for _ in range(400)],
    )


def _generate_readings(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        eic = rng.choice(_METERS)
        time = _random_timestamp(rng)
        values = [
            _maybe_edge_case(rng, rng.gauss(1, 0.1), None, NAN, 0.0, -40.0, 1e6)
            for _ in schema.CHANNELS
        ]
        if eic == "B":
            values[0] = 0.7
        rows.append(
            (
                eic,
                _maybe_edge_case(
                    rng, time, None, time + timedelta(microseconds=rng.randrange(10**8))
                ),
                *values,
            )
        )
    return rows + rows[:50]


def _generate_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(90):
        start = _random_timestamp(rng)
        end = start + timedelta(
            hours=rng.choice([-30, -1, 0, 5, 24, 24 * 64, 24 * 365])
        )
        code = rng.choice([None, -1, 0, 1, 2, 10])
        logged_at = rng.choice(
            [None, parse_utc("2024-03-31 23:59:59"), parse_utc("2024-04-01")]
        )
        eic = rng.choice([*_METERS, "UNKNOWN"])
        rows.append(
            (
                eic,
                _maybe_edge_case(rng, start, *[None] * 5),
                _maybe_edge_case(rng, end, *[None] * 5),
                code,
                logged_at,
            )
        )
    return rows + rows[:10]


def _generate_archived_day(rng: random.Random, index: int) -> tuple:
    label = rng.choice(_CLASSES)
    values = [rng.gauss(0, 1) for _ in schema.statistic_columns()]
    values[0], values[1], values[2] = values[0] * 1e-8, 0.1, values[5] * -2 + 1000
    values[3] = _maybe_edge_case(rng, values[3], None, None, NAN, NAN)
    return (
        f"M{index % 7}",
        date(2023, 1, 1) + timedelta(index),
        144,
        int(label != "0"),
        *values,
        label,
    )


def _generate_scored_day(rng: random.Random) -> tuple:
    run = rng.choice([1] * 8 + list(range(2, 14)))
    model = rng.choice("abcŽ")
    label = rng.choice([*_CLASSES, "9", None])
    prediction = "0" if model == "c" else rng.choice([label, label, *_CLASSES, None])
    return (
        run,
        rng.choice(["binary", "multiclass"]),
        model,
        rng.choice(_METERS),
        None,
        label,
        prediction,
    )


def _random_timestamp(rng: random.Random):
    return parse_utc(rng.choice(_DAYS)) + timedelta(minutes=10 * rng.randrange(144))


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    """Return one of ``edge_cases``, each with 2% probability, or ``default`` otherwise."""
    index = rng.randrange(50)
    return edge_cases[index] if index < len(edge_cases) else default
