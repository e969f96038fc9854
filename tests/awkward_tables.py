"""Generators for small input tables with many edge cases. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta

from roadlake.feeds import TRAFFIC, WEATHER
from tests.support import LEGACY_COLUMNS

# The windows cover a year boundary, a leap day, a DST gap and the hours 364 days before that gap.
TIME_WINDOW_STARTS = [
    datetime(2023, 4, 1, 20),
    datetime(2023, 12, 31, 18),
    datetime(2024, 2, 29, 19),
    datetime(2024, 3, 30, 20),
    datetime(2024, 8, 31, 21),
]
TIME_PATTERNS = [
    "%Y-%m-%d %H:%M:%S",
    "%d/%m/%Y %H:%M",
    "%Y-%m-%dT%H:%M",
    "%Y-%m-%dT%H:%M:%S",
]
EDGE_CASE_TIMES = [
    "0001-01-01 00:00:00",
    "10/10/1582 12:00",
    "9999-12-31T23:59:59",
    None,
    "",
    "nan",
    "2023-02-29 10:00:00",
    "0000-01-01 00:00:00",
    " 2024-03-05 10:11:12",
    "2024-03-05 10:11:12\n",
    "2024-03-05T24:00",
    "2024-3-5 10:11:12",
    "13/13/2024 10:11",
]
EDGE_CASE_LABELS = [
    None,
    "",
    "  ",
    "nan",
    'a "no",\nb \\"yes\\',
    "a\rb\r\nc\r",
    "#é-ü'x",
    '"',
    "\\N",
]
EDGE_CASE_CITIES = [
    None,
    "",
    " London\t",
    "\u00a0London",
    "london",
    "unknown",
    " ",
    "Londön",
    "keldby",
]
EDGE_CASE_INTEGERS = [None, None, -7, 0, 2**62, 2**62 + 1, -(2**63)]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -3.5, 1e12]
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "nan",
    "inf",
    "12d",
    "1,200",
    "+70",
    " 70.9\t",
    ".5",
    "12.",
    "3e2",
    "1e",
]
EDGE_CASE_STRING_IDS = [
    None,
    "",
    "-1",
    "-1.0",
    "-1.5",
    "abc",
    "7.9",
    "1152921504616863661.0",
    "9" * 19,
]


def generate_edge_case_tables(seed=7):
    """Generate all six input tables as lists of dicts, deterministically for a given seed."""
    chance = random.Random(seed)
    traffic = _add_duplicates_and_shuffle(
        chance, "traffic_id", [_traffic(chance) for _ in range(600)]
    )
    weather = _add_duplicates_and_shuffle(
        chance, "weather_id", [_weather(chance) for _ in range(150)]
    )
    legacy_readings = [*weather[:40], *(_weather(chance) for _ in range(80))]
    legacy_rows = [
        _stringify_row(chance, row, LEGACY_COLUMNS)
        | {"station_note": chance.choice(EDGE_CASE_LABELS)}
        for row in legacy_readings
    ]
    return {
        "raw_traffic": traffic,
        "raw_weather": weather,
        "legacy_weather": _add_duplicates_and_shuffle(
            chance, "weather_id", legacy_rows
        ),
        "traffic_corrections": _corrections(chance, traffic),
        "csv_uploads": _uploads(chance),
        "column_rules": _make_column_rules(),
    }


def nullify_measures_and_labels(tables):
    """Return the tables with all measures and labels set to null, so no median or mode exists."""
    null_values = {
        name: None for feed in (TRAFFIC, WEATHER) for name in feed.measure_names
    }
    null_values |= {
        name: None for feed in (TRAFFIC, WEATHER) for name in feed.label_names
    }
    return {name: [row | null_values for row in rows] for name, rows in tables.items()}


def _maybe_edge_case(chance, normal_value, edge_cases):
    return chance.choice(edge_cases) if chance.random() < 0.15 else normal_value


def _random_label(chance, labels):
    label = chance.choice(labels)
    return _maybe_edge_case(
        chance, label, [label.lower(), f"\u00a0{label.upper()}\t", *EDGE_CASE_LABELS]
    )


def _random_time(chance):
    hour = chance.choice([0, 1, 2, 3, 4, 5, 5, 6, 10, 17, 25])
    offset = timedelta(hours=hour, minutes=chance.choice([0, 0, 10, 30, 59]))
    timestamp = (
        chance.choice(TIME_WINDOW_STARTS)
        + offset
        + timedelta(seconds=chance.choice([0, 0, 1]))
    )
    return _maybe_edge_case(
        chance, timestamp.strftime(chance.choice(TIME_PATTERNS)), EDGE_CASE_TIMES
    )


def _traffic(chance):
    speed = chance.choice(
        [40 + chance.random() / 1e6, round(chance.uniform(0, 90), 2), 15.0, 60.0]
    )
    return {
        "traffic_id": _maybe_edge_case(
            chance, chance.randrange(900), [None, -1, 7, 7, 2**63 - 1]
        ),
        "area": _random_label(
            chance, ["Camden", "Chelsea", "Westminster", "Westminster", "st john's"]
        ),
        "date_time": _random_time(chance),
        "vehicle_count": _maybe_edge_case(
            chance, chance.randrange(6000), [1000, 4500, *EDGE_CASE_INTEGERS]
        ),
        "avg_speed_kmh": _maybe_edge_case(chance, speed, EDGE_CASE_DOUBLES),
        "accident_count": _maybe_edge_case(
            chance, chance.randrange(4), EDGE_CASE_INTEGERS
        ),
        "congestion_level": _random_label(chance, ["Low", "Medium", "High", "High"]),
        "road_condition": _random_label(chance, ["Dry", "Wet", "Snowy", "Damaged"]),
        "visibility_m": _maybe_edge_case(
            chance, chance.randrange(12_000), EDGE_CASE_INTEGERS
        ),
        "city": _maybe_edge_case(chance, "London", EDGE_CASE_CITIES),
    }


def _weather(chance):
    return {
        "weather_id": _maybe_edge_case(chance, chance.randrange(60), [None, -1, 7]),
        "temperature_c": chance.choice(
            [None, math.nan, 9 + chance.random() / 1e7, -3.0, 21.37]
        ),
        "date_time": _random_time(chance),
        "humidity": _maybe_edge_case(chance, chance.randrange(120), EDGE_CASE_INTEGERS),
        "rain_mm": _maybe_edge_case(
            chance, round(chance.expovariate(0.3), 2), EDGE_CASE_DOUBLES
        ),
        "season": _random_label(chance, ["Winter", "Summer", "Monsoon"]),
        "wind_speed_kmh": _maybe_edge_case(
            chance, chance.uniform(0, 90), EDGE_CASE_DOUBLES
        ),
        "visibility_m": _maybe_edge_case(
            chance, str(chance.randrange(60_000)), EDGE_CASE_NUMERIC_STRINGS
        ),
        "weather_condition": _random_label(
            chance, ["Clear", "Rain", "Fog", "Storm", "Snow", "Snow"]
        ),
        "air_pressure_hpa": _maybe_edge_case(
            chance, round(chance.uniform(940, 1060), 1), EDGE_CASE_DOUBLES
        ),
        "city": _maybe_edge_case(chance, "London", EDGE_CASE_CITIES),
    }


def _add_duplicates_and_shuffle(chance, id_column, readings):
    """Add duplicates, skewed so one reading is a third of all rows, and randomize ``row_seq``."""
    skewed_rows = [readings[0]] * (len(readings) * 2 // 3)
    duplicates = [
        {
            name: None if value in ("", math.nan) else value
            for name, value in row.items()
        }
        | {id_column: chance.choice([row, chance.choice(readings)])[id_column]}
        for row in [*chance.choices(readings, k=len(readings) // 3), *skewed_rows]
    ]
    rows = [*readings, *duplicates]
    row_seqs = chance.sample(range(-1000, 10**12, 997), len(rows))
    return [row | {"row_seq": row_seq} for row, row_seq in zip(rows, row_seqs)]


def _stringify_row(chance, row, columns):
    def stringify_column(name):
        if isinstance(row[name], str | None):
            return row[name]
        edge_cases = (
            EDGE_CASE_STRING_IDS if name.endswith("_id") else EDGE_CASE_NUMERIC_STRINGS
        )
        return _maybe_edge_case(chance, str(row[name]), edge_cases)

    return {name: stringify_column(name) for name in columns}


def _corrections(chance, traffic):
    target_row_seqs = [row["row_seq"] for row in chance.sample(traffic, 90)] + [
        -(2**62),
        5,
        6,
        2**62,
    ]
    corrections = []
    for correction_id in range(200):
        withdrawn = chance.random() < 0.3
        values = (
            {}
            if withdrawn
            else chance.choice([_traffic(chance), chance.choice(traffic)])
        )
        keys = {
            "correction_id": correction_id,
            "row_seq": chance.choice(target_row_seqs),
        }
        corrections.append(values | keys | {"withdrawn": withdrawn})
    corrections += corrections[::9]
    return chance.sample(corrections, len(corrections))


def _generate_csv_text(chance, feed, generate_reading):
    def format_field(value):
        value = (value or "").replace("\n", " ")
        should_quote = "," in value or '"' in value or chance.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    columns = chance.sample(
        feed.sent_columns, len(feed.sent_columns) - chance.randrange(2)
    )
    extra_columns = chance.choice([[], ["sender"], ["city", "a,b", "a,b"]])
    header = ",".join(map(format_field, columns + extra_columns))
    rows = [
        _stringify_row(chance, generate_reading(chance), columns)
        for _ in range(chance.randrange(25))
    ]
    lines = [
        ",".join(map(format_field, [*row.values(), *extra_columns])) for row in rows
    ]
    commas = "," * (len(columns) + len(extra_columns) - 1)
    malformed_lines = [
        "",
        header,
        " ",
        "1,2",
        f'"open{commas}',
        f'a"b{commas}',
        f'"a"b{commas}',
        commas,
    ]
    body = [*lines, *lines[:2], *chance.sample(malformed_lines, 3)]
    text = chance.choice(["\n", "\r\n"]).join([header, *chance.sample(body, len(body))])
    return (
        chance.choice(["", "\ufeff"]) + text + chance.choice(["", "\n", "\r\n", "\r"])
    )


def _uploads(chance):
    files = [
        ("traffic", _generate_csv_text(chance, TRAFFIC, _traffic)) for _ in range(14)
    ]
    files += [
        ("weather", _generate_csv_text(chance, WEATHER, _weather)) for _ in range(14)
    ]
    degenerate_csvs = ["", "\ufeff", "\n1,2\n", 'a,"b\n1,2\n', "city", ",\n,\n"]
    files += [
        (feed, text) for feed in ("traffic", "weather") for text in degenerate_csvs
    ]
    type_inference_csv = (
        "i,big,d,t,mix,none\n+1,9223372036854775808,1,2024-03-05T10:11,1,\n"
    )
    files.append(
        (
            "Traffic",
            type_inference_csv + '" 2 ",1,.5,05/03/2024 10:11,2024-03-05T10:11,""\n',
        )
    )
    file_names = ["../up.csv", "A.csv", "a.csv", "", *(f"ü {i}.csv" for i in range(14))]
    return [
        {
            "upload_id": upload_id,
            "feed": feed,
            "file_name": chance.choice(file_names),
            "uploaded_at": chance.choice(TIME_WINDOW_STARTS[:3]),
            "csv_text": text,
        }
        for upload_id, (feed, text) in enumerate(chance.sample(files, len(files)))
    ]


def _make_column_rules():
    rules = {
        "traffic.vehicle_count": {"min_value": 0.0, "max_value": 4500.0},
        "traffic.avg_speed_kmh": {
            "min_value": math.nan,
            "max_value": 60.0,
            "allowed_labels": [],
        },
        "traffic.area": {"allowed_labels": ["Camden", None], "min_value": 1.0},
        "traffic.city": {"allowed_labels": []},
        "traffic.road_condition": {},
        "traffic.date_time": {},
        "Traffic.area": {},
        "weather.temperature_c": {"min_value": -1.5, "fill_number": math.nan},
        "weather.humidity": {"min_value": 80.5, "max_value": 20.5},
        "weather.visibility_m": {"min_value": 70.0, "fill_number": 0.5},
        "weather.season": {
            "allowed_labels": ["Winter", "summer", None],
            "fill_label": "",
        },
        "weather.weather_condition": {"fill_label": "not sent"},
        "weather.city": {"allowed_labels": ["Paris"], "fill_label": "Paris"},
    }
    return [{"rule_column": name} | rule for name, rule in rules.items()]
