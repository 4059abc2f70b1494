"""Generate a small, fully synthetic dataset with deliberate data quality problems.

The log is skewed: one user, one session and one song each account for a third of it. One event is
duplicated hundreds of times, and every column that can be null, empty, negative or non-finite
includes such values.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import random

from playmart.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from playmart.schemas import CSV_EVENT, EVENT, SONG_RECORD, USER, camel_case
from tests.samples import MONDAY, MONDAY_MS, at, make_event, make_song_record

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
ARTISTS = [
    "Ola Vex",
    "ola vex ",
    "Émile",
    "ÉMILE",
    "～",
    "\U0001f3b5",
    " ",
    "",
    'A "B", C\\',
]
ARTISTS += [f"Band {letter}" for letter in "KLMN"]
TITLES = [
    "Low Tide",
    "Low Tid",
    "low tide ",
    "Lwo Tide",
    "Café",
    "Café",
    "a",
    "ab",
    "",
]
TITLES += [
    "Two\nLines",
    "Two\r\nLines",
    "\U0001f3b5" * 256,
    "\U0001f3b5" * 257,
    "#1",
    "null",
]
USERS = ["1", "2", "07", "10", "11", "x y", " ", ""]
PLACES = ["Aa-Bb, QB-QD", "Cc, QB", "Dd, Ee, QF-QF", "Ff, -", "Gg,QH", "Hh, ", ""]
USER_AGENTS = [
    '"T/5 (Slate 11; x64)"',
    "T/5 ( Phone ) (b)",
    "T (open",
    "T ()",
    "speaker/2",
    "(\tTab)",
]
PAGES = ["NextSong"] * 14 + ["Home", "Upgrade", "Submit Upgrade", "Submit Downgrade"]
PAGES += ["nextsong", ""]
LENGTHS = [200.5] * 8 + [30.0, 0.0, -1.0, 0.5, 7300.9, 86400.0, 86400.5, math.inf]
COORDINATES = [(10.0, 20.0)] * 5 + [
    (10.0, 20.00001),
    (10.1, 20.1),
    (0.0, 179.95),
    (0.0, -179.95),
]
COORDINATES += [(0.0, 180.0), (90.0, 0.0), (89.95, 120.0), (91.0, 0.0), (math.nan, 3.0)]
JSON_VALUES = [
    '"12"',
    '""',
    '" 12"',
    '"n/a"',
    "2.5",
    "1e3",
    "-0",
    '"007"',
    "4294967296",
    "true",
]
JSON_VALUES += [
    "[1,2]",
    '{"a":null}',
    "null",
    '"-1.5E+2"',
    "99999999999999999999",
    '"\\u0661"',
]
INVALID_JSON_OBJECTS = [
    "",
    " \t",
    "\x0b",
    "null",
    "[{}]",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]}",
    "{'a': 1}",
]
INVALID_JSON_OBJECTS += [
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "\\q"}',
    '{"a": "\t"}',
    " ",
]


def _inject_nulls(rng: random.Random, row: dict, columns: list[str]) -> dict:
    return row | {column: None for column in columns if rng.random() < 0.03}


def _skewed_choice(rng: random.Random, hot, other_values: list):
    return hot if rng.random() < 1 / 3 else rng.choice(other_values)


def _assign_arrival_numbers(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign increasing, non-consecutive arrival numbers and return the rows in random order."""
    arrival_numbers = sorted(rng.sample(range(10**11), len(rows)))
    numbered_rows = [
        row | {"arrival_no": number} for row, number in zip(rows, arrival_numbers)
    ]
    return rng.sample(numbered_rows, len(numbered_rows))


def _generate_event_log(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        session_id = _skewed_choice(rng, 182, [338, -4, *range(1, 60)])
        day = session_id * 7 % 80 if session_id != 182 else rng.randrange(80)
        ts = MONDAY_MS + day * DAY_MS - HOUR_MS + rng.randrange(14) * 10 * MINUTE_MS
        ts = rng.choice([ts] * 20 + [ts + 1, ts + 999, ts + 40_000] * 3 + [-1500])
        file_date = MONDAY.date() + dt.timedelta(
            day + rng.choice([0, 0, 0, 2, 3, 25, -2])
        )
        row = make_event(
            file_path=f"log_data/{file_date:%Y/%m/%W} é.json",
            file_date=file_date,
            artist=_skewed_choice(rng, ARTISTS[0], ARTISTS),
            song=_skewed_choice(rng, TITLES[0], TITLES),
            user_id=_skewed_choice(rng, "7", USERS),
            session_id=session_id,
            item_in_session=rng.choice(
                [*range(600 if session_id == 182 else 25), -1, 2**31 - 1]
            ),
            ts=ts,
            page=rng.choice(PAGES),
            length=rng.choice([*LENGTHS, math.nan]),
            level=rng.choice(["free"] * 4 + ["paid"] * 3 + ["Paid", "", "unknown"]),
            last_name=rng.choice(["Brik", "Cole", ""]),
            location=rng.choice(PLACES),
            user_agent=rng.choice(USER_AGENTS),
            status=rng.choice([200, 200, 307, 400, 404]),
        )
        rows.append(_inject_nulls(rng, row, EVENT.names))
    rows += [make_event(user_id="7", item_in_session=3)] * 400 + rng.sample(rows, 60)
    return _assign_arrival_numbers(rng, sorted(rows, key=lambda row: row["file_date"]))


def _generate_catalog(rng: random.Random) -> list[dict]:
    rows = []
    for file_no in range(160):
        latitude, longitude = rng.choice(COORDINATES)
        artist_no = rng.randrange(40)
        row = make_song_record(
            file_path=f"song_data/A/B/C/{file_no}.json",
            file_date=MONDAY.date() + dt.timedelta(rng.randrange(-20, 80)),
            artist_id=_skewed_choice(
                rng, "AR1", [f"AR{artist_no}"] * 12 + ["", "007", "a/b=c%", "Ä r"]
            ),
            artist_name=_skewed_choice(
                rng, rng.choice(ARTISTS[:1] * 9 + ARTISTS), [f"N{artist_no // 2}"]
            ),
            artist_location=rng.choice(["", "Aa, QB", "x" * 300]),
            artist_latitude=latitude,
            artist_longitude=longitude,
            song_id=rng.choice([f"SO{n}" for n in range(90)] + [""]),
            title=rng.choice([*TITLES[:1], *TITLES[4:], *(f"T{n}" for n in range(9))]),
            duration=rng.choice(LENGTHS),
            year=rng.choice([0, 0, -5, 7, 1999, 2010]),
        )
        rows.append(_inject_nulls(rng, row, SONG_RECORD.names))
    return _assign_arrival_numbers(
        rng, [make_song_record(file_date=dt.date(2024, 12, 1)), *rows, *rows[:10]]
    )


def _make_corrupted_json(rng: random.Random, row: dict) -> str:
    values = {
        key: json.dumps(value) for key, value in row.items() if rng.random() > 0.02
    }
    if rng.random() < 0.4:
        values[rng.choice([*values, "TS", "extra"])] = rng.choice(JSON_VALUES)
    line = "{" + ",".join(f'"{key}":{value}' for key, value in values.items()) + "}"
    return rng.choice(
        [line] * 6 + [f" {line}\r", line[:-7], "{}", rng.choice(INVALID_JSON_OBJECTS)]
    )


def _generate_song_files(rng: random.Random, catalog: list[dict]) -> list[dict]:
    subdirs = ["A/B/C/"] * 4 + ["", "A/B/C/D/"]
    extensions = [".json"] * 6 + [".JSON", ".json.tmp"]
    lines = [
        _make_corrupted_json(rng, {name: row[name] for name in SONG_RECORD.names})
        for row in catalog
    ]
    lines += INVALID_JSON_OBJECTS
    return [
        {
            "file_path": f"song_data/{rng.choice(subdirs)}{file_no}{rng.choice(extensions)}",
            "raw_text": "\n".join(rng.sample(lines, rng.choice([0, 1, 1, 1, 2, 3]))),
        }
        for file_no in range(200)
    ]


def _generate_export(rng: random.Random, log: list[dict]) -> list[dict]:
    numeric_edge_cases = [
        "n/a",
        "42.0",
        " 4",
        "004",
        "1" * 19,
        "1e3",
        "-3",
        "4\n",
        "٤",
        "",
    ]
    rows = []
    for row in rng.sample(log, 700):
        string_row = {
            name: "" if row[name] is None else str(row[name])
            for name in CSV_EVENT.names
        }
        if rng.random() < 0.2:
            field = rng.choice(
                ["session_id", "item_in_session", "user_id", "length", "song"]
            )
            string_row[field] = rng.choice(numeric_edge_cases)
        rows.append(string_row | {"file_path": "event_data/events.csv"})
    return _assign_arrival_numbers(rng, rows)


def _generate_csv_lines(rng: random.Random, export: list[dict]) -> list[dict]:
    def format_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def make_random_field() -> str:
        return "".join(rng.choices('a ",\\\n\r\t#', k=rng.randrange(4)))

    records = [format_csv_record(list(map(camel_case, CSV_EVENT.names)))]
    records += [
        format_csv_record([row[name] for name in CSV_EVENT.names])
        for row in export[:150]
    ]
    for _ in range(200):
        records.append(
            format_csv_record(
                [make_random_field() for _ in range(rng.choice([16, 17, 17, 18]))]
            )
        )
    records += [
        "",
        *(
            first_field + "," * 16
            for first_field in ['"open', '"a"b', 'a"b', ' "a"', "a\nb", '""""']
        ),
    ]
    return [
        {"file_path": "event_data/events.csv", "line_no": line_no, "raw_text": record}
        for line_no, record in enumerate(records)
    ]


def _generate_stored_songplays(rng: random.Random, log: list[dict]) -> list[dict]:
    eligible_events = [
        row for row in log if row["ts"] is not None and row["user_id"] is not None
    ]
    song_ids = [f"SO{n}" for n in range(14)] + ["", "～", "\U0001f3b5"]
    return [
        row
        | {
            "songplay_id": 3 * index + 8,
            "start_time": at(row["ts"] // 1000 * 1000),
            "song_id": _skewed_choice(rng, "SO1", song_ids),
            "artist_id": _skewed_choice(
                rng, "AR1", [f"AR{n}" for n in range(9)] + [""]
            ),
        }
        for index, row in enumerate(rng.choices(eligible_events, k=900))
    ]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    log = _generate_event_log(rng)
    catalog = _generate_catalog(rng)
    export = _generate_export(rng, log)
    songs_with_ids = [
        row for row in catalog if None not in (row["song_id"], row["artist_id"])
    ]
    known_user_events = [row for row in log if row["user_id"] in ("1", "2", "7", "")]
    lines = [
        _make_corrupted_json(rng, {camel_case(n): row[n] for n in EVENT.names})
        for row in log[:500]
    ]
    return {
        "listen_log": log,
        "song_catalog": catalog,
        "event_export": export,
        "log_lines": [
            {"file_path": "a.json", "raw_text": text}
            for text in lines + INVALID_JSON_OBJECTS
        ],
        "song_files": _generate_song_files(rng, catalog),
        "csv_lines": _generate_csv_lines(rng, export),
        "stored_songplays": _generate_stored_songplays(rng, log),
        "stored_users": [
            _inject_nulls(rng, row, USER.names[1:])
            for row in rng.sample(known_user_events, 25)
        ],
        "erasure_requests": [
            {"request_id": 2 * index, "user_id": user_id, "requested_on": MONDAY.date()}
            for index, user_id in enumerate(["7", "7", "10", "1 ", "007", "", None])
        ],
        "stored_songs": rng.choices(songs_with_ids, k=70),
        "stored_artists": [
            {name.removeprefix("artist_"): value for name, value in row.items()} | row
            for row in rng.choices(songs_with_ids, k=25)
        ],
    }
