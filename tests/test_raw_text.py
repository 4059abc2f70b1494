"""Test raw-text jobs against Python's standard JSON and CSV parsers."""

import csv
import json
import re
import string
from collections import Counter

import pytest
from pyspark.sql.types import DataType, IntegralType, StructType

from playmart.operators.dimensions import filter_records_with_ids
from playmart.operators.events import user_plays
from playmart.plans import consolidation, staging
from playmart.quality.load_rules import source_row_audit
from playmart.quality.monitors import source_key_drift
from playmart.schemas import (
    CSV_EVENT,
    EVENT,
    LONG,
    SONG_RECORD,
    TEXT,
    camel_case,
    schema,
)
from playmart.sources.tables import read_table
from tests.comparing import assert_rows, group_rows, collect_rows
from tests.samples import read_rows, table


def _reject_constant(name: str):
    raise ValueError(name)


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def as_object(line: str) -> dict | None:
    try:
        value = json.loads(
            line,
            parse_constant=_reject_constant,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def spelt(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(spelt, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{spelt(key)}:{spelt(item)}" for key, item in value.items())
            + "}"
        )
    return value if isinstance(value, RawJsonNumber) else json.dumps(value)


def as_text(value) -> str | None:
    return value if isinstance(value, str | None) else spelt(value)


def cast_value(value, data_type: DataType):
    text = as_text(value)
    if data_type == TEXT or not text:
        return text if data_type == TEXT else None
    number = json.loads(text, parse_constant=_reject_constant)
    allowed_types = (int,) if isinstance(data_type, IntegralType) else (int, float)
    if text != text.strip() or type(number) not in allowed_types:
        raise ValueError(text)
    if allowed_types == (int, float):
        return float(number)
    limit = 2**63 if data_type == LONG else 2**31
    if not -limit <= number < limit:
        raise ValueError(text)
    return number


def parse_line(line: str, fields: StructType, key_of) -> tuple[str | None, list]:
    if (record := as_object(line)) is None:
        return "malformed", [None] * len(fields)
    try:
        return None, [
            cast_value(record.get(key_of(f.name)), f.dataType) for f in fields
        ]
    except ValueError:
        return "bad_number", [None] * len(fields)


def has_content(line: str) -> bool:
    return bool(line.strip(string.whitespace))


def csv_fields(text: str) -> list[str] | None:
    """Parse a CSV record into fields, or return None if its quoting or field count is invalid."""
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        return None
    field_patterns = (
        re.escape('"' + field.replace('"', '""') + '"')
        + ("" if re.search('[",\r\n]', field) else f"|{re.escape(field)}")
        for field in fields
    )
    is_well_formed = re.fullmatch(
        ",".join(f"(?:{pattern})" for pattern in field_patterns), text
    )
    return fields if is_well_formed and len(fields) == len(CSV_EVENT) else None


def test_staged_events(spark, any_dir):
    expected = []
    for row in read_rows(any_dir, "log_lines"):
        if has_content(row["raw_text"]):
            reason, values = parse_line(
                row["raw_text"], schema(EVENT, user_id=LONG), camel_case
            )
            expected.append((row["arrival_no"], reason, *values))
    assert {row[1] for row in expected} == {None, "malformed", "bad_number"}
    assert_rows(staging.warehouse_stage_events(spark, any_dir), expected)


def test_staged_songs(spark, any_dir):
    expected = []
    for file in read_rows(any_dir, "song_files"):
        for line_no, line in enumerate(file["raw_text"].split("\n")):
            reason, values = parse_line(line, SONG_RECORD, str)
            if reason is None:
                truncated = [
                    value[:256] if isinstance(value, str) else value for value in values
                ]
                expected.append(
                    (file["file_path"], line_no, *truncated, truncated != values)
                )
    assert_rows(staging.warehouse_stage_songs(spark, any_dir), expected)


def test_key_drift(spark, any_dir):
    mappings = {
        "log_lines": list(map(camel_case, EVENT.names)),
        "song_files": SONG_RECORD.names,
    }
    expected = Counter()
    for name, mapped_keys in mappings.items():
        records = [
            (row["file_path"], record)
            for row in read_rows(any_dir, name)
            for record in map(as_object, row["raw_text"].split("\n"))
            if record is not None
        ]
        for path, record in records:
            for key in record.keys() ^ set(mapped_keys):
                expected[
                    name, key, "missing" if key in mapped_keys else "unmapped", path
                ] += 1
    assert {row[2] for row in expected} == {"missing", "unmapped"}
    assert_rows(
        source_key_drift(spark, any_dir),
        [(*row, count) for row, count in expected.items()],
    )


def test_audit_counts_match_loaded_row_counts(spark, any_dir):
    loaded_by_source = {
        "log_lines": staging.warehouse_stage_events(spark, any_dir).filter(
            "reject_reason IS NULL"
        ),
        "song_files": staging.warehouse_stage_songs(spark, any_dir),
        "csv_lines": consolidation.csv_event_consolidation(spark, any_dir),
        "listen_log": user_plays(read_table(spark, any_dir, "listen_log")),
        "song_catalog": filter_records_with_ids(
            read_table(spark, any_dir, "song_catalog")
        ),
        "event_export": read_table(spark, any_dir, "event_export").filter(
            "artist <> ''"
        ),
    }

    def count_records(name: str, row: dict) -> int:
        if name in ("log_lines", "song_files"):
            return sum(map(has_content, row["raw_text"].split("\n")))
        return int(row.get("line_no") != 0)

    expected = []
    for name, df in loaded_by_source.items():
        files = group_rows(read_rows(any_dir, name), "file_path").values()
        record_counts = [
            sum(count_records(name, row) for row in file) for file in files
        ]
        expected.append(
            (
                name,
                len(record_counts),
                sum(record_counts),
                df.count(),
                max(record_counts),
            )
        )
    assert_rows(source_row_audit(spark, any_dir), expected)


def test_numbers_preserve_source_text_and_parse_with_or_without_quotes(spark):
    titles_by_line = {
        '{"title": 12345678901234567890.123, "duration": 1e999}': "12345678901234567890.123",
        '{"title": [1.50, "2.50", {"a": -0}], "duration": "1e999"}': '[1.50,"2.50",{"a":-0}]',
        '{"title": "say \\"1.0\\", 2]", "duration": 1E+999 }': 'say "1.0", 2]',
    }
    lines = table(
        spark,
        "song_files",
        [{"raw_text": text} for text in [*titles_by_line, "{1.5: 2}"]],
    )
    staged = staging.parse_lines(lines, SONG_RECORD, str).select(
        "title", "duration", "reject_reason"
    )
    expected = [(title, float("inf"), None) for title in titles_by_line.values()]
    assert_rows(staged, [*expected, (None, None, "malformed")])


def test_consolidated_csv_round_trips(spark, any_dir, tmp_path):
    lines = [
        row["raw_text"] for row in read_rows(any_dir, "csv_lines") if row["line_no"]
    ]
    records = [
        dict(zip(CSV_EVENT.names, fields))
        for fields in map(csv_fields, lines)
        if fields
    ]
    plays = [
        tuple(record[name] for name in consolidation.PLAY_FILE.names)
        for record in records
        if record["artist"]
    ]
    assert_rows(consolidation.csv_event_consolidation(spark, any_dir), plays)

    events = consolidation.parse_csv_lines(read_table(spark, any_dir, "csv_lines"))
    counts = consolidation.consolidate(events, str(tmp_path))
    assert counts == consolidation.ConsolidationStats(
        len(lines), len(lines) - len(records), len(plays)
    )
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count() == counts.quarantined
    )
    written_rows = []
    for part_file in (tmp_path / "plays").glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            # QUOTE_NONNUMERIC exposes unquoted fields: they are parsed as floats or raise an error.
            header, *rows = csv.reader(file, quoting=csv.QUOTE_NONNUMERIC, strict=True)
        assert header == [camel_case(name) for name in consolidation.PLAY_FILE.names]
        written_rows += map(tuple, rows)
    assert_rows(written_rows, plays)


# These lines are corrupted on purpose.
@pytest.mark.parametrize(
    ("line", "reason"),
    [('{"ts": 5} trailing', "malformed"), ('{"ts": "soon"}', "bad_number")],
)
def test_quarantines_bad_lines_with_path_text_and_reason(spark, store, line, reason):
    lines = [
        {"file_path": "a.json", "raw_text": text}
        for text in ('{"userId": "u-1"}', line, " ")
    ]
    staging.stage_event_lines(store, table(spark, "log_lines", lines))
    assert collect_rows(store.read(staging.STAGING_EVENTS).select("user_id")) == [
        ("u-1",)
    ]
    assert collect_rows(store.read(staging.BAD_EVENT_LINES)) == [
        (1, "a.json", line, reason)
    ]
