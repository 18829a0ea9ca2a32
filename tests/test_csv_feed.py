"""Tests for strict CSV line parsing. All malformed lines are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.types import StructType

from seasonlake.functions.csv_lines import get_record_error
from seasonlake.sources.csv_feed import read_download, read_records
from tests.support import collect_row_counts, make_row_counts

CSV_SCHEMA = "name string, pick int, worth double"


def parse(frame, lines):
    """Return the parsed record for each line, or its error code if the line is rejected."""
    schema = StructType.fromDDL(CSV_SCHEMA)
    feed_df = frame("n int, payload string", *enumerate(lines))
    records = {
        n: tuple(fields)
        for n, *fields in collect_row_counts(read_records(feed_df, schema, keep=["n"]))
    }
    errors = dict(
        collect_row_counts(
            feed_df.selectExpr("n", get_record_error("payload", schema))
        ).keys()
    )
    assert {n for n, error in errors.items() if error is None} == set(records)
    return [records.get(n, errors[n]) for n in range(len(lines))]


def test_lines_are_parsed_or_rejected_with_error_code(frame):
    expected = {
        "plain,1,2.5": ("plain", 1, 2.5),
        '"a, ""b""\r\nc","-007","3"': ('a, "b"\r\nc', -7, 3.0),
        ' padded \\ é😀 ,NA,"NA"': (" padded \\ é😀 ", None, None),
        '"",,""': (None, None, None),
        "#na,999999999,0.000000000001": ("#na", 999999999, 1e-12),
        "name,pick,worth": "header",
        "short,1": "bad_fields",
        "long,1,2,": "bad_fields",
        'stray"quote,1,2': "bad_fields",
        '"open,1,2': "bad_fields",
        '"closed" early,1,2': "bad_fields",
        "a,1,2\n": "bad_fields",
        "a,1,2\nb,1,2": "bad_fields",
        "a,1.0,2": "bad_number",
        "a,+1,2": "bad_number",
        "a, 1,2": "bad_number",
        "a,1234567890,2": "bad_number",
        "a,١,2": "bad_number",
        "a,1,2.": "bad_number",
        "a,1,1e3": "bad_number",
        "a,1,NaN": "bad_number",
    }
    assert dict(zip(expected, parse(frame, list(expected)), strict=True)) == expected


def test_long_field_is_not_truncated(frame):
    text = 'say "hi", ' * 100_000
    assert parse(frame, ['"' + text.replace('"', '""') + '",1,2']) == [(text, 1, 2.0)]


def reference_parse_line(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char != '"':
            fields[-1] += char
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char in '"\r\n' or state == "closed":
            return "bad_fields"
        else:
            fields[-1], state = fields[-1] + char, "bare"
    if state == "quoted" or len(fields) != 3:
        return "bad_fields"
    name, pick, worth = (None if field in ("", "NA") else field for field in fields)
    if not re.fullmatch(r"-?\d{1,9} -?\d{1,9}(\.\d+)?", f"{pick or 0} {worth or 0}"):
        return "bad_number"
    return name, pick and int(pick), worth and float(worth)


def test_fuzzed_lines_match_reference_parser(frame):
    rng = random.Random(4180)
    tokens = [
        '"',
        '""',
        ",",
        "1",
        "23",
        "1",
        "-",
        ".5",
        "NA",
        "x",
        " ",
        "\n",
        '"7"',
        '"a,b"',
    ]
    lines = [
        ",".join("".join(rng.choices(tokens, k=rng.randrange(3))) for _ in range(3))
        for _ in range(20_000)
    ]
    expected = [reference_parse_line(line) for line in lines]
    assert sum(isinstance(result, tuple) for result in expected) > 1000
    assert parse(frame, lines) == expected


def test_each_download_uses_its_own_schema(frame):
    feed_df = frame(
        "dataset string, fetch_no int, payload string",
        ("win_totals", 1, "W1,2020,VOR,Book,8.5,-110,100,opening"),
        ("win_totals", 2, "W1,2020,VOR,Book,8.5,-110,100,opening"),
        ("win_totals", 2, "W1,2020,VOR,Book,9.5,-110,100"),
        ("win_totals", 2, None),
        ("sc_lines", 2, "W2,2020,VOR,Book,9.5,-110,100"),
    )
    assert collect_row_counts(
        read_download(feed_df, "win_totals", 1), "source_note"
    ) == make_row_counts(("opening",))
    assert collect_row_counts(
        read_download(feed_df, "win_totals"), "win_line"
    ) == make_row_counts((9.5,))


def test_rejects_schema_with_unsupported_type(frame):
    with pytest.raises(ValueError, match="not date"):
        read_records(frame("payload string"), StructType.fromDDL("day date"))
