"""Strict JSON lines. All damaged lines here are made up for the tests."""

import json
import random

import pytest
from pyspark.sql.types import StructType

from seasonlake.sources.json_feed import (
    JsonFeed,
    parse_valid_lines,
    profile_json_fields,
    read_json_fields,
)
from tests.support import INF, collect_row_counts, make_row_counts


@pytest.fixture
def lines(frame):
    """Makes a feed in which each argument holds the payloads of one season, from season 0 on."""

    def make(*seasons):
        numbered = [
            (season, text) for season, texts in enumerate(seasons) for text in texts
        ]
        return frame("season int, payload string", *numbered)

    return make


def test_only_exactly_one_valid_object_is_good(lines):
    good = [
        "{}",
        ' \t{"a": 1}\r\n',
        '{"a":{"k":1,"k":2}}',
        '{"end":0}',
        '{"":""}',
        '{"a":"]"}',
    ]
    bad = [
        None,
        "",
        " ",
        "null",
        "[]",
        '[{"a":1}]',
        '"text"',
        "12",
        "upstream timed out",
        '{"a":1',
        '{"a":"cut',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},{"end":0}]',
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":NaN}',
        '{"a":Infinity}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":1}//',
        "\ufeff{}",
    ]
    assert {
        payload
        for (payload,) in collect_row_counts(
            parse_valid_lines(lines(good + bad)), "payload"
        )
    } == set(good)


def test_a_type_follows_from_all_values_of_a_season(lines):
    cases = {
        ("1", "-0", "9223372036854775807", "null"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", "12.0"): "double",
        ("1e3",): "double",
        ("1e999",): "double",
        ("true", "false"): "boolean",
        ('"12"',): "string",
        ('"true"',): "string",
        ("1", '"1"'): "string",
        ("1", "true"): "string",
        ("[1]",): "string",
        ("null",): "string",
    }
    feed = lines(*([f'{{"x":{value}}}' for value in values] for values in cases))
    found = sorted(
        collect_row_counts(profile_json_fields(feed, ["season"]), "season", "data_type")
    )
    assert [data_type for _, data_type in found] == list(cases.values())


def test_members_are_read_as_the_type_asked_for(lines):
    expected = {
        '"12"': ("12", None, None, None),
        "12": ("12", 12, 12.0, None),
        "12.0": ("12", 12, 12.0, None),
        "12.5": ("12.5", None, 12.5, None),
        "9007199254740993": (
            "9007199254740993",
            9007199254740993,
            9007199254740992.0,
            None,
        ),
        "true": ("true", None, None, True),
        '"~ \\u00f8\\"\\\\\\n"': ('~ ø"\\\n', None, None, None),
        '{"k": ["~", "\\""]}': ('{"k":["~","\\""]}', None, None, None),
        '""': ("", None, None, None),
        "null": (None, None, None, None),
    }
    feed = lines(*([f'{{"s":{v},"n":{v},"d":{v},"b":{v}}}'] for v in expected))
    members = read_json_fields(
        feed, StructType.fromDDL("s string, n bigint, d double, b boolean")
    )
    assert [row[1:] for row in sorted(collect_row_counts(members))] == list(
        expected.values()
    )


def test_a_number_beyond_doubles_is_infinite(lines):
    assert collect_row_counts(
        JsonFeed(lines(['{"x":-1e999}'])).read()
    ) == make_row_counts((0, -INF))


def test_of_a_repeated_member_the_last_counts(lines):
    feed = lines(['{"a":"first","b":1,"a":2,"\\u0062":null}'])
    assert collect_row_counts(
        profile_json_fields(feed, []),
        "column_name",
        "data_type",
        "n_present",
        "n_filled",
    ) == (make_row_counts(("a", "bigint", 1, 1), ("b", "string", 1, 0)))
    assert collect_row_counts(JsonFeed(feed).read(), "a", "b") == make_row_counts(
        (2, None)
    )


def test_batches_have_their_own_members_and_count_empty_objects(lines):
    source = JsonFeed(
        lines(['{"b":1,"a":null}', "{}", "cut"], ["[]"], ['{"season":7,"c":1.5}'])
    )
    found = [(b.season, b.schema.simpleString(), b.n_rows) for b in source.batches()]
    assert found == [
        (0, "struct<season:int,b:bigint,a:void>", 2),
        (2, "struct<season:int,c:double>", 1),
    ]


def test_members_that_differ_only_in_case_are_both_kept(lines):
    members = JsonFeed(lines(['{"team":"a","Team":"b","Season":9}'])).read()
    spellings = [name.partition("_")[0] for name in members.columns]
    assert spellings == ["season", "team", "Team", "Season"]
    assert collect_row_counts(members) == make_row_counts((0, "a", "b", 9))


def test_many_members_in_many_seasons_are_all_described(lines):
    payloads = [
        json.dumps({f"m{n + i}": 1 for i in range(100)}) for n in range(0, 4000, 100)
    ]
    batches = JsonFeed(lines(*[payloads] * 26)).batches()
    assert [(len(batch.schema), batch.n_rows) for batch in batches] == [(4001, 40)] * 26


def reference_describe_payload(payload):
    def no_constant(name):
        raise ValueError(name)

    try:
        parsed = json.loads(payload, parse_constant=no_constant)
    except ValueError:
        return set()
    if not isinstance(parsed, dict):
        return set()
    types = {int: "bigint", float: "double", bool: "boolean"}
    members = {
        (name, types.get(type(v), "string"), v is not None)
        for name, v in parsed.items()
    }
    return members or {(None, "string", False)}


def test_randomly_damaged_lines_agree_with_the_standard_library(lines):
    chance = random.Random(8259)
    sound = '{"a":"x\\"y","b":-12.5,"c":[1,{"d":null}],"a":true,"e\\u00e9":30,"f":null}'
    payloads = []
    for _ in range(20_000):
        chars = list(sound)
        for _ in range(chance.randint(1, 3)):
            at = chance.randrange(len(chars) + 1)
            noise = chance.choices('"\\{}[],: \t~1.e', k=chance.randrange(2))
            chars[at : at + chance.randrange(3)] = noise
        payloads.append("".join(chars))
    expected = {
        (n, *m)
        for n, payload in enumerate(payloads)
        for m in reference_describe_payload(payload)
    }
    assert len({n for n, *_ in expected}) > 1000
    profile = profile_json_fields(
        lines(*([payload] for payload in payloads)), ["season"]
    )
    assert (
        set(
            collect_row_counts(
                profile, "season", "column_name", "data_type", "n_filled"
            )
        )
        == expected
    )
