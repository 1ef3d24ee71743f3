"""Tests for parsing raw feed records. The invalid records are synthetic and deliberately corrupted."""

import bz2
import gzip
import json

import pytest

from playmart.quality.feeds import profile_json_keys
from playmart.sources import feeds
from playmart.sources.folder import DataFolder
from tests.support import JSON_PATHS, bag, make_records_df, write_folder, write_text

VALID_CASES = [
    ('{"userId": "39"}', "user_id", 39),
    ('{"userId": ""}', "user_id", None),
    ('{"userId": null}', "user_id", None),
    ('{"userid": 39}', "user_id", None),
    ("{}", "user_id", None),
    ('{"userId": 9223372036854775807}', "user_id", 2**63 - 1),
    ('{"userId": "-9223372036854775808"}', "user_id", -(2**63)),
    ('{"itemInSession": 3.0}', "item_in_session", 3),
    ('{"ts": 1.7e12}', "ts", 1_700_000_000_000),
    ('{"userId": 9007199254740993.0}', "user_id", 9007199254740993),
    ('{"userId": 92233720368547758.07e2}', "user_id", 2**63 - 1),
    ('{"userId": -1200e-2}', "user_id", -12),
    ('{"userId": "100."}', "user_id", 100),
    ('{"userId": 0.0e999}', "user_id", 0),
    ('{"length": "193.60509"}', "length", 193.60509),
    ('{"length": 7}', "length", 7.0),
    ('{"status": 200}', "status", "200"),
    ('{"status": true}', "status", "true"),
    ('{"status": 1.50, "song": "a \\" 2.0"}', "status", "1.50"),
    ('{"status": 1e3}', "status", "1e3"),
    ('{"status": 1e999}', "status", "1e999"),
    ('{"status": -0}', "status", "-0"),
    (
        '{"status": 123456789012345678901234567890}',
        "status",
        "123456789012345678901234567890",
    ),
    ('{"song": ""}', "song", ""),
    ('{"song": "null"}', "song", "null"),
    ('{"song": "1. Satz"}', "song", "1. Satz"),
    ('{"song": "[untitled]"}', "song", "[untitled]"),
    ('{"song": "{\\"a\\":1}"}', "song", '{"a":1}'),
    ('{"s\\u006fng": " \\u00e9\\ud83c\\udfb5\\\\ "}', "song", " é🎵\\ "),
    ('{"song": "' + "é" * 128 + '"}', "song", "é" * 128),
    (
        ' \t{ "extra": {"song": ["}{"], "pad": "'
        + "x" * 9000
        + '"} , "song" : "a" }\r',
        "song",
        "a",
    ),
]
MALFORMED_LINES = [
    '{"song": "a"',
    '{"song": "a"}{"song": "b"}',
    '{"song": "a"} {"song": "b"}',
    '{"song": "a"},{"song": "b"}',
    '{"song": "a"} trailing',
    '{"song": "a"}]}',
    '{"song": "a"}],"more":[{}',
    '{}],"items":[{},{"song": "a"}',
    '[{"song": "a"}]',
    '{"song": "a",}',
    "{'song': 'a'}",
    '{song: "a"}',
    '{"length": NaN}',
    '{"ts": 01}',
    '{"song": "bad \\q escape"}',
    '{"song": "raw\ttab"}',
    "null",
    "42",
    "upload interrupted",
]
INVALID_VALUE_CASES = [
    ('{"userId": "abc"}', "bad_value", "user_id"),
    ('{"userId": " 39"}', "bad_value", "user_id"),
    ('{"userId": true}', "bad_value", "user_id"),
    ('{"userId": 9223372036854775808}', "bad_value", "user_id"),
    ('{"itemInSession": 2147483648}', "bad_value", "item_in_session"),
    ('{"itemInSession": 3.5}', "bad_value", "item_in_session"),
    ('{"ts": 1735689600000.0001}', "bad_value", "ts"),
    ('{"ts": "1.' + "0" * 50 + '1"}', "bad_value", "ts"),
    ('{"ts": 1e-30}', "bad_value", "ts"),
    ('{"ts": 1e-400}', "bad_value", "ts"),
    ('{"ts": 1230e-2}', "bad_value", "ts"),
    ('{"ts": "1e9999"}', "bad_value", "ts"),
    ('{"ts": [1]}', "bad_value", "ts"),
    ('{"length": "NaN"}', "bad_value", "length"),
    ('{"length": "1d"}', "bad_value", "length"),
    ('{"length": 1e999}', "bad_value", "length"),
    ('{"song": {}}', "bad_value", "song"),
    ('{"song": ["' + "x" * 300 + '"]}', "bad_value", "song"),
    ('{"song": "' + "é" * 129 + '"}', "too_long", "song"),
    ('{"userId": "abc", "artist": "' + "x" * 257 + '"}', "too_long", "artist"),
]


def parse_lines(spark, texts, feed=None):
    return (
        feeds.parse(make_records_df(spark, texts), feed or feeds.event_feed(JSON_PATHS))
        .orderBy("line_no")
        .collect()
    )


@pytest.fixture(params=["true", "false"])
def either_sql_mode(request, settings):
    settings("spark.sql.ansi.enabled", request.param)


def test_valid_values_are_parsed_exactly(spark, either_sql_mode):
    rows = parse_lines(spark, [text for text, _, _ in VALID_CASES])
    assert [
        (text, name, row[name])
        for (text, name, _), row in zip(VALID_CASES, rows)
        if row.is_good
    ] == VALID_CASES


def test_invalid_records_keep_raw_text_and_first_error(spark, either_sql_mode):
    expected = [
        (text, "malformed", None) for text in MALFORMED_LINES
    ] + INVALID_VALUE_CASES
    rows = parse_lines(spark, [text for text, _, _ in expected])
    assert [
        (row.text, row.reason, row.column_name) for row in rows if not row.is_good
    ] == expected


def test_blank_records_are_neither_valid_nor_rejected(spark):
    assert {
        (row.is_good, row.reason) for row in parse_lines(spark, ["", "  ", "\t\r\n"])
    } == {(False, None)}


def test_length_limit_can_be_disabled(spark):
    (row,) = parse_lines(
        spark, [json.dumps({"title": "x" * 5000})], feeds.song_feed(max_bytes=None)
    )
    assert row.is_good and len(row.title) == 5000


def test_json_paths_extract_nested_values(spark):
    feed = feeds.event_feed(["$.track['by'][1]", *JSON_PATHS[1:-1], "$.user.id"])
    texts = [
        '{"track": {"by": ["a", "null"]}, "user": {"id": 7}}',
        '{"track": {"by": ["a", null]}, "user": 7}',
        '{"track": {"by": ["a", ["b"]]}}',
        '{"track": ',
    ]
    rows = parse_lines(spark, texts, feed)
    assert [(row.artist, row.user_id) for row in rows[:2]] == [
        ("null", 7),
        (None, None),
    ]
    assert [row.reason for row in rows] == [None, None, "bad_value", "malformed"]


def test_keys_match_column_names_without_json_paths(spark):
    assert (
        parse_lines(spark, ['{"user_id": 3, "userId": 4}'], feeds.event_feed())[
            0
        ].user_id
        == 3
    )


@pytest.mark.parametrize(
    "paths", [[], JSON_PATHS[1:], JSON_PATHS * 2, ["artist", *JSON_PATHS[1:]]]
)
def test_rejects_invalid_json_path_list(spark, tmp_path, paths):
    data_folder = DataFolder(
        spark, write_folder(tmp_path, event_json_paths=list(enumerate(paths, start=1)))
    )
    with pytest.raises(ValueError, match="JSON path"):
        data_folder.event_feed()


def test_key_profile_distinguishes_strings_from_other_json_types(spark):
    texts = [
        '{"title": "[1]", "a": "true", "b": [""], "c": {"d": "e"}, "Year": 1e3, "f": false, "g": null}',
        "{}{}",
    ]
    profile_df = profile_json_keys(make_records_df(spark, texts), feeds.song_feed())
    assert {
        row.json_key: (row.json_type, row.mapped) for row in profile_df.collect()
    } == {
        "title": ("string", True),
        "a": ("string", False),
        "b": ("array", False),
        "c": ("object", False),
        "Year": ("number", False),
        "f": ("boolean", False),
        "g": ("null", False),
    }


def test_load_temporarily_caps_codegen_method_size_at_jit_limit(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_materialize = feeds.materialize
    observed_limits = []
    original_limit = spark.conf.get(conf_key)

    def spy_materialize(df):
        observed_limits.append(spark.conf.get(conf_key))
        return original_materialize(df)

    monkeypatch.setattr(feeds, "materialize", spy_materialize)
    data_folder = DataFolder(
        spark,
        write_folder(tmp_path, event_log_lines=[("a.json", 1, '{"userId": "39"}')]),
    )
    assert bag(data_folder.delivered_events().select("user_id")) == bag([(39,)])
    assert observed_limits == ["8000"] and spark.conf.get(conf_key) == original_limit
