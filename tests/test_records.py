"""Tests for parsing tree records from JSON and encoding them as JSON."""

import json
import math
from itertools import starmap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.brute_force import NOT_JSON, json_value
from tests.compare import assert_rows_equal
from tests.rows import (
    EDGE_CASE_STRINGS,
    INF,
    NAN,
    flat,
    make_df,
    corrupt_json_variants,
    message,
    make_messages_df,
    nested,
    tree,
    make_trees_df,
)
from treeline.operators.records import (
    encode_records,
    parse_messages,
    swap_sizes,
    with_analysis_names,
)
from treeline.plans.ingest import records_to_messages
from treeline.quality.messages import classify_messages, profile_payload_fields
from treeline.schemas import FLAT_COLUMNS, NUMBER_COLUMNS, RECORD_SCHEMA
from treeline.sources.datasets import load

ID = {"idbase": "1"}

# Deliberately malformed and edge-case payloads: (payload, expected fields, quarantine reason).
PAYLOAD_CASES = [
    ('{"idbase": 1}', ID, None),
    (' {"idbase": "1"}\n', ID, None),
    ('{"idbase": 2, "idbase": 1}', ID, None),
    ('{"idbase": 1, "Espece": "a", "other": [1]}', ID, None),
    ('{"idbase": 1, "misfit": "a", "complete": 0, "value": 2}', ID, None),
    (
        '{"idbase": 1, "espece": true, "genre": 1.5}',
        {**ID, "espece": "true", "genre": "1.5"},
        None,
    ),
    (
        '{"idbase": 1, "espece": [1,{"a":null}]}',
        {**ID, "espece": '[1,{"a":null}]'},
        None,
    ),
    ('{"idbase": 1, "hauteurenm": 12}', {**ID, "hauteurenm": 12.0}, None),
    ('{"idbase": 1, "hauteurenm": "NaN"}', {**ID, "hauteurenm": NAN}, None),
    ('{"idbase": 1, "geo_point_2d": {"lat": "-Infinity"}}', {**ID, "lat": -INF}, None),
    (
        '{"idbase": 1, "hauteurenm": "x", "hauteurenm": 3}',
        {**ID, "hauteurenm": 3.0},
        None,
    ),
    ('{"idbase": 1, "hauteurenm": 3, "hauteurenm": "x"}', ID, "wrong_type"),
    ('{"hauteurenm": "12", "idbase": 1}', ID, "wrong_type"),
    ('{"hauteurenm": "", "idbase": 1}', ID, "wrong_type"),
    ('{"hauteurenm": true, "idbase": 1}', ID, "wrong_type"),
    ('{"hauteurenm": {"idbase": 2}, "idbase": 1}', ID, "wrong_type"),
    ('{"geo_point_2d": [3, 46], "idbase": 1}', ID, "wrong_type"),
    ('{"geo_point_2d": "", "idbase": 1}', ID, "wrong_type"),
    (
        '{"geo_point_2d": {"lon": "3", "lat": 4e1}, "idbase": 1}',
        {**ID, "lat": 40.0},
        "wrong_type",
    ),
    ("{}", {}, "no_id"),
    ('{"idbase": null, "IDBASE": 1, "espece": ""}', {"espece": ""}, "no_id"),
    ('[{"idbase": 1}]', {}, "not_object"),
    ('"text"', {}, "not_object"),
    ('""', {}, "not_object"),
    ("12", {}, "not_object"),
    ("null", {}, "not_object"),
    ('{"idbase": 1, "espece": "cut', {}, "not_json"),
    ('{"idbase": 1', {}, "not_json"),
    ('{"idbase": 1, "geo_point_2d": {"lon": 3}', {}, "not_json"),
    ('{"idbase": 1} and more', {}, "not_json"),
    ('{"idbase": 1}{"idbase": 2}', {}, "not_json"),
    ('{"idbase": 1}, "espece": "a"', {}, "not_json"),
    ('{"idbase": 1,}', {}, "not_json"),
    ("{'idbase': 1}", {}, "not_json"),
    ('{"idbase": 1, "hauteurenm": NaN}', {}, "not_json"),
    ('{"idbase": 1, "espece": "é"}'.encode("latin-1"), {}, "not_json"),
    ('{"idbase":1}],"x":[1', {}, "not_json"),
    ('{"idbase":1,"hauteurenm":"x"}] , "x":[1', {}, "not_json"),
    ('{"idbase":2}],"complete":true} trailing junk', {}, "not_json"),
    ('1,2],"values":[{"idbase":1}', {}, "not_json"),
    ('{"other":[1],"idbase":1}', ID, None),
    (
        '{"idbase":1,"hauteurenm":"NaN","geo_point_2d":{"lon":1,"lon":2,"lat":3}}',
        {**ID, "hauteurenm": NAN, "lon": 2.0, "lat": 3.0},
        None,
    ),
    (
        '{"idbase":1,"geo_point_2d":{"lon":"x","lon":"y","lat":3}}',
        {**ID, "lat": 3.0},
        "wrong_type",
    ),
    (
        '{"hauteurenm":{"a":1,"a":2},"geo_point_2d":{"lat":3}}',
        {"lat": 3.0},
        "wrong_type",
    ),
    (
        '{"idbase":1,"hauteurenm":1e400,"circonferenceencm":"x"}',
        {**ID, "hauteurenm": INF},
        "wrong_type",
    ),
    (
        '{"idbase": 12345678901234567890.5, "genre": "\\" 1e400", "espece": [-1e400, 1.5]}',
        {
            "idbase": "12345678901234567890.5",
            "genre": '" 1e400',
            "espece": "[-1e400,1.5]",
        },
        None,
    ),
    (" ", {}, "not_json"),
    ("", {}, "no_payload"),
    (None, {}, "no_payload"),
]

RECORDS = st.fixed_dictionaries(
    {
        name: st.none() | (st.floats() if name in NUMBER_COLUMNS else st.text())
        for name in FLAT_COLUMNS
    }
)


@pytest.fixture
def messages(spark):
    return make_messages_df(
        spark, (message(n, case[0]) for n, case in enumerate(PAYLOAD_CASES))
    )


def test_each_payload_yields_one_row_with_parseable_fields(messages):
    expected = [(n, *flat(fields)) for n, (_, fields, _) in enumerate(PAYLOAD_CASES)]
    assert_rows_equal(parse_messages(messages, keep=["msg_offset"]), expected)


@pytest.mark.parametrize("column", ["idbase", "hauteurenm", "lat"])
def test_single_column_parse_matches_full_parse(messages, column):
    expected = [
        (n, fields.get(column)) for n, (_, fields, _) in enumerate(PAYLOAD_CASES)
    ]
    assert_rows_equal(parse_messages(messages, [column], keep=["msg_offset"]), expected)


def test_invalid_payload_gets_first_matching_quarantine_reason(messages):
    expected = [(n, reason) for n, (_, _, reason) in enumerate(PAYLOAD_CASES)]
    assert_rows_equal(
        classify_messages(messages).select("msg_offset", "reason"), expected
    )


def test_corrupt_payload_parsing_matches_python_json(spark):
    def get_number(obj, key):
        value = obj.get(key) if isinstance(obj, dict) else None
        return float(value) if type(value) in (int, float) else None

    valid_payload = '{"a": "\\"", "hauteurenm": 1.5, "b": [1, {"c": null}], "geo_point_2d": {"lat": 46}}'
    payloads = corrupt_json_variants(valid_payload, 5000)
    expected = []
    for offset, value in enumerate(map(json_value, payloads)):
        point = value.get("geo_point_2d") if isinstance(value, dict) else None
        numbers = get_number(value, "hauteurenm"), get_number(point, "lat")
        expected.append((offset, value is NOT_JSON, *numbers))
    classified_df = classify_messages(
        make_messages_df(spark, starmap(message, enumerate(payloads)))
    )
    is_invalid = classified_df.reason.isin("no_payload", "not_json")
    assert_rows_equal(
        classified_df.select("msg_offset", is_invalid, "hauteurenm", "lat"), expected
    )


@given(records=st.lists(RECORDS, min_size=10, max_size=20))
def test_records_round_trip_through_json(spark, records):
    records = records + [tree(adresse=text) for text in EDGE_CASE_STRINGS]
    payloads = encode_records(make_df(spark, map(nested, records), RECORD_SCHEMA))
    assert_rows_equal(parse_messages(payloads), map(flat, records))


def test_records_to_messages_preserves_all_fields(spark, odd_dir):
    def stringify_non_finite(value):
        if isinstance(value, dict):
            return {name: stringify_non_finite(field) for name, field in value.items()}
        return (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    expected = []
    for row in load(spark, odd_dir, "tree_records").drop("record_id").collect():
        payload = json.dumps(
            stringify_non_finite(row.asDict(recursive=True)), sort_keys=True
        )
        point = row.geo_point_2d or (None, None)
        expected.append(
            (payload, row.idbase, row.espece, row.hauteurenm, *point, row.count(None))
        )
    actual = records_to_messages(spark, odd_dir).collect()
    assert_rows_equal(
        ((json.dumps(json.loads(r[0]), sort_keys=True), *r[1:]) for r in actual),
        expected,
    )


def test_analysis_names_map_height_and_girth_correctly(spark):
    trees = make_trees_df(spark, [tree(circonferenceencm=150.0, hauteurenm=12.0)])
    size_columns = ("hauteur", "circonference")
    assert_rows_equal(with_analysis_names(trees).select(*size_columns), [(12.0, 150.0)])
    assert_rows_equal(
        with_analysis_names(swap_sizes(trees)).select(*size_columns), [(150.0, 12.0)]
    )


def test_field_profile_distinguishes_all_json_types(spark):
    payload = (
        '{"a": "12", "b": -1e3, "c": false, "d": null, "e": [], "f": {"g": 1}, "h": "", '
        '"i": "null", "j": "{}", "": 0, "quo\\"te ": 1, "idbase": 1, "idbase": "1"}'
    )
    fields = profile_payload_fields(
        make_messages_df(spark, [message(0, payload), message(1, payload[:-1])])
    )
    assert {row.field_name: row.json_type for row in fields.collect()} == {
        **dict.fromkeys(["a", "h", "i", "j", "idbase"], "string"),
        **dict.fromkeys(["b", "", 'quo"te '], "number"),
        **{"c": "boolean", "d": "null", "e": "array", "f": "object"},
    }
    assert_rows_equal(
        fields.filter("declared").select("field_name", "messages"), [("idbase", 1)]
    )
