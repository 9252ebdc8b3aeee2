"""Tests for ingesting recorded API pages into the message log."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.brute_force import json_value
from tests.compare import assert_rows_equal
from tests.rows import START, make_df, corrupt_json_variants, page, make_pages_df, tree
from treeline.operators.pages import parse_pages, pages_to_messages, source_position
from treeline.operators.records import parse_messages
from treeline.plans.ingest import Cursor, failed_requests, ingest, ingest_from_cursor
from treeline.schemas import MESSAGE_ORIGIN, MESSAGE_SCHEMA
from treeline.sources.message_log import ParquetLog, KafkaLog, to_kafka

# Synthetic responses from an unreliable API: (status, body, expected outcome).
RESPONSE_CASES = [
    (200, '{"results": [{}]}', "ok"),
    (399, '{"results": [null]}', "ok"),
    (200, '{"results": []}', "empty"),
    (200, '{"results": null}', "empty"),
    (200, '{"Results": [{}]}', "empty"),
    (200, '{"results": {}}', "bad_body"),
    (200, '{"results": ""}', "bad_body"),
    (200, '{"results": "[{}]"}', "bad_body"),
    (200, '{"results": [{}, {}', "bad_body"),
    (200, '{"results": [{}]', "bad_body"),
    (200, '[{"results": [{}]}]', "bad_body"),
    (200, '{"results":[{"idbase":1}]}],"x":[1', "bad_body"),
    (200, "<html></html>", "bad_body"),
    (200, None, "bad_body"),
    (400, '{"results": [{}]}', "http_error"),
    (None, '{"results": [{}]}', "no_answer"),
]


@pytest.fixture
def log(spark, tmp_path):
    return ParquetLog(spark, f"{tmp_path}/log", "trees")


@pytest.fixture
def cursor(spark, tmp_path):
    return Cursor(spark, f"{tmp_path}/cursor")


@pytest.fixture
def pages(spark):
    """Return overlapping, duplicate, failed and empty pages with a gap at positions 4 to 6."""
    return make_pages_df(
        spark,
        [
            page(1, 1, map(tree, "BCd")),
            page(3, 0, map(tree, "ABC")),
            page(2, 0, map(tree, "abc")),
            page(4, 4, map(tree, "efg"), status=503),
            page(5, 7, map(tree, "hh")),
            page(6, 9, []),
        ],
    )


def read_published_ids(log):
    messages = parse_messages(log.read(), ["idbase"], keep=MESSAGE_ORIGIN)
    return "".join(
        row.idbase for row in messages.orderBy(source_position(), "idbase").collect()
    )


def test_distinguishes_failed_requests_from_empty_pages(spark):
    pages = (
        page(n, 0, body, status) for n, (status, body, _) in enumerate(RESPONSE_CASES)
    )
    parsed_df = parse_pages(make_pages_df(spark, pages))
    assert_rows_equal(
        parsed_df.select("fetch_id", "outcome"),
        [(n, case[2]) for n, case in enumerate(RESPONSE_CASES)],
    )
    assert_rows_equal(pages_to_messages(parsed_df).select("fetch_id"), [(0,), (1,)])


@pytest.mark.parametrize(
    "elements",
    [
        [
            {
                "idbase": 1,
                "new": {"a": [None, 1.5]},
                "hauteurenm": "tall",
                "espece": None,
            }
        ],
        [None, "null", 'a "b"', 12, "12", True, [1], {}, ""],
        [{"a": 1}, '{"a": 1}'],
    ],
)
def test_payload_preserves_json_element_value(spark, elements):
    parsed_df = parse_pages(
        make_pages_df(spark, [page(1, 0, json.dumps({"results": elements}))])
    )
    messages = pages_to_messages(parsed_df).orderBy("item_index").collect()
    assert [json.loads(row.payload) for row in messages] == elements


def test_preserves_numbers_not_representable_as_double(spark):
    elements = [
        '{"a":12345678901234567890.5,"b":[1e400,"1e400"]}',
        "-1E-400",
        '"\\"1e400"',
        "null",
    ]
    parsed_df = parse_pages(
        make_pages_df(spark, [page(1, 0, f'{{"results": [{", ".join(elements)}]}}')])
    )
    assert_rows_equal(
        pages_to_messages(parsed_df).select("item_index", "payload"),
        enumerate(elements),
    )


def test_corrupt_page_parsing_matches_python_json(spark):
    bodies = corrupt_json_variants(
        '{"results": [{"a": [1.5, "\\""]}, {"b": null}, "{", 7], "z": {}}', 5000
    )
    actual = [[] for _ in bodies]
    parsed_df = parse_pages(
        make_pages_df(spark, (page(n, 0, body) for n, body in enumerate(bodies)))
    )
    for row in pages_to_messages(parsed_df).orderBy("item_index").collect():
        actual[row.fetch_id].append(json.loads(row.payload))
    results = (
        v.get("results") if isinstance(v, dict) else None
        for v in map(json_value, bodies)
    )
    assert actual == [
        records if isinstance(records, list) else [] for records in results
    ]


def test_ingest_publishes_all_records_and_logs_failed_requests(
    spark, pages, log, tmp_path
):
    assert ingest(pages, log, f"{tmp_path}/failed", "first") == (11, 1)
    assert ingest(pages, log, f"{tmp_path}/failed", "first") == (0, 0)
    assert read_published_ids(log) == "AaBBbCCcdhh"
    assert_rows_equal(
        log.read().select("topic", "msg_key").distinct(), [("trees", None)]
    )
    failures = failed_requests(spark, f"{tmp_path}/failed").read()
    assert_rows_equal(failures, [(4, START, 4, 20, 503, "http_error")])


@pytest.mark.parametrize("stops", [[], [2, 6]])
def test_resumed_ingest_matches_single_run(pages, log, cursor, stops):
    assert (
        sum(ingest_from_cursor(pages, log, cursor, stop) for stop in [*stops, None])
        == 6
    )
    assert ingest_from_cursor(pages, log, cursor) == 0
    assert read_published_ids(log) == "abcdhh"
    assert cursor.position() == 9
    assert_rows_equal(cursor.passed_over(), [(4, 6)])


def test_crash_before_cursor_commit_creates_no_duplicates(pages, log, cursor):
    with patch.object(cursor, "advance", side_effect=OSError), pytest.raises(OSError):
        ingest_from_cursor(pages, log, cursor, stop=2)
    assert cursor.position() == 0
    assert ingest_from_cursor(pages, log, cursor) == 4
    assert read_published_ids(log) == "abcdhh"


def test_offsets_identify_messages_across_appends_and_topics(spark, log, tmp_path):
    payloads = spark.range(0, 9, 1, 3).select(
        F.col("id").cast("string").alias("payload")
    )
    other_topic = ParquetLog(spark, f"{tmp_path}/log", "shrubs")
    assert [
        log.append(payloads),
        other_topic.append(payloads),
        log.append(payloads),
    ] == [9, 9, 9]
    assert log.read().select("msg_partition", "msg_offset").distinct().count() == 18
    all_topics = ParquetLog(spark, f"{tmp_path}/log")
    assert all_topics.read().count() == 27
    with pytest.raises(ValueError, match="topic"):
        all_topics.append(payloads)


@pytest.mark.parametrize(
    "origin", [{}, {"fetch_id": 5, "page_offset": 40, "item_index": 2}]
)
def test_messages_round_trip_through_kafka_connector_schema(spark, origin):
    messages = make_df(spark, [("é",)], "payload string")
    sent_df = to_kafka(
        messages.withColumns({name: F.lit(value) for name, value in origin.items()})
    )
    received_df = sent_df.selectExpr(
        "*",
        "binary(NULL) AS key",
        "'trees' AS topic",
        "3 AS partition",
        "17L AS offset",
        f"TIMESTAMP '{START} UTC' AS timestamp",
        "0 AS timestampType",
    )
    with patch.object(DataFrameReader, "load", return_value=received_df) as mock_load:
        result_df = KafkaLog(spark, "broker.invalid:9092", "trees").read()
    expected_options = {
        "format": "kafka",
        "subscribe": "trees",
        "startingOffsets": "earliest",
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()
    envelope = (17, 3, "trees", None, "é".encode(), START, 0)
    assert_rows_equal(result_df, [(*envelope, *map(origin.get, MESSAGE_ORIGIN))])
    assert result_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
