"""Tests for message redrive, snapshot retention and register curation, using synthetic data."""

from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    NAN,
    flat,
    message,
    make_messages_df,
    offset_position,
    make_register_df,
    tree,
)
from treeline.inventory.curation import curate
from treeline.plans.retention import find_expired_timestamps
from treeline.quality.redrive import repair_messages

# Maps each malformed payload to its repaired fields (excluding the ID), or None if unrepairable.
REPAIRABLE_PAYLOADS = {
    ' [ {"idbase": 1} ] ': {},
    '[{"idbase": 1, "geo_point_2d": [46.5, -3e0]}]': {"lat": 46.5, "lon": -3.0},
    '{"idbase": 1, "geo_point_2d": "46.5 ,  3"}': {"lat": 46.5, "lon": 3.0},
    '{"idbase": 1, "geo_point_2d": {"lon": "3", "lat": "NaN"}}': {
        "lat": NAN,
        "lon": 3.0,
    },
    '{"idbase": 1, "hauteurenm": "x", "hauteurenm": "1\\u0032"}': {"hauteurenm": 12.0},
    '[{"idbase": 1}, {"idbase": 2}]': None,
    '[[{"idbase": 1}]]': None,
    '[{"espece": "a"}]': None,
    '{"idbase": 1, "hauteurenm": "12", "circonferenceencm": " 12"}': None,
    '{"idbase": 1, "hauteurenm": "012"}': None,
    '{"idbase": 1, "hauteurenm": true}': None,
    '{"idbase": 1, "geo_point_2d": ["46", 3]}': None,
    '{"idbase": 1, "geo_point_2d": [46, 3, 0]}': None,
    '{"idbase": 1, "geo_point_2d": "[46, 3]"}': None,
    '{"idbase": 1, "geo_point_2d": "46, 3]"}': None,
    '{"idbase": 1, "hauteurenm": "12"': None,
    b"\xff": None,
    None: None,
}


def test_repairs_only_unambiguous_payloads(spark):
    messages_df = make_messages_df(
        spark, (message(n, payload) for n, payload in enumerate(REPAIRABLE_PAYLOADS))
    )
    expected = [
        (n, *flat({"idbase": "1", **fields}))
        for n, fields in enumerate(REPAIRABLE_PAYLOADS.values())
        if fields is not None
    ]
    assert_rows_equal(
        repair_messages(messages_df.select("msg_offset", "payload")), expected
    )


def test_retains_recent_snapshots_and_latest_per_year():
    latest = datetime(2024, 12, 1)
    retention_cutoff = latest - timedelta(days=180)
    expired = {datetime(2023, 1, 1), retention_cutoff - timedelta(microseconds=1)}
    assert (
        find_expired_timestamps(
            {latest, retention_cutoff, datetime(2023, 2, 1), *expired}
        )
        == expired
    )


def test_curate_cleans_records_and_merges_transitive_duplicates(spark, tmp_path):
    records = [
        tree("a"),
        tree("b", espece=" Campestre", arrondissement=" ", **offset_position(0.8, 0)),
        tree("a", **offset_position(1.6, 0)),
        *(tree("c", genre=genus, **offset_position(20, 0)) for genus in "xy"),
        *(
            tree(tree_id, genre=genus, **offset_position(30, 0))
            for tree_id, genus in ["dx", "dy", "ez"]
        ),
        *(tree("f", lon=0.0, lat=0.0, hauteurenm=height) for height in (0.0, NAN)),
        *[tree(None, espece=None)] * 2,
    ]
    curated_df, changes_df, merges_df = curate(
        make_register_df(spark, records), str(tmp_path)
    )
    expected_entry_counts = {0: 3, 3: 1, 4: 1, 5: 3, 8: 2, 10: 1, 11: 1}
    assert_rows_equal(
        curated_df.select("record_id", "entries"), expected_entry_counts.items()
    )
    assert_rows_equal(merges_df, [(1, 0), (2, 0), (6, 5), (7, 5), (9, 8)])
    assert_rows_equal(
        changes_df,
        [
            (1, "espece", " Campestre", "campestre"),
            (1, "arrondissement", " ", "NORD"),
            (8, "hauteurenm", "0.0", None),
            (9, "hauteurenm", "NaN", None),
            *(
                (record_id, axis, "0.0", None)
                for record_id in (8, 9)
                for axis in ("lon", "lat")
            ),
        ],
    )
