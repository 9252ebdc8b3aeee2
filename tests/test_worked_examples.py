"""Query tests on small synthetic tables with hand-computed expected results."""

import math
from datetime import timedelta
from functools import partial

import pytest

from tests import odd_tables
from tests.compare import assert_rows_equal
from tests.rows import (
    HEADER,
    INF,
    NAN,
    START,
    csv_text,
    flat,
    make_landed_df,
    make_landing_file,
    message,
    nested,
    page,
    to_json,
    tree,
)
from treeline.catalog import QUERIES
from treeline.quality.rows import RowValidator


def day(offset):
    return START + timedelta(days=offset)


def at_minute(offset):
    return START + timedelta(minutes=offset)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on `landed` rows (dated by `day`), `register` rows and publish days in `runs`."""

    def run_query(name, landed=(), register=(), runs=(), **tables):
        run_states = [*((day(n), "success") for n in runs), (day(0.5), "failed")]
        tables |= {
            "landed_trees": [
                {"row_id": n, "landed_at": day(row.get("day", 0)), **row}
                for n, row in enumerate(landed)
            ],
            "tree_records": [
                {"record_id": n, **nested(row)} for n, row in enumerate(register)
            ],
            "publish_runs": [
                {"run_id": n, "run_ts": run_ts, "run_state": state}
                for n, (run_ts, state) in enumerate(run_states)
            ],
        }
        return QUERIES[name](spark, odd_tables.write(tmp_path, tables))

    return run_query


def test_moved_tree_is_removed_from_previous_district(answer):
    landed = [tree("a", remarquable="OUI")] * 2 + [
        tree(None),
        tree("a", day=1, arrondissement="SUD"),
    ]
    landed += [tree("a", day=1, arrondissement=None), tree("b", day=9)]
    assert_rows_equal(
        answer("district_stock_history", landed, runs=[-1, 0, 1, 1, 2]),
        [
            (day(0), "NORD", 1, 1, 1, 1),
            (day(1), "NORD", 0, 0, -1, -1),
            (day(1), None, 1, 0, 1, 0),
            (day(2), None, 1, 0, 0, 0),
        ],
    )


def test_species_entering_top_50_displaces_lowest_ranked(answer):
    names = [f"s{n:02d}" for n in range(1, 51)]
    landed = [tree(espece=name) for name in [*names, None]]
    landed += [tree(espece=name, day=1) for name in ("s01", "s03", None)]
    assert_rows_equal(
        answer("species_rank_moves", landed, runs=[0, 1]),
        [
            *(
                (day(0), name, 1, rank, None, "entered")
                for rank, name in enumerate(names, 1)
            ),
            (day(1), "s01", 2, 1, 1, "same"),
            (day(1), "s03", 2, 2, 3, "up"),
            (day(1), None, 2, 3, None, "entered"),
            (day(1), "s02", 1, 4, 2, "down"),
            *((day(1), f"s{n:02d}", 1, n + 1, n, "down") for n in range(4, 50)),
            (day(1), "s50", 1, None, 50, "left"),
        ],
    )


def test_compacted_geo_history_contains_only_additions(answer):
    make_incomplete_tree = partial(tree, lat=NAN, espece=None)
    landed = [
        make_incomplete_tree(),
        make_incomplete_tree("2"),
        tree(),
        tree(lon=None),
        make_incomplete_tree(day=1),
        tree(day=3),
    ]
    additions_df = answer("geo_history_compaction", landed, runs=[0, 1, 2])
    assert_rows_equal(
        additions_df.select("timestamp", "lat", "espece", "added"),
        [
            (day(0), NAN, None, 2),
            (day(0), 46.7, "campestre", 1),
            (day(1), NAN, None, 1),
        ],
    )


def test_publish_lag_is_weighted_by_row_count(answer):
    landed = [tree(day=n) for n in (0, 1, 2, 2, 2, 4)]
    expected = [(day(0), 1, 1, 0.0, 0.0), (day(3), 2, 4, 30.0, 48.0)]
    assert_rows_equal(answer("publish_lag", landed, runs=[0, 3]), expected)


def test_daily_runs_publish_cumulative_landed_data(answer):
    pages = [
        page(1, 0, None, status=503),
        page(2, 0, [tree()] * 5, day=1),
        page(3, 0, [tree(lat=None), tree(arrondissement="x" * 51, espece=None)], day=2),
        page(4, 20, [], day=3),
    ]
    counts = [
        (0,) * 7,
        (5, 5, 1, 1, 0, 1, 5),
        (2, 7, 1, 2, 1, 1, 5),
        (0, 7, 1, 2, 1, 1, 5),
    ]
    expected = [(day(n).date(), *row) for n, row in enumerate(counts)]
    assert_rows_equal(answer("ingest_land_publish_daily", api_pages=pages), expected)


def test_partition_audit_reports_gaps_duplicates_and_late_messages(answer):
    offset_times = [
        (3, 10),
        (4, 10),
        (70_000, 9.49999),
        (70_000, 9.49999),
        (70_001, 9.9),
    ]
    log = [
        *(message(offset, None, minute) for offset, minute in offset_times),
        message(5, None, 0, part=1),
    ]
    expected = [(0, 4, 1, 3, 70_001, 69_995, 2, 30_000), (1, 1, 0, 5, 5, 0, 0, 0)]
    assert_rows_equal(answer("log_partition_audit", tree_messages=log), expected)


def test_file_audit_reports_first_matching_status_and_original_file(answer):
    text = csv_text([tree(), tree(hauteurenm="7,5")]) + "\nshort\n"
    cases = [
        ("a/part-0.csv", text, 0, "ignored", None, None, None),
        ("part-1.csv", "", 0, "empty", None, None, None),
        ("part-2.csv", text.upper(), 0, "wrong_header", None, None, None),
        ("part-3.csv", text, 2, "ok", 3, 2, "part-4.csv"),
        ("part-4.csv", text, 1, "ok", 3, 2, None),
        ("part-5.csv", text, 1, "ok", 3, 2, "part-4.csv"),
        ("part-6.csv", HEADER, 0, "ok", 0, 0, None),
        ("part-7.csv", HEADER, 0, "ok", 0, 0, None),
    ]
    audit_df = answer(
        "landing_file_audit",
        landing_files=[make_landing_file(*case[:3]) for case in cases],
    )
    assert_rows_equal(audit_df, [(case[0], *case[3:]) for case in cases])


def test_batch_audit_counts_new_duplicate_and_changed_rows(answer):
    landed = [
        tree(None),
        *(tree(lat=NAN, day=n) for n in (1, 1, 2)),
        tree(day=2),
        tree("2", day=2),
    ]
    assert_rows_equal(
        answer("landing_batch_audit", landed),
        [
            (day(0), 1, 1, 0, 0, 0, None),
            (day(1), 2, 0, 1, 1, 0, 3.0),
            (day(2), 3, 0, 1, 1, 1, 3.0),
        ],
    )


def test_column_profile_distinguishes_null_from_invalid_values(answer):
    values = [
        ("", NAN),
        ("  ", NAN),
        ("\t", 0.0),
        ("🌳🌳🌳", -0.0),
        (None, -INF),
        ("\t", 5.0),
    ]
    profile_df = answer(
        "landing_column_profile", [tree(genre=text, lon=lon) for text, lon in values]
    )
    stats_by_column = {row[0]: row[1:] for row in profile_df.collect()}
    assert len(stats_by_column) == 17
    assert stats_by_column["genre"] == (1, 2, 4, 3, None, None)
    assert stats_by_column["lon"] == (0, 3, 4, None, 0.0, 5.0)
    assert stats_by_column["varieteoucultivar"] == (6, 0, 0, None, None, None)


def test_validation_splits_valid_and_invalid_rows_at_boundaries(
    spark, tmp_path, answer
):
    valid_rows = [
        tree(hauteurenm=100.0, circonferenceencm=0.0, lon=180.0, espece="é" * 100),
        {"idbase": " "},
    ]
    invalid_rows = [
        tree("", hauteurenm=NAN, lat=None),
        tree(circonferenceencm=2000.5, lon=0.0, lat=0.0, remarquable="NON" + " " * 8),
    ]
    failed_rules = {
        2: ["no_id", "bad_height", "half_point"],
        3: ["bad_girth", "bad_point", "too_long"],
    }
    violations_df = answer("landing_validation", [*valid_rows, *invalid_rows]).drop(
        "idbase"
    )
    assert_rows_equal(
        violations_df,
        [(row_id, rule) for row_id, rules in failed_rules.items() for rule in rules],
    )

    validator = RowValidator(spark, f"{tmp_path}/checked")
    assert validator.check(
        make_landed_df(spark, [*valid_rows, *invalid_rows]), max_height=99.0
    ) == (1, 3)
    assert_rows_equal(validator.clean.read().select("row_id", "idbase"), [(1, " ")])
    assert_rows_equal(validator.quarantine.read().select("row_id"), [(0,), (2,), (3,)])


def test_height_swap_audit_requires_more_than_five_girths(answer):
    landed = [
        tree(circonferenceencm=float(n), hauteurenm=None, espece=None)
        for n in range(-1, 5)
    ]
    landed += [tree()] * 5 + [tree(circonferenceencm=None)]
    assert_rows_equal(
        answer("height_swap_audit", landed), [(None, 1.5, 4.0, -1.0, 6, None, 0)]
    )


def test_current_row_is_not_forward_filled_from_older_rows(answer):
    landed = [tree(day=2), tree(day=2, espece=None), tree(day=1), tree(None, day=3)]
    assert_rows_equal(
        answer("current_trees", landed), [(*flat(landed[1]), day(1), day(2), 3)]
    )


def test_reverting_to_earlier_values_creates_new_version(answer):
    heights = [(0, NAN), (1, 5.0), (1, NAN), (2, None), (3, NAN)]
    history_df = answer(
        "tree_version_history", [tree(day=n, hauteurenm=h) for n, h in heights]
    )
    assert_rows_equal(
        history_df.select("hauteurenm", "version", "valid_from", "valid_to"),
        [(NAN, 1, day(0), day(2)), (None, 2, day(2), day(3)), (NAN, 3, day(3), None)],
    )


def test_growth_requires_two_valid_girths_at_least_a_year_apart(answer):
    def make_measurements(tree_id, days, girth):
        last_valid = tree(tree_id, day=days, circonferenceencm=girth)
        return [
            tree(tree_id, espece="former"),
            last_valid,
            tree(tree_id, day=999, circonferenceencm=0.0),
        ]

    cases = [("a", 365, 150.0), ("b", 364.99, 900.0), ("c", 730.5, 146.0)]
    cases += [(tree_id, 730.5, 160.0) for tree_id in "defg"]
    growth_df = answer(
        "species_girth_growth",
        [row for case in cases for row in make_measurements(*case)],
    )
    assert_rows_equal(growth_df, [("campestre", 6, 3.0, 1)])


def test_reconciliation_lists_mismatched_fields(answer):
    landed = [
        tree("same", lat=NAN),
        tree("gone"),
        tree("edited", day=1),
        tree("edited", genre="x"),
    ]
    register = [
        tree("same"),
        tree("same", lat=NAN),
        tree("new"),
        tree("edited", lon=None, genre="x"),
    ]
    assert_rows_equal(
        answer("register_reconcile", landed, [*register, tree(None)]),
        [
            ("gone", "not_in_register", None, None, day(0)),
            ("new", "not_landed", None, 2, None),
            ("edited", "differs", "genre,lon", 3, day(1)),
        ],
    )


def test_shared_id_audit_flags_ids_at_multiple_sites(answer):
    register = [
        tree(),
        tree(),
        tree(idemplacement="2", espece="x"),
        tree("b"),
        tree("b", idemplacement=""),
    ]
    assert_rows_equal(answer("shared_id_audit", register=register), [("1", 3, 2, 2, 2)])


def test_overlapping_site_occupancy_is_not_a_replacement(answer):
    observations = [
        ("a", 0, "first"),
        ("a", 1, None),
        ("", 1.5, "x"),
        ("b", 2, "new"),
        ("b", 3, "x"),
        ("c", 3, "x"),
    ]
    replacements_df = answer(
        "site_replacements", [tree(n, day=d, espece=s) for n, d, s in observations]
    )
    assert_rows_equal(
        replacements_df, [("000101", "a", None, day(1), "b", "new", day(2))]
    )


def test_top_five_species_per_district_sorts_nulls_last(answer):
    register = [
        tree(espece=name, arrondissement=None) for name in ["z", "z", None, *"aBcde"]
    ]
    expected = [(None, rank, name, 1, 0.125) for rank, name in enumerate("Bacd", 2)]
    assert_rows_equal(
        answer("top_species_per_district", register=register),
        [(None, 1, "z", 2, 0.25), *expected],
    )


def test_cube_distinguishes_subtotals_from_null_values(answer):
    register = [
        tree(remarquable="OUI"),
        tree(arrondissement=None, espece=None, hauteurenm=101.0),
    ]
    other_dimensions = [
        ("Jardin", "Adulte"),
        ("Jardin", None),
        (None, "Adulte"),
        (None, None),
    ]
    groups = [
        (0, "NORD", 1, 1, 1, 12.0),
        (0, None, 1, 0, 0, None),
        (4, None, 2, 1, 1, 12.0),
    ]
    assert_rows_equal(
        answer("inventory_cube", register=register),
        [
            (g[0] + n, g[1], *keys, *g[2:])
            for g in groups
            for n, keys in enumerate(other_dimensions)
        ],
    )


def test_diversity_counts_taxa_by_genus_and_species(answer):
    register = [
        tree(),
        tree(),
        tree(espece="x"),
        tree(genre="y"),
        tree(genre=""),
        tree(arrondissement=None),
    ]
    assert_rows_equal(
        answer("district_diversity", register=register),
        [
            ("NORD", 4, 3, 1.5 * math.log(2), 0.625, 0.5, 0.75),
            (None, 1, 1, 0.0, 0.0, 1.0, 1.0),
        ],
    )


def test_percentiles_interpolate_between_valid_values(answer):
    heights = [INF, 9.0, 1.0, 9.0, 2.0, 3.0, 5.0, 0.0, NAN]
    register = [
        tree(genre=None, hauteurenm=h, circonferenceencm=h - 1) for h in heights
    ]
    expected = [(None, "campestre", "height", 6, 1.5, 4.0, 9.0, 9.0, 1)]
    assert_rows_equal(answer("taxon_size_percentiles", register=register), expected)


def test_height_at_iqr_fence_is_not_an_outlier(answer):
    heights = [3.5, 4.0, 10.0, 11.0, 11.0, 11.0, 12.0, 18.0, 18.5, INF, 0.0]
    assert_rows_equal(
        answer("height_outliers", register=[tree(hauteurenm=h) for h in heights]),
        [
            (0, "1", "campestre", 3.5, 10.0, 12.0, "low"),
            (8, "1", "campestre", 18.5, 10.0, 12.0, "high"),
        ],
    )


def test_curve_fit_requires_six_valid_trees_and_nonzero_variance(answer):
    log_sizes = [(1, 0), (1, 2), (2, 1), (2, 3), (3, 2), (3, 4), (3, 5)]
    register = [
        tree(circonferenceencm=math.exp(x), hauteurenm=math.exp(y))
        for x, y in log_sizes
    ]
    register += [tree(espece="level", circonferenceencm=float(n)) for n in range(1, 8)]
    assert_rows_equal(
        answer("height_girth_curves", register=register),
        [("campestre", 6, 0.0, 1.0, 0.4)],
    )


def test_heatmap_tiles_at_map_boundaries(answer):
    points = [
        (-180.0, 0.0),
        (-180.0, 0.0),
        (180.0, 0.0),
        (0.0, 0.0),
        (1.0, 85.1),
        (NAN, 1.0),
    ]
    landed = [
        *(tree(lon=x, lat=y) for x, y in points),
        tree(lon=90.0, lat=1e-6, remarquable="OUI"),
    ]
    expected = [(z, 0, 2 ** (z - 1), 2, 0) for z in range(10, 19)]
    expected += [(z, 3 * 2 ** (z - 2), 2 ** (z - 1) - 1, 1, 1) for z in range(10, 19)]
    assert_rows_equal(answer("heatmap_tiles", landed), expected)


# The stream restarts after offset 3. Tree "a" then changes species, and an older message arrives late.
RENAMED = tree("a", espece=None, remarquable="OUI")
LOG = [
    *(message(offset, tree(tree_id), offset) for offset, tree_id in enumerate("aabb")),
    *[message(4, RENAMED, 60)] * 2,
    message(5, tree("a", hauteurenm=18.0), 30),
    message(6, tree("c", arrondissement="SUD", lat=None), 61),
    message(7, "cut off", 119.9),
]
PAYLOAD_BYTES = [4 * len(to_json(tree("a"))) + len(LOG[6]["payload"])]
PAYLOAD_BYTES += [len(to_json(RENAMED)) + len(LOG[7]["payload"]) + len("cut off")]
