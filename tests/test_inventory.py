"""Tests for the persisted table of current trees and for tree and site lineages."""

from random import Random

from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import make_landed_df, message, make_messages_df, tree
from treeline.inventory.current import TreeTable
from treeline.inventory.sites import compute_lineages


def test_upsert_applies_only_newer_messages_and_is_idempotent(spark, tmp_path):
    table = TreeTable(spark, str(tmp_path))
    table.start_from(
        make_landed_df(spark, map(tree, ["stale", "tied", "changed", "quiet", None]))
    )
    messages = [
        message(0, tree("stale", espece="old"), minute=-1),
        message(1, tree("tied", espece="same time"), minute=0),
        message(2, tree("changed", espece=None), minute=5, part=1),
        message(3, tree("changed", espece="lower partition"), minute=5),
        message(4, tree("new", espece="early"), minute=-9),
        message(5, tree(None)),
    ]
    expected = [(name, "campestre", "kept") for name in ("stale", "tied", "quiet")]
    expected += [("changed", None, "updated"), ("new", "early", "inserted")]
    for _ in range(2):
        table.merge(make_messages_df(spark, messages))
        assert_rows_equal(table.read().select("idbase", "espece", "action"), expected)


def test_lineages_match_brute_force_connected_components(spark, many_tasks):
    rng = Random(10)
    names = [None, "", " ", "🌳", "\uffee", *map(str, range(300))]
    links = [(rng.choice(names), rng.choice(names)) for _ in range(250)]
    links += [(f"chain {n}", f"chain {n + step}") for n in range(80) for step in (0, 1)]
    links += [(f"tenant {n}", "nursery") for n in range(200)] + [
        ("alone", None),
        ("alone", ""),
    ]
    edges = [
        (("tree", idbase), ("site", site) if site else ("tree", idbase))
        for idbase, site in links
        if idbase
    ]
    expected = []
    for lineage in brute_force.components(edges):
        tree_ids = [name for node_type, name in lineage if node_type == "tree"]
        expected += [
            (idbase, min(tree_ids), len(tree_ids), len(lineage) - len(tree_ids))
            for idbase in tree_ids
        ]
    landed_df = make_landed_df(
        spark, (tree(idbase, idemplacement=site) for idbase, site in links * 2)
    )
    assert_rows_equal(compute_lineages(landed_df), expected)
