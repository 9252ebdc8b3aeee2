"""Tests for landing file writes, reads, compaction and recovery. All corruption is synthetic."""

from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    csv_text,
    make_files_df,
    flat,
    make_landing_file,
    tree,
    make_trees_df,
)
from treeline.plans.land import land
from treeline.plans.read import compact
from treeline.quality.salvage import find_recoverable_records
from treeline.schemas import FLAT_COLUMNS

SWAPPED_SIZE_COLUMNS = (
    *FLAT_COLUMNS[:11],
    "hauteurenm",
    "circonferenceencm",
    *FLAT_COLUMNS[13:],
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the landing+folder é"


def write_files(folder: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def test_repaired_number_corrects_record_without_duplicating_it(spark):
    malformed_record = tree(circonferenceencm="1,5 m", hauteurenm="1200 cm", lon="3,1")
    files = make_files_df(
        spark,
        [
            make_landing_file(
                "part-0.csv", csv_text([malformed_record, tree(lat="north")])
            )
        ],
    )
    recoverable_df = find_recoverable_records(files, make_trees_df(spark, []))
    assert_rows_equal(
        recoverable_df, [("part-0.csv", "damaged", "correct", *flat(tree()))]
    )
