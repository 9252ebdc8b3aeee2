"""Tests for paginated API sweeps, request failures and recovery, using synthetic responses."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from tests import odd_tables
from tests.compare import assert_rows_equal
from tests.rows import START, make_df, page, page_body, make_pages_df, replies, tree
from tests.test_fetch import read_source_positions, make_file_service
from treeline.plans.flow import (
    Pipeline,
    SweepPipeline,
    failed_page_recovery,
    sweep_land_publish,
)
from treeline.plans.sweep import SweepRunner
from treeline.schemas import REPLY_SCHEMA
from treeline.sources.message_log import ParquetLog
from treeline.sources.paged_service import PageError
from treeline.sources.recorded_service import RecordedService
from treeline.sources.results import BY_SPECIES

LATER = START + timedelta(days=90, microseconds=1)


class NonIdempotentLog(ParquetLog):
    """A log that, like a message broker, does not deduplicate repeated appends."""

    def append(self, messages, batch=None):
        return super().append(messages)


def test_reports_each_failed_attempt_with_page_outcome(spark, tmp_path):
    attempts_by_offset = {
        0: [([tree()], 200, 10_001), ([tree()] * 2, 200, 10_000), (None, 500, 1)],
        20: [
            (None, None, 1),
            ([tree()], 200, None),
            ("{}", 200, 1),
            ("<", 200, 1),
            ([tree()], 200, 1),
        ],
        60: [([], 200, 1), ([tree()], 404, 1)],
    }
    data_dir = odd_tables.write(
        tmp_path, {"service_replies": replies(START, attempts_by_offset)}
    )
    assert_rows_equal(
        failed_page_recovery(spark, data_dir).drop("sweep_at"),
        [
            (0, 1, 0, 200, "timeout", "retried", 2),
            (20, 1, 3, None, "no_answer", "recovered", 1),
            (20, 2, 4, 200, "no_answer", "recovered", 1),
            (20, 3, 5, 200, "empty", "recovered", 1),
            (20, 4, 6, 200, "bad_body", "recovered", 1),
            (60, 1, 8, 200, "empty", "lost", 0),
            *(
                (60, attempt, 9, 404, "http_error", "lost", 0)
                for attempt in range(2, 6)
            ),
        ],
    )


def test_reports_use_latest_record_per_tree(spark, tmp_path):
    first_sweep = {
        0: [([tree("a"), tree("b")], 200, 1)],
        20: [([tree("c"), tree(None)], 200, 1)],
    }
    second_sweep = {
        0: [([tree("a", espece="x"), tree("a", espece=None)], 200, 1)],
        20: [(None, 503, 1)],
    }
    responses = [
        *replies(START, first_sweep),
        *replies(LATER, second_sweep, first_id=10),
    ]
    published_df = sweep_land_publish(
        spark, odd_tables.write(tmp_path, {"service_replies": responses})
    )
    species_df = published_df.filter(published_df.table_name == BY_SPECIES.name)
    assert_rows_equal(
        species_df.select("timestamp", "espece", "tree_count", "landed_rows"),
        [(START, "campestre", 3, 4), (LATER, "campestre", 2, 6), (LATER, None, 1, 6)],
    )


def test_live_sweep_repair_and_rerun_are_idempotent(spark, tmp_path):
    trees = [tree(str(n)) for n in range(12)]
    pipeline = SweepPipeline.in_folder(spark, f"{tmp_path}/flow", skip_failed=True)
    pipeline.log, service = NonIdempotentLog(
        spark, f"{tmp_path}/log", "trees"
    ), make_file_service(tmp_path, trees)
    (tmp_path / "5.json").write_text('{"error": "busy"}')
    assert pipeline.run(service, START)[:2] == (7, 7)
    assert_rows_equal(pipeline.sweeps.passed_over(), [(START, 5, 3)])

    (tmp_path / "5.json").write_text(page_body(trees[5:10]))
    assert pipeline.repair(service, START, "first")[:2] == (5, 5)
    assert [
        pipeline.sweeps.repair(service, START, name) for name in ("first", "next")
    ] == [0, 0]
    sent, landed, published = pipeline.run(service, START)
    assert (sent, landed, sum(published.values())) == (0, 0, 0)
    assert read_source_positions(pipeline.log) == list(range(12))


def test_interrupted_sweep_resumes_from_last_step(spark, tmp_path):
    def make_service(middle_status):
        attempts_by_offset = {
            offset: [([tree()] * 2, middle_status if offset == 4 else 200, 1)]
            for offset in (0, 2, 4, 6)
        }
        return RecordedService(
            make_df(spark, replies(START, attempts_by_offset), REPLY_SCHEMA), limit=2
        )

    log = NonIdempotentLog(spark, f"{tmp_path}/log", "trees")
    runner = SweepRunner(spark, f"{tmp_path}/state", log)
    with patch.object(log, "append", side_effect=OSError), pytest.raises(OSError):
        runner.fetch(make_service(200), START, start=2, end=7, pages_per_step=1)
    with pytest.raises(PageError, match="offset 4"):
        runner.fetch(make_service(500), START, start=2, end=7, pages_per_step=1)
    assert runner.fetch(make_service(200), START, start=2, end=7) == 3
    assert read_source_positions(log) == [2, 3, 4, 5, 6]


def test_recorded_pages_are_sent_once_to_non_idempotent_log(spark, tmp_path):
    pipeline = Pipeline.in_folder(spark, str(tmp_path))
    pipeline.log = NonIdempotentLog(spark, f"{tmp_path}/log", "trees")
    pages_df = make_pages_df(spark, [page(1, 0, map(tree, "abc"))])
    assert [pipeline.run(pages_df, START).messages_sent for _ in range(2)] == [3, 0]
