"""End-to-end pipeline tests through the Python API and the CLI."""

import json
from datetime import datetime, timedelta
from unittest.mock import DEFAULT, patch

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    START,
    make_df,
    make_landed_df,
    nested,
    page,
    page_body,
    make_pages_df,
    tree,
)
from treeline import cli
from treeline.catalog import QUERIES
from treeline.plans.flow import Pipeline
from treeline.schemas import EXPORT_SCHEMA, RUN_SCHEMA
from treeline.sources.results import BY_DISTRICT


@pytest.fixture
def flow(spark, tmp_path):
    return Pipeline.in_folder(spark, str(tmp_path))


@pytest.fixture
def pages(spark):
    return make_pages_df(
        spark, [page(1, 0, map(tree, "abc")), page(2, 3, None, status=500)]
    )


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner on the test session. Each of `path_options` points into `tmp_path`."""

    def run_command(name, path_options, *options):
        path_args = [
            f"--{option}={tmp_path}/{option}" for option in path_options.split()
        ]
        with patch.object(cli, "build_session", return_value=spark):
            cli.main([name, *path_args, *options])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_runs_are_incremental_and_idempotent(spark, flow, pages):
    next_day = START + timedelta(days=1)
    assert flow.run(pages, START)[:2] == (3, 3)
    assert flow.run(make_pages_df(spark, [page(3, 3, [tree("d")])]), next_day)[:2] == (
        1,
        1,
    )
    messages_sent, rows_landed, rows_published = flow.run(pages, START)
    assert (messages_sent, rows_landed, sum(rows_published.values())) == (0, 0, 0)
    assert_rows_equal(
        flow.store.read(BY_DISTRICT), [("NORD", 3, START), ("NORD", 4, next_day)]
    )


def test_incremental_run_does_not_reread_processed_files(spark, tmp_path, flow, pages):
    flow.run(pages, START)
    # Corrupt the processed files so that any read fails checksum verification.
    for path in tmp_path.glob("landing/part-*.csv"):
        path.write_bytes(path.read_bytes()[::-1])
    result = flow.run(
        make_pages_df(spark, [page(3, 3, [tree("d")])]), START + timedelta(days=1)
    )
    assert result.rows_published["trees_geo_data"] == 4


def test_failed_stage_is_retried_once(flow, pages):
    with patch.object(
        flow.log, "stream", wraps=flow.log.stream, side_effect=[OSError, DEFAULT]
    ):
        assert flow.run(pages, START).rows_published[BY_DISTRICT.name] == 1


def test_failed_retry_aborts_downstream_stages(tmp_path, flow, pages):
    with patch.object(
        flow.log, "stream", side_effect=OSError
    ) as mock_stream, pytest.raises(OSError):
        flow.run(pages, START)
    assert mock_stream.call_count == 2
    assert flow.log.read().count() == 3
    assert not (tmp_path / "results").exists()


def test_stages_run_as_separate_commands(spark, tmp_path, pages, command):
    pages.write.parquet(f"{tmp_path}/source")
    export_df = make_df(spark, [nested(tree("d", record_id=1))], EXPORT_SCHEMA)
    export_df.write.parquet(f"{tmp_path}/records")
    assert command("ingest", "source log state") == {
        "messages_sent": 3,
        "failed_requests": 1,
    }
    assert command("ingest-export", "records log") == {"messages_sent": 1}
    assert command("land", "log landing") == {"rows_landed": 4}
    rows_published = command(
        "publish", "landing target state", "--stamp=2025-01-13T09:00+01:00"
    )
    assert rows_published["trees_geo_data"] == 4
    assert command("panel", "target output", "--panel=districts") == {"rows": 1}
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/output"), [(START, 4, "NORD")])
    assert command("watch-log", "log state", "--job=districts") == {"rows": 1}
    assert command("watch-landing", "landing state") == {"rows": 4}
    assert command("watch-register", "records log state") == {"rows": 3}


def test_recovery_commands(spark, tmp_path, command):
    make_pages_df(spark, [page(1, 0, map(tree, ["a", None, "c"]))]).write.parquet(
        f"{tmp_path}/source"
    )
    make_landed_df(spark, [tree()]).write.parquet(f"{tmp_path}/landed")
    make_df(spark, [(1, START, "failed")], RUN_SCHEMA).write.parquet(f"{tmp_path}/runs")
    ingest_result = command("ingest", "source log state", "--resume", "--end=2")
    assert ingest_result == {"messages_sent": 2, "next_offset": 2}
    assert command("land-checked", "log landing state") == {
        "passed": 1,
        "quarantined": 1,
    }
    assert command("land-checked", "log landing state") == {
        "passed": 0,
        "quarantined": 0,
    }
    assert command("redrive", "landing state") == {"passed": 0, "quarantined": 1}
    assert command("salvage", "landing output") == {"rows": 0}
    assert command("backfill", "landed runs target state")["trees_geo_data"] == 1
    assert command("retire", "target archive")["trees_geo_data"] == 0


def test_run_command_processes_service_end_to_end(tmp_path, command):
    for offset, tree_ids in {0: "ab", 2: "c", 3: "", 4: ""}.items():
        (tmp_path / f"{offset}.json").write_text(page_body(map(tree, tree_ids)))
    service_args = [
        f"--source={tmp_path.as_uri()}/{{offset}}.json",
        "--limit=2",
        "--connections=1",
    ]
    result = command(
        "run", "log landing target state", *service_args, "--retry-delay=0"
    )
    assert (result["messages_sent"], result["rows_landed"]) == (3, 3)
    assert command("ingest", "log state", *service_args) == {
        "messages_sent": 0,
        "next_offset": 3,
    }
    assert command("refetch", "log state", *service_args) == {"messages_sent": 0}
    assert command("land-new", "log landing state") == {"rows_landed": 0}
    assert command("compact", "landing output") == {"rows": 3}
    assert command("scan", "", *service_args, f"--output={tmp_path}/scanned") == {
        "rows": 3
    }


@pytest.mark.parametrize("name", ["run", "sweep"])
def test_run_supports_offset_range_and_skips_failed_pages(tmp_path, command, name):
    for offset in range(0, 10, 2):
        (tmp_path / f"{offset}.json").write_text(
            "<" if offset == 4 else page_body(map(tree, "ab"))
        )
    service_args = [
        f"--source={tmp_path.as_uri()}/{{offset}}.json",
        "--limit=2",
        "--attempts=1",
    ]
    result = command(
        name,
        "log landing target state",
        *service_args,
        "--offset=2",
        "--end=7",
        "--skip-failed",
    )
    assert (result["messages_sent"], result["rows_landed"]) == (3, 3)


def test_lists_and_runs_catalog_queries(sample_dir, command, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert command("query", "output", "--name=top_species", f"--data={sample_dir}") == {
        "rows": 50
    }


def test_naive_timestamp_is_parsed_as_utc():
    assert cli.utc_time("2025-02-01") == datetime(2025, 2, 1)
