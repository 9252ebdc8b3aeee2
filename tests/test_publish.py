"""Tests for publishing snapshots to Parquet tables and an embedded database."""

from datetime import timedelta
from unittest.mock import Mock

import pytest

from tests.compare import assert_rows_equal
from tests.rows import START, make_df
from treeline.sources.database import JdbcResultStore, get_credentials, get_database_url
from treeline.sources.results import (
    BY_DISTRICT,
    COUNT_LIMIT,
    ParquetResultStore,
)

LATER = START + timedelta(days=1, microseconds=5)


@pytest.fixture
def side(tmp_path):
    return f"{tmp_path}/side"


@pytest.fixture
def folder(spark, tmp_path):
    return ParquetResultStore(spark, f"{tmp_path}/results")


@pytest.fixture
def database(spark):
    return JdbcResultStore(spark, get_database_url(spark), connections=3)


@pytest.fixture(params=["folder", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def test_accepts_counts_up_to_max_integer(spark):
    schema = "arrondissement string, total_trees bigint"
    report = make_df(spark, [("a", COUNT_LIMIT), ("b", COUNT_LIMIT + 1)], schema)
    assert_rows_equal(report.filter(BY_DISTRICT.fits()), [("a", COUNT_LIMIT)])


def test_cluster_requires_explicit_jdbc_url():
    # The URL and credentials are dummy values for this test.
    jdbc_options = {
        "url": "jdbc:postgresql://db.invalid/trees",
        "user": "nobody",
        "password": "none",
    }
    mock_spark = Mock(
        conf={
            f"spark.treeline.jdbc.{key}": value for key, value in jdbc_options.items()
        }
    )
    mock_spark.sparkContext.master = "local-cluster[2,1,1024]"
    assert {
        "url": get_database_url(mock_spark),
        **get_credentials(mock_spark),
    } == jdbc_options
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.treeline.jdbc.url"):
        get_database_url(mock_spark)
