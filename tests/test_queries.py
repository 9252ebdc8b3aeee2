"""Tests for catalog queries on sample, edge-case and empty tables, against reference SQL if any."""

from functools import partial

import pytest

from tests.compare import assert_matches_sql
from treeline.analytics import sql as analytics_sql
from treeline.catalog import QUERIES
from treeline.inventory import sql as inventory_sql
from treeline.plans import sql as plans_sql
from treeline.quality import sql as quality_sql
from treeline.reports import sql as reports_sql
from treeline.session import run_concurrently
from treeline.spatial import sql as spatial_sql
from treeline.streaming import sql as streaming_sql

SQL = {
    "ingest_pages": plans_sql.PAGE_MESSAGES_SQL,
    "ingest_resume": plans_sql.FIRST_DELIVERIES_SQL,
    "land_messages": plans_sql.LANDED_MESSAGES_SQL,
    "read_landing_files": plans_sql.LANDING_RECORDS_SQL,
    "landing_compaction": plans_sql.DISTINCT_LANDING_RECORDS_SQL,
    "ingest_land_publish": plans_sql.PUBLISHED_PAGES_SQL,
    "ingest_land_publish_daily": plans_sql.DAILY_RUN_STATS_SQL,
    "district_counts": reports_sql.DISTRICT_COUNTS_SQL,
    "top_species": reports_sql.TOP_SPECIES_SQL,
    "species_height_stats": reports_sql.SPECIES_HEIGHT_STATS_SQL,
    "remarkable_by_district": reports_sql.REMARKABLE_BY_DISTRICT_SQL,
    "geo_points": reports_sql.GEO_POINTS_SQL,
    "dashboard_district_series": reports_sql.DISTRICT_SERIES_SQL,
    "dashboard_species_ranking": reports_sql.SPECIES_RANKING_SQL,
    "dashboard_avg_height_series": reports_sql.AVG_HEIGHT_SERIES_SQL,
    "dashboard_height_range_series": reports_sql.HEIGHT_RANGE_SERIES_SQL,
    "dashboard_remarkable_series": reports_sql.REMARKABLE_SERIES_SQL,
    "dashboard_location_series": reports_sql.LOCATION_SERIES_SQL,
    "district_stock_history": reports_sql.DISTRICT_INVENTORY_SQL,
    "species_rank_moves": reports_sql.RANK_CHANGES_SQL,
    "geo_history_compaction": reports_sql.POINT_ADDITIONS_SQL,
    "publish_lag": reports_sql.PUBLISH_LATENCY_SQL,
    "incremental_report_merge": reports_sql.DISTRICT_SPECIES_SUMMARY_SQL,
    "page_fetch_outcomes": quality_sql.FETCH_OUTCOMES_SQL,
    "page_coverage": quality_sql.DELIVERED_RANGES_SQL,
    "page_refetch_plan": quality_sql.MISSING_PAGES_SQL,
    "message_quarantine": quality_sql.INVALID_MESSAGES_SQL,
    "payload_schema_drift": quality_sql.OBSERVED_FIELDS_SQL,
    "log_partition_audit": quality_sql.PARTITION_AUDIT_SQL,
    "landing_file_audit": quality_sql.FILE_AUDIT_SQL,
    "landing_batch_audit": quality_sql.BATCH_AUDIT_SQL,
    "landing_column_profile": quality_sql.COLUMN_PROFILE_SQL,
    "landing_validation": quality_sql.RULE_VIOLATIONS_SQL,
    "height_swap_audit": quality_sql.SWAPPED_HEIGHTS_SQL,
    "current_trees": inventory_sql.CURRENT_TREES_SQL,
    "upsert_messages": inventory_sql.MERGED_TREES_SQL,
    "tree_version_history": inventory_sql.TREE_VERSIONS_SQL,
    "species_girth_growth": inventory_sql.GIRTH_GROWTH_SQL,
    "register_reconcile": inventory_sql.REGISTER_DIFFERENCES_SQL,
    "shared_id_audit": inventory_sql.SHARED_IDS_SQL,
    "site_replacements": inventory_sql.SITE_REPLACEMENTS_SQL,
    "top_species_per_district": analytics_sql.DISTRICT_TOP_SPECIES_SQL,
    "inventory_cube": analytics_sql.INVENTORY_CUBE_SQL,
    "district_diversity": analytics_sql.DISTRICT_DIVERSITY_SQL,
    "taxon_size_percentiles": analytics_sql.SIZE_PERCENTILES_SQL,
    "height_outliers": analytics_sql.HEIGHT_OUTLIERS_SQL,
    "height_girth_curves": analytics_sql.HEIGHT_GIRTH_CURVES_SQL,
    "size_repairs": analytics_sql.PROPOSED_SIZES_SQL,
    "heatmap_tiles": spatial_sql.TILE_COUNTS_SQL,
    "nearest_remarkable_tree": spatial_sql.NEAREST_REMARKABLE_SQL,
    "double_registrations": spatial_sql.LIKELY_DUPLICATES_SQL,
    "fill_missing_districts": spatial_sql.PROPOSED_DISTRICTS_SQL,
    "stream_district_report": streaming_sql.MESSAGES_PER_DISTRICT_SQL,
    "stream_height_stats": streaming_sql.MESSAGE_HEIGHT_STATS_SQL,
    "stream_top_species": streaming_sql.LATEST_SPECIES_RANKING_SQL,
    "stream_drop_repeats": streaming_sql.DISTINCT_RECORDS_SQL,
    "stream_current_trees": streaming_sql.LATEST_MESSAGES_SQL,
    "stream_tree_changes": streaming_sql.TREE_CHANGES_SQL,
    "stream_register_check": streaming_sql.REGISTER_ALERTS_SQL,
    "stream_hourly_intake": streaming_sql.HOURLY_INGEST_METRICS_SQL,
    "stream_producer_bursts": streaming_sql.PRODUCER_BURSTS_SQL,
}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def check_query(data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)

    run_concurrently(
        spark,
        *(partial(check_query, folder) for folder in (sample_dir, odd_dir, empty_dir))
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
def test_query_without_sql_preserves_schema_on_empty_tables(
    spark, odd_dir, empty_dir, name
):
    query = partial(QUERIES[name], spark)
    edge_case_df, empty_df = run_concurrently(
        spark, partial(query, odd_dir), partial(query, empty_dir)
    )
    assert edge_case_df.collect()
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
