"""Registry of the built-in queries and streaming jobs, keyed by their CLI names."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from treeline.analytics import clipping, composition, repairs, sizes, sketches, spelling
from treeline.inventory import curation, current, reconcile, sites, versions
from treeline.models import height, remarkable, stage
from treeline.plans import flow, ingest, land, publish, read, retention
from treeline.quality import files, messages, pages, redrive, rows, salvage
from treeline.reports import dashboards, incremental, standard, trends
from treeline.spatial import groves, map_layers, proximity
from treeline.streaming import landing, monitoring, reports, trees
from treeline.streaming.job import StreamJob

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        ingest.ingest_pages,
        ingest.ingest_resume,
        ingest.records_to_messages,
        land.land_messages,
        read.read_landing_files,
        read.landing_compaction,
        publish.publish_reports,
        publish.publish_restart,
        publish.publish_to_database,
        publish.publish_current_reports,
        publish.snapshot_backfill,
        flow.ingest_land_publish,
        flow.ingest_land_publish_daily,
        flow.sweep_land_publish,
        flow.failed_page_recovery,
        retention.snapshot_retention,
        standard.district_counts,
        standard.top_species,
        standard.species_height_stats,
        standard.remarkable_by_district,
        standard.geo_points,
        dashboards.dashboard_district_series,
        dashboards.dashboard_species_ranking,
        dashboards.dashboard_avg_height_series,
        dashboards.dashboard_height_range_series,
        dashboards.dashboard_remarkable_series,
        dashboards.dashboard_location_series,
        trends.district_stock_history,
        trends.species_rank_moves,
        trends.geo_history_compaction,
        trends.publish_lag,
        incremental.incremental_report_merge,
        pages.page_fetch_outcomes,
        pages.page_coverage,
        pages.page_refetch_plan,
        messages.message_quarantine,
        redrive.quarantine_redrive,
        messages.payload_schema_drift,
        messages.log_partition_audit,
        files.landing_file_audit,
        salvage.landing_file_salvage,
        rows.landing_batch_audit,
        rows.landing_column_profile,
        rows.landing_validation,
        rows.height_swap_audit,
        current.current_trees,
        current.upsert_messages,
        versions.tree_version_history,
        versions.species_girth_growth,
        reconcile.register_reconcile,
        reconcile.shared_id_audit,
        sites.site_replacements,
        sites.site_lineages,
        curation.curate_register,
        composition.top_species_per_district,
        composition.inventory_cube,
        composition.district_diversity,
        sizes.taxon_size_percentiles,
        sizes.height_outliers,
        sizes.height_girth_curves,
        repairs.size_repairs,
        clipping.clipped_height_stats,
        spelling.species_spelling_variants,
        sketches.approx_distinct_trees,
        sketches.approx_height_quantiles,
        sketches.approx_frequent_values,
        map_layers.heatmap_tiles,
        map_layers.map_point_sample,
        map_layers.map_point_clusters,
        proximity.nearest_remarkable_tree,
        proximity.double_registrations,
        proximity.fill_missing_districts,
        groves.tree_groves,
        height.height_imputation,
        stage.growth_stage_model,
        remarkable.remarkable_candidates,
        landing.land_messages_resume,
        landing.stream_landing_folder,
        reports.stream_district_report,
        reports.stream_height_stats,
        reports.stream_top_species,
        trees.stream_drop_repeats,
        trees.stream_current_trees,
        trees.stream_tree_changes,
        trees.stream_register_check,
        monitoring.stream_hourly_intake,
        monitoring.stream_producer_bursts,
    )
}

STREAMS: dict[str, Callable[[SparkSession, str], StreamJob]] = {
    "districts": reports.DistrictReport,
    "heights": reports.HeightReport,
    "top_species": reports.SpeciesRanking,
    "distinct_records": trees.DistinctRecords,
    "current_trees": trees.CurrentTrees,
    "changes": trees.ChangeFeed,
    "hourly_intake": monitoring.HourlyIntake,
    "bursts": monitoring.ProducerBursts,
}
