"""Tests that each job with a reference SQL query matches it on typical, edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from routepulse.queries import (
    city_map,
    dashboard,
    gold,
    ingest,
    monitoring,
    operations,
    routes,
    speeds,
    stage,
    streams,
)
from tests.compare import assert_same_rows, run_duckdb

ORDERED_STATEMENTS = {
    ingest.snapshot_history: ingest.SNAPSHOT_HISTORY_SQL,
    stage.route_profile: stage.ROUTE_PROFILE_SQL,
    stage.route_listing: stage.ROUTE_LISTING_SQL,
    dashboard.speed_ranking: dashboard.SPEED_RANKING_SQL,
    dashboard.slowest_routes: dashboard.SLOWEST_ROUTES_SQL,
    dashboard.most_delayed_routes: dashboard.MOST_DELAYED_ROUTES_SQL,
    dashboard.busiest_routes: dashboard.BUSIEST_ROUTES_SQL,
    dashboard.network_trend: dashboard.NETWORK_TREND_SQL,
    dashboard.speed_heatmap: dashboard.SPEED_HEATMAP_SQL,
}
STATEMENTS = {
    **ORDERED_STATEMENTS,
    ingest.resolve_route_ids: ingest.REQUESTED_ROUTES_SQL,
    ingest.route_request_batches: ingest.REQUEST_BATCHES_SQL,
    ingest.ingest_vehicle_responses: ingest.ALL_VEHICLE_ENVELOPES_SQL,
    ingest.ingest_route_snapshots: ingest.ALL_ROUTE_ENVELOPES_SQL,
    ingest.raw_append_new_column: ingest.WIDENED_ENVELOPES_SQL,
    ingest.scrub_raw_keys: ingest.SCRUBBED_ENVELOPES_SQL,
    ingest.ingestion_summary: ingest.INGESTION_SUMMARY_SQL,
    stage.parse_vehicle_readings: stage.PARSED_READINGS_SQL,
    stage.validate_readings_strict: stage.UNTYPABLE_VALUES_SQL,
    stage.dedupe_positions: stage.POSITIONS_SQL,
    stage.stage_positions_first_load: stage.STAGED_POSITIONS_SQL,
    stage.stage_positions_merge: stage.MERGED_POSITIONS_SQL,
    stage.stage_routes_refresh: stage.CURRENT_ROUTES_SQL,
    stage.stage_routes_last_good: stage.LAST_GOOD_ROUTES_SQL,
    stage.route_history: stage.ROUTE_HISTORY_SQL,
    gold.derive_speed: gold.DERIVED_SPEED_SQL,
    gold.derive_speed_local_time: gold.LOCAL_TIME_SPEED_SQL,
    gold.gold_route_performance: gold.ROUTE_PERFORMANCE_SQL,
    gold.latest_hour_sql: gold.LATEST_HOUR_SQL,
    gold.gold_refresh_changed_hours: gold.INCREMENTAL_GOLD_SQL,
    gold.refresh_all_layers: gold.REFRESHED_GOLD_SQL,
    gold.refresh_resume_after_stop: gold.REFRESHED_TABLE_STATUS_SQL,
    dashboard.network_overview: dashboard.NETWORK_OVERVIEW_SQL,
    dashboard.dashboard_refresh: dashboard.PUBLISHED_PANELS_SQL,
    streams.stream_land_responses: streams.LANDED_ENVELOPES_SQL,
    streams.stream_stage_positions: streams.STREAMED_POSITIONS_SQL,
    streams.stream_route_dimension: streams.STREAMED_ROUTES_SQL,
    streams.stream_route_performance: streams.STREAMED_GOLD_SQL,
    streams.stream_last_positions: streams.LAST_POSITIONS_SQL,
    streams.stream_delay_alerts: streams.DELAY_ALERTS_SQL,
    streams.stream_service_sessions: streams.SERVICE_SESSIONS_SQL,
    monitoring.feed_health_hourly: monitoring.FEED_HEALTH_SQL,
    monitoring.poll_gaps: monitoring.POLL_GAPS_SQL,
    monitoring.poll_completeness: monitoring.POLL_COMPLETENESS_SQL,
    monitoring.api_error_summary: monitoring.API_ERRORS_SQL,
    monitoring.payload_field_drift: monitoring.FIELD_DRIFT_SQL,
    monitoring.feed_latency: monitoring.FEED_LATENCY_SQL,
    monitoring.ignored_corrections: monitoring.IGNORED_CORRECTIONS_SQL,
    monitoring.position_quality_daily: monitoring.DAILY_QUALITY_SQL,
    monitoring.stage_merge_audit: monitoring.MERGE_AUDIT_SQL,
    monitoring.speed_source_comparison: monitoring.SPEED_SOURCE_COMPARISON_SQL,
    monitoring.gps_jumps: monitoring.GPS_JUMPS_SQL,
    monitoring.vehicle_equipment_health: monitoring.EQUIPMENT_HEALTH_SQL,
    monitoring.late_data_restatements: monitoring.RESTATEMENTS_SQL,
    routes.route_coverage: routes.ROUTE_COVERAGE_SQL,
    routes.route_names_as_of: routes.HISTORIC_NAME_ACTIVITY_SQL,
    routes.interlined_route_groups: routes.INTERLINED_POOLS_SQL,
    routes.route_id_corrections: routes.ROUTE_ID_CORRECTIONS_SQL,
    speeds.performance_rollup: speeds.PERFORMANCE_ROLLUP_SQL,
    speeds.weekly_speed_profile: speeds.WEEKLY_PROFILE_SQL,
    speeds.route_speed_change: speeds.SPEED_CHANGES_SQL,
    speeds.chronic_slow_routes: speeds.CHRONIC_SLOW_ROUTES_SQL,
    speeds.route_slowdowns: speeds.SLOWDOWNS_SQL,
    operations.travel_speed_with_stops: operations.TRAVEL_SPEEDS_SQL,
    operations.segment_speeds: operations.SEGMENT_SPEEDS_SQL,
    operations.vehicle_daily_use: operations.VEHICLE_DAILY_USE_SQL,
    operations.trip_summaries: operations.TRIP_SUMMARIES_SQL,
    operations.trip_runtime_spread: operations.RUNTIME_SPREAD_SQL,
    operations.delay_episodes: operations.DELAY_EPISODES_SQL,
    operations.standstills: operations.STANDSTILLS_SQL,
    operations.headway_regularity: operations.HEADWAYS_SQL,
    operations.bus_bunching: operations.BUNCHING_SQL,
    operations.peak_fleet: operations.PEAK_FLEET_SQL,
    operations.route_service_gaps: operations.SERVICE_GAPS_SQL,
    operations.delay_carryover: operations.DELAY_CARRYOVER_SQL,
    operations.route_crowding: operations.CROWDING_SQL,
    operations.daily_route_scorecard: operations.SCORECARD_SQL,
    routes.route_transfer_waits: routes.TRANSFER_WAITS_SQL,
    stage.backfill_position_field: stage.POSITIONS_WITH_LOAD_SQL,
    gold.refresh_poll_cycles: gold.POLL_CYCLES_SQL,
    city_map.congestion_zones: city_map.CONGESTION_ZONES_SQL,
    city_map.hub_travel_times: city_map.HUB_TRAVEL_TIMES_SQL,
}


@pytest.fixture(scope="module", params=["exports", "awkward_exports", "empty_exports"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently and yield their futures, as planning dominates runtime on small data."""
    selected_jobs = (
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
        for job in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, data_dir, results, empty_exports):
    expected = run_duckdb(STATEMENTS[job], data_dir)
    assert_same_rows(results[job].result(), expected, ordered=job in ORDERED_STATEMENTS)
    assert expected.num_rows or data_dir == empty_exports
