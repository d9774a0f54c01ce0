"""Registry of named queries, grouped by category, and of the tables that jobs persist.

A named query takes a session and a data directory and returns a DataFrame. Queries that persist tables also
accept a `store`; if omitted, the tables are written to a new directory in the cluster's shared storage.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skylag.plans import (
    audits,
    confidence,
    connections,
    consolidation,
    counters,
    draining,
    estimates,
    fits,
    forecasts,
    ingest,
    itineraries,
    legs,
    network,
    rankings,
    recommendations,
    reports,
    schedules,
    serving,
    snapshots,
)
from skylag.sinks.table import Table
from skylag.streaming import archives, intake, monitors, trips
from skylag.streaming import counters as live_counters
from skylag.streaming import rankings as live_rankings

Query = Callable[..., DataFrame]

QUERIES_BY_CATEGORY: dict[str, tuple[Query, ...]] = {
    "Live rankings": (
        live_rankings.stream_top_airports,
        live_rankings.stream_top_carriers,
        live_rankings.stream_weekday_ranking,
        live_rankings.stream_backfill_cutover,
        live_rankings.stream_daily_leaderboard,
        live_rankings.stream_approx_busiest_routes,
        rankings.backfill_overall_rankings,
    ),
    "Counters per airport and route": (
        live_counters.stream_origin_carrier_ranking,
        live_counters.stream_origin_dest_ranking,
        live_counters.stream_route_carrier_ranking,
        live_counters.stream_all_counters,
        counters.backfill_group_rankings,
        counters.merge_files_into_counters,
        serving.preview_counters,
        serving.serve_origin_carriers,
        serving.serve_origin_dests,
        serving.serve_route_carriers,
    ),
    "Snapshot folders": (
        live_counters.stream_origin_carrier_snapshots,
        snapshots.export_route_snapshot,
        snapshots.plan_snapshot_imports,
        snapshots.diff_latest_snapshots,
        snapshots.import_origin_carrier_snapshot,
        snapshots.import_origin_dest_snapshot,
        snapshots.import_route_carrier_snapshot,
        snapshots.import_leg_folders,
        draining.drain_landing_area,
        serving.serve_snapshot_origin_carriers,
        serving.serve_snapshot_origin_dests,
        serving.serve_snapshot_route_carriers,
    ),
    "Trips from the feed and from stored legs": (
        legs.validate_trip_requests,
        trips.stream_trip_candidates,
        trips.stream_trip_options,
        trips.stream_trip_itineraries,
        trips.stream_best_legs,
        trips.stream_best_trips,
        legs.serve_trip_legs,
        legs.serve_imported_trip_legs,
    ),
    "Trips from the history": (
        legs.match_trip_legs,
        itineraries.trip_itineraries,
        itineraries.best_itinerary_per_request,
        itineraries.best_stopovers,
        itineraries.nearest_feasible_trip_date,
        itineraries.multi_stop_tours,
        connections.best_itineraries_all_trips,
        connections.best_round_trips,
        connections.stopover_itinerary_counts,
        recommendations.recommend_trip_flights,
        recommendations.backtest_trip_recommendations,
    ),
    "Loading and archiving": (
        ingest.ingest_flight_files,
        ingest.ingest_quoted_files,
        ingest.replace_history_months,
        consolidation.consolidate_flight_sources,
        archives.stream_dedup_messages,
        archives.upsert_latest_flight_reports,
    ),
    "Monitors": (
        monitors.stream_daily_airport_delays,
        monitors.stream_sliding_carrier_delays,
        monitors.stream_delay_episodes,
        monitors.stream_feed_lag,
    ),
    "Audits": (
        audits.quarantine_feed_lines,
        audits.profile_numeric_fields,
        audits.audit_feed_loss,
        audits.audit_message_gaps,
        audits.audit_replay_inflation,
        audits.audit_counter_totals,
        audits.audit_weekday_codes,
        audits.audit_unknown_codes,
        audits.audit_duplicate_legs,
    ),
    "Reports": (
        reports.report_top_airports,
        reports.report_top_carriers,
        reports.compare_delay_definitions,
        reports.monthly_carrier_standings,
        reports.route_delay_rollup,
        reports.carrier_delay_against_peers,
        reports.best_times_to_depart,
        reports.rolling_airport_delay,
        reports.route_delay_percentiles,
        reports.late_departure_streaks,
        schedules.derive_flight_timetable,
        schedules.missed_connections,
        schedules.rebook_cancelled_flights,
    ),
    "The route network": (
        network.airport_pagerank,
        network.fewest_legs_between_airports,
        network.least_delay_paths,
        network.carrier_network_components,
    ),
    "Estimates and models": (
        estimates.approx_delay_percentiles,
        estimates.approx_distinct_services,
        estimates.sampled_carrier_delays,
        confidence.carrier_rank_confidence,
        fits.fit_arrival_delay_by_carrier,
        fits.fit_airport_popularity_law,
        fits.fit_carrier_airport_effects,
        fits.cluster_airport_profiles,
        forecasts.predict_late_arrivals,
        forecasts.forecast_route_carrier_delay,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query
    for queries in QUERIES_BY_CATEGORY.values()
    for query in queries
}


def requires_store(query: Query) -> bool:
    """Return whether a named query has a `store` parameter."""
    return "store" in inspect.signature(query).parameters


def _declared_tables() -> list[Table]:
    modules = {intake, *map(inspect.getmodule, QUERIES.values())}
    module_tables = [
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, Table)
    ]
    return module_tables + [
        spec.table
        for spec in (*counters.COUNTER_QUESTIONS, *snapshots.SNAPSHOT_FORMATS)
    ]


TABLES: dict[str, Table] = {table.name: table for table in _declared_tables()}
