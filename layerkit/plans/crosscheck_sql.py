"""Index of the DuckDB cross-check statements kept beside each query's code.

Each statement runs over the feed tables registered as DuckDB views under
their names and states the result its query computes with the pinned clock
of ``layerkit.plans.clock``.  Queries whose result is open (a free choice of
survivor, an estimate) or depends on the engine's schema have no statement.
"""

from __future__ import annotations

from layerkit.plans import analytics, charts, contract_jobs, figures, gates, layers, loads, play_series, profiles, runs, song_history, view_changes
from layerkit.streaming import deliveries

_SOURCES = {
    analytics: [
        "top_songs_by_total_plays",
        "artist_play_totals",
        "platform_play_share",
        "daily_play_growth",
        "snapshot_membership_changes",
        "resend_differences",
        "release_year_distribution",
        "platform_coverage",
        "counter_regressions",
        "oversized_counters",
    ],
    profiles: [
        "feed_row_counts",
        "drop_null_keys",
        "isrc_frequencies",
        "top_isrc_frequencies",
        "gate_frequency_report_all_lines",
        "release_date_profile",
        "counter_parse_failures",
        "feed_value_profile",
        "isrc_variant_collisions",
        "artist_name_variants",
        "duplicate_key_conflicts",
        "run_date_coverage",
        "delivery_lateness",
    ],
    gates: ["validate_staging_feed", "quarantine_bad_feed_rows", "quarantine_summary"],
    layers: ["load_raw_layer", "build_main_layer", "build_views_layer", "select_snapshot"],
    loads: [
        "load_raw_for_date",
        "build_main_for_date",
        "build_views_for_date",
        "restart_interrupted_backfill",
        "load_all_dates_gated",
    ],
    contract_jobs: ["conform_to_contract", "check_required_columns"],
    runs: [
        "load_run_outcomes",
        "audit_load_run_log",
        "conflicting_load_runs",
        "layer_row_lineage",
        "replay_load_runs",
        "stale_master_partitions",
        "reconcile_staging_raw",
        "reconcile_raw_main",
        "reconcile_raw_views",
        "reconcile_key_sets",
        "raw_partition_freshness",
    ],
    charts: ["weekly_song_chart", "unusual_play_jumps"],
    figures: ["build_figures_layer", "figure_distribution_drift"],
    play_series: ["daily_play_series", "platform_rank_agreement"],
    view_changes: ["publish_views_changes"],
    song_history: ["song_attribute_history"],
    deliveries: ["stream_deliveries_to_raw", "stream_delivery_monitor", "stream_song_latest_plays"],
}


def all_queries() -> dict[str, str]:
    """{query name: DuckDB statement}."""
    return {name: getattr(module, name.upper() + "_SQL") for module, names in _SOURCES.items() for name in names}
