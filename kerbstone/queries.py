"""Query registry. Each query takes ``(spark, data_dir)`` and returns a DataFrame."""

from kerbstone.plans.accounts.abuse import (
    shared_machine_groups,
    telemetry_without_login,
    token_reuse_alerts,
    token_rotation_chains,
)
from kerbstone.plans.accounts.integrity import (
    account_constraint_audit,
    expired_session_purge,
)
from kerbstone.plans.accounts.logins import login_outcomes, machine_upsert
from kerbstone.plans.accounts.lookups import (
    presented_token_lookup,
    refused_login_exposure,
)
from kerbstone.plans.accounts.registration import register_users
from kerbstone.plans.accounts.replay import account_log_replay
from kerbstone.plans.accounts.sessions import login_sessions, login_token_revocation
from kerbstone.plans.accounts.tokens import (
    logout_sessions,
    refresh_token_rotation,
    token_status,
)
from kerbstone.plans.capture.identity import active_user_resolution, identity_changes
from kerbstone.plans.capture.pages import (
    graphics_page_decode,
    page_quarantine,
    physics_page_decode,
    static_page_decode,
)
from kerbstone.plans.capture.producer import capture_to_topics
from kerbstone.plans.capture.sessions import packet_reset_sessions
from kerbstone.plans.capture.user_caches import (
    cached_user_upsert,
    user_cache_load,
    user_cache_login_merge,
)
from kerbstone.plans.delivery.avro_wire import avro_wire_round_trip
from kerbstone.plans.delivery.metrics import delivery_metrics_report, publish_outages
from kerbstone.plans.ingest.audits import partition_offset_audit, schema_drift_report
from kerbstone.plans.ingest.driver_export import driver_bronze_export
from kerbstone.plans.ingest.frozen_schema import frozen_schema_enforcement
from kerbstone.plans.ingest.messages import envelope_decode, message_quarantine
from kerbstone.plans.ingest.payload_schemas import (
    payload_schema_inference,
    payload_schema_upgrade,
    payload_schema_validation,
)
from kerbstone.plans.ingest.replay import failed_window_replay
from kerbstone.plans.lake.catalog import silver_catalog
from kerbstone.plans.lake.daily_merge import bronze_to_silver_merge
from kerbstone.plans.lake.gold import incremental_gold_refresh
from kerbstone.plans.lake.silver import silver_dedup
from kerbstone.plans.models.anomalies import sensor_anomaly_detection
from kerbstone.plans.models.coaching import similar_laps
from kerbstone.plans.models.lap_times import lap_time_model
from kerbstone.plans.models.ratings import driver_pace_ratings
from kerbstone.plans.models.styles import driving_style_clusters
from kerbstone.plans.models.tyre_pressure import tyre_pressure_model
from kerbstone.plans.racing.car_state import (
    lap_fuel_use,
    lap_tyre_brake_state,
    tyre_operating_ranges,
)
from kerbstone.plans.racing.corners import corner_analysis
from kerbstone.plans.racing.episodes import (
    braking_zones,
    damage_incidents,
    flag_penalty_episodes,
    pit_stops,
)
from kerbstone.plans.racing.laps import lap_summary
from kerbstone.plans.racing.pace import (
    pace_consistency,
    personal_best_progression,
    sector_bests,
    stint_tyre_degradation,
    track_leaderboard,
    weather_pace,
)
from kerbstone.plans.racing.reshaping import (
    active_car_positions,
    state_labels,
    wheel_readings,
)
from kerbstone.plans.racing.results import race_results
from kerbstone.plans.racing.sessions import driving_session_summary, session_car_specs
from kerbstone.plans.racing.traces import (
    lap_delta_to_best,
    physics_graphics_alignment,
    telemetry_downsample,
    track_speed_profile,
)
from kerbstone.plans.usage.activity import (
    active_driver_estimates,
    daily_usage_rollup,
    peak_concurrent_sessions,
)
from kerbstone.plans.usage.quality import capture_gap_report, sensor_quality_report
from kerbstone.plans.usage.timeliness import (
    anchored_buckets,
    ingest_latency_percentiles,
    late_event_report,
)
from kerbstone.streaming.consumer import (
    flattened_bronze_landing,
    landed_offset_ranges,
    topics_to_bronze_stream,
)
from kerbstone.streaming.lake import stream_bronze_to_gold
from kerbstone.streaming.live_logins import stream_active_logins
from kerbstone.streaming.live_telemetry import (
    stream_live_driver_state,
    stream_redelivery_dedup,
    stream_window_summary,
)
from kerbstone.streaming.monitoring import (
    stream_new_schema_alerts,
    topic_consumption_metrics,
)
from kerbstone.streaming.open_buckets import stream_open_buckets
from kerbstone.streaming.platform import (
    capture_to_bronze_end_to_end,
    capture_to_bronze_over_avro,
)
from kerbstone.streaming.producer import (
    capture_to_topics_stream,
    publish_with_dead_letters,
)
from kerbstone.streaming.window_closing import stream_window_closing

QUERIES_BY_AREA = {
    "capture": (
        identity_changes,
        active_user_resolution,
        physics_page_decode,
        graphics_page_decode,
        static_page_decode,
        page_quarantine,
        capture_to_topics,
        packet_reset_sessions,
        user_cache_load,
        cached_user_upsert,
        user_cache_login_merge,
    ),
    "lake": (
        bronze_to_silver_merge,
        silver_dedup,
        silver_catalog,
        incremental_gold_refresh,
    ),
    "streaming": (
        topics_to_bronze_stream,
        flattened_bronze_landing,
        stream_active_logins,
        stream_window_summary,
        stream_live_driver_state,
        stream_redelivery_dedup,
        topic_consumption_metrics,
        stream_new_schema_alerts,
        capture_to_bronze_end_to_end,
        capture_to_bronze_over_avro,
        capture_to_topics_stream,
        publish_with_dead_letters,
        landed_offset_ranges,
        stream_bronze_to_gold,
        stream_window_closing,
        stream_open_buckets,
    ),
    "accounts": (
        token_rotation_chains,
        token_reuse_alerts,
        shared_machine_groups,
        telemetry_without_login,
        account_constraint_audit,
        expired_session_purge,
        login_outcomes,
        machine_upsert,
        register_users,
        account_log_replay,
        login_sessions,
        login_token_revocation,
        token_status,
        refresh_token_rotation,
        logout_sessions,
        presented_token_lookup,
        refused_login_exposure,
    ),
    "racing": (
        lap_fuel_use,
        lap_tyre_brake_state,
        tyre_operating_ranges,
        braking_zones,
        pit_stops,
        flag_penalty_episodes,
        damage_incidents,
        lap_summary,
        pace_consistency,
        stint_tyre_degradation,
        sector_bests,
        weather_pace,
        track_leaderboard,
        personal_best_progression,
        state_labels,
        wheel_readings,
        active_car_positions,
        driving_session_summary,
        session_car_specs,
        race_results,
        physics_graphics_alignment,
        telemetry_downsample,
        track_speed_profile,
        lap_delta_to_best,
        corner_analysis,
    ),
    "usage": (
        daily_usage_rollup,
        peak_concurrent_sessions,
        active_driver_estimates,
        sensor_quality_report,
        capture_gap_report,
        late_event_report,
        ingest_latency_percentiles,
        anchored_buckets,
    ),
    "models": (
        sensor_anomaly_detection,
        similar_laps,
        lap_time_model,
        driver_pace_ratings,
        driving_style_clusters,
        tyre_pressure_model,
    ),
}

QUERIES = {
    query.__name__: query for queries in QUERIES_BY_AREA.values() for query in queries
}
