"""Explicit schemas for the platform's tables; no job relies on schema inference."""

from kerbstone.model.pages import PAGE_KINDS

# Envelope fields common to every payload, in wire order.
ENVELOPE = {
    "event_id": "string",
    "event_time": "bigint",
    "ingestion_time": "bigint",
    "session_id": "string",
    "usuario_id": "string",
    "username": "string",
    "source": "string",
}
ENVELOPE_DDL = ", ".join(f"{name} {data_type}" for name, data_type in ENVELOPE.items())
PAYLOADS_DDL = ", ".join(
    f"{kind.column} {kind.payload_type.simpleString()}" for kind in PAGE_KINDS
)
POSITION_DDL = "topic string, partition_no int, msg_offset bigint"

TABLE_DDLS = {
    "telemetry_events": (
        "record_id bigint, topic string, schema_version int, received_at timestamp, "
        f"{ENVELOPE_DDL}, {PAYLOADS_DDL}"
    ),
    "topic_messages": f"{POSITION_DDL}, broker_ts timestamp, msg_key binary, msg_value binary",
    "page_captures": (
        "capture_id bigint, run_id bigint, captured_at timestamp, page_kind string, "
        "page_bytes binary"
    ),
    "stored_files": (
        "file_id bigint, file_kind string, file_name string, read_at timestamp, run_id bigint, "
        "machine_uid string, file_text string"
    ),
    "delivery_log": (
        "log_id bigint, run_id bigint, logged_at timestamp, topic string, event_kind string, "
        "messages bigint, message_id string, message_key string, payload binary"
    ),
    "app_users": (
        "id string, email string, display_name string, password_hash string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "machines": (
        "id string, machine_uid string, device_name string, created_at timestamp, "
        "last_seen_at timestamp"
    ),
    "auth_sessions": (
        "id string, user_id string, machine_id string, created_at timestamp, "
        "expires_at timestamp, revoked_at timestamp, revoked_reason string"
    ),
    "refresh_tokens": (
        "id string, session_id string, user_id string, token_hash string, created_at timestamp, "
        "expires_at timestamp, revoked_at timestamp, revoked_reason string, "
        "replaced_by_token_id string"
    ),
    "auth_requests": (
        "request_id bigint, requested_at timestamp, endpoint string, email string, "
        "display_name string, password_bytes int, password_hash string, machine_uid string, "
        "device_name string, refresh_token string"
    ),
    "schema_registry": "subject string, schema_version int, schema_id bigint, schema_text string",
    "car_specs": (
        "car_model string, car_name string, model_year int, car_class string, "
        "car_model_id bigint, brake_front double, brake_rear double, bias_offset int, "
        "max_steer int, max_rpm int, display_pages array<int>"
    ),
}
