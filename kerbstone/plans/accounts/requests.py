"""Request log normalization and validation shared by the account jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, struct

from kerbstone.functions.text import simple_lower, trim_whitespace

REQUEST_ORDER = ("requested_at", "request_id")

# Input length limits, in UTF-8 bytes.
MAX_DISPLAY_NAME_BYTES = 120
MAX_MACHINE_UID_BYTES = 255
MIN_PASSWORD_BYTES = 8


def get_endpoint_requests(request_log: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's deduplicated requests, with text trimmed and ``email`` lowercased.

    Adds ``moment``, the request sort key, and ``typed_email``, which preserves the original case.
    """
    text_columns = ("display_name", "machine_uid", "device_name", "refresh_token")
    return (
        request_log.where(col("endpoint") == endpoint)
        .distinct()
        .withColumns(
            {
                "moment": struct(*REQUEST_ORDER),
                "typed_email": trim_whitespace("email"),
                "email": simple_lower(trim_whitespace("email")),
                **{name: trim_whitespace(name) for name in text_columns},
            }
        )
    )


def has_valid_length(column: str, max_bytes: int) -> Column:
    """Check that a string column is non-empty and at most ``max_bytes`` bytes long."""
    return octet_length(column).between(1, max_bytes)


def has_valid_email() -> Column:
    return col("email").contains("@")


def has_valid_machine_uid() -> Column:
    return has_valid_length("machine_uid", MAX_MACHINE_UID_BYTES)
