"""Wire format: magic byte 0, a 4-byte unsigned big-endian schema id, then the message body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    isnull,
    lit,
    lpad,
    octet_length,
    substr,
    substring,
    unhex,
)

from kerbstone.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_rule,
    null_as_false,
)

HEADER_BYTES = 5
MAGIC_BYTE = b"\x00"
MAX_SCHEMA_ID = 2**32 - 1


def is_valid_schema_id(schema_id: ColumnOrName) -> Column:
    """Check whether the schema id is in the valid range for a frame header; never null."""
    return null_as_false(as_column(schema_id).between(1, MAX_SCHEMA_ID))


def encode_frame(schema_id: ColumnOrName, body: ColumnOrName) -> Column:
    return concat(lit(MAGIC_BYTE), unhex(lpad(F.hex(schema_id), 8, "0")), body)


def get_frame_error(value: ColumnOrName) -> Column:
    """Return the reason a message value is not a valid frame, or null if it is valid."""
    return first_matching_rule(
        {
            "tombstone": isnull(value),
            "too_short": octet_length(value) < HEADER_BYTES,
            "bad_magic": substring(value, 1, 1) != lit(MAGIC_BYTE),
        }
    )


def extract_schema_id(value: ColumnOrName) -> Column:
    return conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint")


def extract_frame_body(value: ColumnOrName) -> Column:
    return substr(value, lit(HEADER_BYTES + 1))
