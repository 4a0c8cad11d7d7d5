"""JSON serialization and parsing for message envelopes and payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
)

from kerbstone.functions.columns import ColumnOrName, first_matching_rule
from kerbstone.functions.json_text import (
    STRICT_JSON_OPTIONS,
    STRING_PATTERN,
    is_optional_string,
    variant_as_string,
    to_json_with_field,
)
from kerbstone.functions.text import empty_to_null
from kerbstone.model.pages import PAGE_KINDS, PageField, PageKind
from kerbstone.model.schemas import ENVELOPE

NO_PAYLOAD = "none"

# DDL schema for parsing envelopes. String fields are read as variants so that their JSON type can
# be validated, and the payload as an empty struct so that its contents are skipped.
ENVELOPE_FIELDS = ", ".join(
    [
        f"{name} {'variant' if data_type == 'string' else data_type}"
        for name, data_type in ENVELOPE.items()
    ]
    + ["payload struct<>"]
)

# Producers write the payload as a flat object under the envelope's last key. Its strings only need
# to be parsed if a closing brace appears before the end. Java runs the atomic group as one tight
# loop, whereas the equivalent possessive quantifier costs a call per character.
_NO_BRACES_PATTERN = rf'(?:[^{{}}"]++|{STRING_PATTERN})*+'
_FLAT_OBJECT_PATTERN = rf"\{{(?:(?>[^}}]*)|{_NO_BRACES_PATTERN})\}}"
_TRAILING_PAYLOAD_PATTERN = (
    rf'\A\{{{_NO_BRACES_PATTERN}(?<=[{{,]"payload":)({_FLAT_OBJECT_PATTERN})\}}\z'
)

# Spark serializes non-finite numbers as strings; match them everywhere except in string fields.
_TEXT_FIELDS_PATTERN = "|".join(
    [
        *ENVELOPE,
        *(field.name for kind in PAGE_KINDS for field in kind.fields if field.is_text),
    ]
)
_NON_FINITE_PATTERN = (
    rf'"(?=(?:NaN|-?Infinity)")(?<=[:,\[]")(?<!"(?:{_TEXT_FIELDS_PATTERN})":")[^"]++"'
)


def is_valid_envelope(parsed: Column) -> Column:
    """Check that an envelope parsed with ``ENVELOPE_FIELDS`` has valid string fields.

    The result is never null.
    """
    is_valid = parsed.isNotNull()
    for name, data_type in ENVELOPE.items():
        if data_type == "string":
            is_valid &= is_optional_string(parsed[name])
    return is_valid


def extract_envelope_fields(parsed: Column) -> dict[str, Column]:
    """Extract envelope fields, defaulting missing or null strings to '' and timestamps to 0."""
    return {
        name: coalesce(
            parsed[name].cast(data_type), lit("" if data_type == "string" else 0)
        )
        for name, data_type in ENVELOPE.items()
    }


def extract_payload_json(envelope_json: ColumnOrName) -> Column:
    """Extract the payload of a well-formed envelope as a JSON string, or '{}' if it has none.

    A regex fast path handles the usual layout and avoids parsing and re-serializing every number.
    """
    return coalesce(
        empty_to_null(regexp_extract(envelope_json, _TRAILING_PAYLOAD_PATTERN, 1)),
        from_json(envelope_json, "payload string", STRICT_JSON_OPTIONS)["payload"],
        lit("{}"),
    )


def parse_payload(payload_json: ColumnOrName, fields: Sequence[PageField]) -> Column:
    """Parse a payload of any schema version; select its fields with ``payload_columns``."""
    schema = ", ".join(
        f"{field.name} {'variant' if field.is_text else field.data_type.simpleString()}"
        for field in fields
    )
    return from_json(payload_json, schema, STRICT_JSON_OPTIONS)


def payload_columns(parsed_col: str, fields: Sequence[PageField]) -> list[ColumnOrName]:
    """Return one typed column per payload field, null if missing or of the wrong JSON type."""
    return [
        (
            variant_as_string(col(f"{parsed_col}.{field.name}")).alias(field.name)
            if field.is_text
            else f"{parsed_col}.{field.name}"
        )
        for field in fields
    ]


def has_payload(kind: PageKind) -> Column:
    """Check whether an event has a payload of the given kind.

    Referencing one nested field lets Spark prune the rest instead of reading the whole struct.
    """
    int_field_name = next(field.name for field in kind.fields if field.code == "i")
    return col(kind.column).isNotNull() | col(
        f"{kind.column}.{int_field_name}"
    ).eqNullSafe(0)


def payload_kind() -> Column:
    """Return the name of an event's first non-null payload column, or ``NO_PAYLOAD``."""
    return first_matching_rule(
        {kind.column: has_payload(kind) for kind in PAGE_KINDS}, NO_PAYLOAD
    )


def to_finite_json(value: ColumnOrName) -> Column:
    """Serialize a payload or envelope struct to JSON, replacing NaN and infinity with null."""
    return regexp_replace(
        to_json(value, {"ignoreNullFields": "false"}), _NON_FINITE_PATTERN, "null"
    )


def payload_to_json() -> Column:
    """Serialize an event's first non-null payload to JSON, or return null if it has none."""
    return coalesce(*(to_finite_json(kind.column) for kind in PAGE_KINDS))


def build_envelope_json(payload_json: ColumnOrName, *extra_cols: str) -> Column:
    """Serialize the envelope columns and ``extra_cols`` to JSON, embedding ``payload_json``."""
    return to_json_with_field(
        struct(*ENVELOPE, *extra_cols), "payload", coalesce(payload_json, lit("null"))
    )
