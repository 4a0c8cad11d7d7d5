"""Write saved windows using a schema frozen from each topic's first record."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_size,
    bool_or,
    col,
    exists,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from kerbstone.functions.columns import pushdown_barrier, first_matching_rule
from kerbstone.functions.json_text import (
    blank_string_values,
    deduplicate_map_entries,
    unwrap_document,
    infer_json_type,
    parse_document,
    variant_as_string,
)
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.operators.rows import collect_bounded
from kerbstone.plans.ingest.replay import FILE_KEY, filter_window_files
from kerbstone.session import checkpoint, resolve_output_dir, setting
from kerbstone.sources.filesystem import encode_table_dir_name
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.sources.tables import read_table

MAX_FROZEN_COLUMNS = 100_000

_RECORDS_DDL = "records array<map<string, string>>"


def _record_to_map(record: Column) -> Column:
    return map_from_entries(deduplicate_map_entries(record))


def _json_kinds(record: Column) -> Column:
    return transform_values(
        _record_to_map(record), lambda _, shape: infer_json_type(shape)
    )


def _parse_untyped_windows(files: DataFrame) -> DataFrame:
    """Parse window files, keeping those that have a ``topic`` and records.

    ``texts`` and ``kinds`` hold one map per record, from key to raw value and to JSON type.
    """
    window = unwrap_document(col("parsed"))
    records = window["records"]
    record_shapes = from_json(blank_string_values("file_text"), _RECORDS_DDL)["records"]
    parsed = pushdown_barrier(
        parse_document("file_text", f"topic variant, {_RECORDS_DDL}")
    )
    return (
        files.withColumn("parsed", parsed)
        .where(
            (array_size(records) > 0)
            & forall(records, lambda record: record.isNotNull())
        )
        .select(
            *FILE_KEY,
            variant_as_string(window["topic"]).alias("topic"),
            transform(records, _record_to_map).alias("texts"),
            transform(record_shapes, _json_kinds).alias("kinds"),
        )
        .where(isnotnull("topic"))
    )


def compare_with_frozen_schema(files: DataFrame) -> DataFrame:
    """Compare each window with the keys and JSON types of its topic's first record."""
    windows = checkpoint(_parse_untyped_windows(files))
    first_record_types = min_by(get("kinds", 0), struct(*FILE_KEY))
    frozen_types = col("frozen")
    frozen_keys = map_keys("frozen")

    def count_keys(select_keys: Callable[[Column], Column]) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            "kinds", zero, lambda acc, types: acc + size(select_keys(map_keys(types)))
        )

    def is_type_conflict(key: Column, json_type: Column) -> Column:
        return (
            (key != "payload")
            & (json_type != "null")
            & (json_type != try_element_at(frozen_types, key))
        )

    has_conflict = exists(
        "kinds", lambda types: size(map_filter(types, is_type_conflict)) > 0
    )
    topic_schemas = broadcast_if_small(
        windows.groupBy("topic").agg(first_record_types.alias("frozen"))
    )
    return lookup_join(windows, topic_schemas, "topic").withColumns(
        {
            "status": when(has_conflict, "conflict").otherwise("written"),
            "records": size("kinds").cast("bigint"),
            "dropped_values": count_keys(lambda keys: array_except(keys, frozen_keys)),
            "filled_nulls": count_keys(lambda keys: array_except(frozen_keys, keys)),
        }
    )


def build_frozen_tables(accepted_windows: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per topic, with its records projected onto the frozen schema.

    Numeric columns are bigint unless a value requires a double. The payload, arrays and objects are
    stored as JSON strings.
    """

    def needs_double(record: Column) -> Column:
        raw_value = try_element_at(record, col("key"))
        return raw_value.isNotNull() & raw_value.try_cast("bigint").isNull()

    json_type = col("kind")
    data_type = first_matching_rule(
        {
            "string": (col("key") == "payload") | ~json_type.isin("number", "boolean"),
            "boolean": json_type == "boolean",
            "double": bool_or((json_type == "number") & exists("texts", needs_double)),
        },
        otherwise="bigint",
    )
    column_types = (
        accepted_windows.select(
            "topic", "texts", posexplode("frozen").alias("place", "key", "kind")
        )
        .groupBy("topic", "place", "key", "kind")
        .agg(data_type.alias("data_type"))
    )
    columns_by_topic = defaultdict(list)
    for column in sorted(
        collect_bounded(column_types, MAX_FROZEN_COLUMNS, "frozen columns")
    ):
        raw_value = try_element_at("record", lit(column.key))
        columns_by_topic[column.topic].append(
            raw_value.cast(column.data_type).alias(column.key)
        )
    records = accepted_windows.select("topic", explode("texts").alias("record"))
    return {
        topic: records.where(col("topic") == topic).select(*columns)
        for topic, columns in columns_by_topic.items()
    }


def frozen_schema_enforcement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write saved windows using their topic's frozen schema.

    Extra keys are dropped and missing keys are filled with null. If a value's JSON type conflicts
    with its column, the whole window is rejected; other windows are unaffected.
    """
    compared = compare_with_frozen_schema(
        filter_window_files(read_table(spark, data_dir, "stored_files"))
    )
    # JSON keys that differ only in case are different columns.
    with setting(spark, "spark.sql.caseSensitive", "true"):
        tables = build_frozen_tables(compared.where(col("status") == "written"))
        SnapshotStore(spark, f"{resolve_output_dir(spark, target)}/frozen").commit(
            **{
                f"records_{encode_table_dir_name(topic)}": df
                for topic, df in tables.items()
            }
        )
    return compared.select(
        "file_id", "topic", "status", "records", "dropped_values", "filled_nulls"
    )
