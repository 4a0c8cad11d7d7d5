"""Register the silver tables in the Spark catalog, along with their column statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbstone.model.pages import PAGE_KINDS, PageKind
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.lake.silver import build_silver
from kerbstone.session import resolve_output_dir
from kerbstone.sources.catalog import Database
from kerbstone.sources.tables import read_table

# HyperLogLog sketches with 2^14 registers estimate distinct counts to within about one percent.
SKETCH_PRECISION = 14

_COUNT_COLUMNS = ["events", "null_events", "value_count"]
_PARTIAL_STATS_DDL = ", ".join(
    ["field int, text string, number double", *(f"{n} long" for n in _COUNT_COLUMNS)]
)


def _tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for field_index, column in enumerate(batch.columns):
            yield _compute_partial_stats(field_index, column)


def _compute_partial_stats(field_index: int, column: pa.Array) -> pa.RecordBatch:
    """Return one row of counts for a batch's column, followed by one row per distinct value."""
    values = column
    while pa.types.is_nested(values.type):
        values = values.flatten()
    if pa.types.is_primitive(values.type):
        values = values.filter(pc.is_finite(values))
        value_col = "number"
        distinct = pc.add(values.unique().cast(pa.float64()), 0.0)
    else:
        values = values.drop_null()
        value_col = "text"
        distinct = values.unique().cast(pa.string())
    num_rows = len(distinct) + 1
    counts = (len(column), column.null_count, len(values))
    value_arrays = {
        "text": pa.nulls(num_rows, pa.string()),
        "number": pa.nulls(num_rows, pa.float64()),
    }
    value_arrays[value_col] = pa.concat_arrays([pa.nulls(1, distinct.type), distinct])
    count_arrays = {
        name: np.pad([count], (0, num_rows - 1))
        for name, count in zip(_COUNT_COLUMNS, counts)
    }
    return pa.record_batch(
        {
            "field": np.full(num_rows, field_index, np.int32),
            **value_arrays,
            **count_arrays,
        }
    )


def column_statistics(table: DataFrame, kind: PageKind) -> DataFrame:
    """Compute each payload column's type, null count, min, max and approximate distinct count.

    Uses a single scan. Counts are pre-aggregated per column of each Arrow batch, and only the
    distinct values are emitted as rows.
    """
    value_hash = when(
        isnotnull("text") | isnotnull("number"), xxhash64("text", "number")
    )
    sketch = hll_sketch_agg(value_hash, SKETCH_PRECISION)
    stats = (
        table.select(*(field.name for field in kind.fields))
        .mapInArrow(_tallies, _PARTIAL_STATS_DDL)
        .groupBy("field")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )
    )
    types = dict(table.dtypes)
    values_sql = ", ".join(
        f"({i}, '{f.name}', '{types[f.name]}')" for i, f in enumerate(kind.fields)
    )
    fields = table.sparkSession.sql(
        f"VALUES {values_sql} AS fields(field, field_name, data_type)"
    )
    return (
        fields.join(stats, "field", "left")
        .fillna(0, [*_COUNT_COLUMNS, "distinct_values"])
        .select(lit(kind.column).alias("payload_kind"), "*")
        .drop("field")
    )


def silver_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Register the silver tables in the Spark catalog and profile every payload column.

    Creates the external tables ``silver_physics``, ``silver_graphics``, ``silver_statics`` and
    ``silver_catalog`` in ``database``, where any Spark session can query them. ``silver_catalog``
    also records each table's ``location``.
    """
    events = read_table(spark, data_dir, "telemetry_events")
    target = resolve_output_dir(spark, target)
    silver, deduplicated = build_silver(events, target)
    db, stats_dfs = Database(spark, database), []
    db.create(f"{target}/silver_names")
    for kind in PAGE_KINDS:
        table = silver.read(
            kind.column, StructType([*deduplicated.schema, *kind.payload_type]).toDDL()
        )
        name = f"silver_{kind.column}"
        location = silver.versions(kind.column)[-1]
        db.publish(name, location, table.schema.toDDL(), ["event_date"])
        table_metadata = {"table_name": lit(name), "location": lit(location)}
        stats_dfs.append(column_statistics(table, kind).withColumns(table_metadata))
    catalog = silver.replace("catalog", union_by_name(stats_dfs))
    db.publish("silver_catalog", silver.versions("catalog")[-1], catalog.schema.toDDL())
    return catalog.drop("table_name", "location")
