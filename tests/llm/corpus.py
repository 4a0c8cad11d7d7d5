"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_DDL = "doc_id long, text string, source string, lang string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï cödé 😀 \x1c words here",
    "x" * 200_000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    host measures kept count listed_id row change copy copies rate redacted start value label
    n_tokens cluster text_hash score path place leaf sha1 odd.name
""".split()


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_DDL
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing values with null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "ba do ki lu me no pa ri su te"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
