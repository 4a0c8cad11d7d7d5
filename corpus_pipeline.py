"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but
the last preserve the input columns, regardless of their names. Every stage processes texts of any
length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbstone.llm.frames import unique_column_name
from kerbstone.llm.mixing import apply_mixture
from kerbstone.llm.near_duplicates import drop_near_duplicates
from kerbstone.llm.packing import pack_sequences
from kerbstone.llm.personal_data import PersonalDataDetector
from kerbstone.llm.quality import drop_low_quality
from kerbstone.llm.queries import plan_language_mixture, read_corpus_table
from kerbstone.llm.tokens import Tokenizer
from kerbstone.session import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a low-quality host.

    Null and empty documents are dropped too. Duplicate rows all count towards their host's
    statistics and are kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Near-duplicates have a five-word shingle similarity of at least 80 percent. Exact duplicate rows
    are also removed. Rows with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and update ``n_chars`` for modified texts.

    No rows are dropped, and null and empty texts are unchanged. Credentials are not personal data
    and are not redacted here: ``redact_secrets`` removes them, but requires labelled training data.
    """
    redacted_col_name = unique_column_name(docs, "redacted")
    redacted = col(redacted_col_name)
    updates = {"text": redacted}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(redacted != col("text"), length).otherwise(
            col("n_chars")
        )
    detector = PersonalDataDetector.fit(docs)
    return (
        docs.withColumn(redacted_col_name, detector.redacted())
        .withColumns(updates)
        .drop(redacted_col_name)
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each language has its target token share.

    Language is detected from the text, whether or not the document has a language tag. A document
    tied between two languages counts half towards each. Null and empty texts are kept once.
    Duplicate rows are all counted and get the same number of copies.
    """
    return apply_mixture(docs, plan_language_mixture(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, placing upsampled copies in different sequences.

    Returns one row per sequence with its ``token_ids``. Null and empty texts are skipped, long
    texts are split across sequences, and chunks of equal length are ordered by cluster and id.
    """
    return pack_sequences(docs, Tokenizer(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet under ``target``."""
    output_dir = resolve_output_dir(spark, target)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
