"""Queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    format_string,
    isnotnull,
    lit,
    sha2,
    size,
    transform,
)

from kerbstone.llm.frames import deduplicate_texts
from kerbstone.llm.mixing import DomainClassifier, MixtureSpec, plan_mixture
from kerbstone.llm.near_duplicates import (
    NearDuplicateSettings,
    find_near_duplicate_groups,
    with_duplicate_clusters,
)
from kerbstone.llm.odd_sketches import Sketcher
from kerbstone.llm.packing import pack_sequences
from kerbstone.llm.personal_data import PersonalDataDetector
from kerbstone.llm.quality import evaluate_documents
from kerbstone.llm.quotations import format_conversations
from kerbstone.llm.retrieval_packing import pack_by_retrieval
from kerbstone.llm.secret_scan import SecretForest, scan_secrets
from kerbstone.llm.tokens import Tokenizer, vocabulary_path
from kerbstone.llm.toxicity import ToxicityModel
from kerbstone.llm.vector_search import VectorIndex
from kerbstone.llm.warc import (
    resolve_archived_pages,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import require_empty
from kerbstone.session import resolve_output_dir
from kerbstone.sources.tables import table_path

LANGUAGE_MIXTURE = MixtureSpec({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def plan_language_mixture(
    documents: DataFrame, mixture: MixtureSpec = LANGUAGE_MIXTURE
) -> DataFrame:
    """Plan a data mixture by language, using a classifier trained on the ``lang`` labels."""
    labelled = documents.select("text", col("lang").alias("domain"))
    return plan_mixture(documents, DomainClassifier.train(labelled), mixture)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling rates that give each language its target weight."""
    return plan_language_mixture(read_corpus_table(spark, data_dir, "documents"))


def secret_verdicts(
    spark: SparkSession, data_dir: str, findings: DataFrame
) -> DataFrame:
    """Classify the documents' candidate secrets with a forest trained on labelled ``findings``."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    documents_with_path = documents.withColumn(
        "path", concat_ws("/", "source", lit("pages"))
    )
    return scan_secrets(documents_with_path, SecretForest.train(findings), "path")


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as transcripts in reply order, removing quotes of earlier turns."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and check results for each document.

    ``base_failed`` is true if the document is too short or too repetitive.
    """
    evaluated = evaluate_documents(read_corpus_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repetitive"]))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: format_string("%s:%s:%s", s.kind, s.start, s.end)
        )
        return array_join(formatted, ",")

    def count_certain_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    documents = read_corpus_table(spark, data_dir, "documents")
    certain_spans = F.filter("found", lambda span: span.certain)
    return documents.select(
        "doc_id", PersonalDataDetector.fit(documents).spans().alias("found")
    ).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group, at a similarity of at least ``percent``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, NearDuplicateSettings(Sketcher(percent))
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read the pages back."""
    output_dir = resolve_output_dir(spark, target)
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{output_dir}/monolithic"
    )
    manifest = normalise_archives(
        spark, f"{output_dir}/monolithic", f"{output_dir}/seekable"
    )
    require_empty(manifest.where(isnotnull("error")), "are damaged archives")
    return resolve_archived_pages(
        read_records(read_index(spark, f"{output_dir}/seekable"))
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings).search(
        embeddings.where(col("vec_id") % query_every == 0)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of up to 2,048 tokens, keeping near duplicates apart."""
    documents = read_corpus_table(spark, data_dir, "documents")
    texts = deduplicate_texts(documents)
    clustered = with_duplicate_clusters(documents, "cluster", texts=texts)
    return pack_sequences(
        clustered, Tokenizer(spark, vocabulary), cluster="cluster", texts=texts
    )


def retrieval_packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return the position of each chunk."""
    tokenizer = Tokenizer(spark, vocabulary or vocabulary_path("byte_bpe_50k.json"))
    chunks = pack_by_retrieval(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score all documents for toxicity, holding out 25% of the texts and labels from training.

    Negative labels are used only to estimate the class prior.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    train_labels = labels.dropna().where(~is_held_out)
    n_toxic, n_labelled = train_labels.agg(
        count_if(train_labels.toxic == 1), count("*")
    ).first()
    positive_ids = broadcast_if_small(train_labels.where("toxic = 1").select("doc_id"))
    model = ToxicityModel.train(
        documents.join(positive_ids, "doc_id", "left_semi"),
        documents.where(~is_held_out),
        prior=(n_toxic + 1) / (n_labelled + 10),
    )
    scored = documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(documents.text).alias("score"),
    )
    return scored.withColumn("predicted", (scored.score >= threshold).cast("int"))
