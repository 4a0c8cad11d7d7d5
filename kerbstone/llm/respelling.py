"""Replace spelling variants in texts with the roots found by ``group_variants``.

The variant table grows with the corpus, so tasks never load it as one dictionary. Instead, a join
attaches to each text only the variants it contains, and identical texts share one mapping.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    length,
    map_from_entries,
    struct,
    when,
    xxhash64,
)

from kerbstone.llm.frames import unique_column_name
from kerbstone.llm.spelling import LETTER_PATTERN, extract_words
from kerbstone.operators.joins import broadcast_if_small

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def normalize_spelling(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each ``word`` of ``variants`` with its ``root`` in the ``text`` of ``documents``.

    Only whole words (maximal runs of letters) are replaced, preserving all-caps and initial
    capitals. A rare word is not necessarily misspelled, so filter or review the variants first.

    Null and empty texts are unchanged, and long texts are not truncated. Duplicate rows and all
    other columns are preserved. Variants containing a null are skipped, and a word with multiple
    roots maps to the smallest. Empty ``documents`` returns no rows; empty ``variants`` is a no-op.
    """
    replacements = (
        variants.where("word <> root").groupBy("word").agg(F.min("root").alias("root"))
    )
    roots = broadcast_if_small(replacements)
    text_hash = xxhash64("text")
    min_word_length = roots.agg(F.min(length("word"))).first()[0]
    hash_col, mapping_col = (
        unique_column_name(documents, name) for name in ("text_hash", "changes")
    )
    mappings_by_text = broadcast_if_small(
        extract_words(
            documents.select(text_hash.alias("doc_id"), "text"), min_word_length or 1
        )
        .join(roots, "word")
        .groupBy(col("doc_id").alias(hash_col))
        .agg(map_from_entries(collect_set(struct("word", "root"))).alias(mapping_col))
    )

    def rewrite(texts: pa.Array, mappings: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), mappings.to_pylist())
        return pa.array(
            [
                mapping and _replace_variants(text, dict(mapping))
                for text, mapping in rows
            ],
            "string",
        )

    # Only serialize texts to the Python worker if they have replacements.
    rewritten = arrow_udf(rewrite, "string")(
        when(isnotnull(mapping_col), col("text")), mapping_col
    )
    joined = documents.join(mappings_by_text, text_hash == col(hash_col), "left")
    return joined.withColumn("text", coalesce(rewritten, "text")).drop(
        hash_col, mapping_col
    )


def _replace_variants(text: str, roots: Mapping[str, str]) -> str:
    def replace(match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(lowercase := word.translate(_TO_LOWER))) is None:
            return word
        if lowercase != word == word.translate(_TO_UPPER):
            return root.translate(_TO_UPPER)
        return (
            root
            if word[0] == lowercase[0]
            else root[:1].translate(_TO_UPPER) + root[1:]
        )

    return re.sub(f"{LETTER_PATTERN}+", replace, text)
