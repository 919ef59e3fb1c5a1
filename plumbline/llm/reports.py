"""Reports that run each corpus operator on a data directory with production settings.

Expected Parquet tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.decontamination import find_contamination
from plumbline.llm.languages import fit_language_model, identify_languages
from plumbline.llm.licenses import find_licenses, word_count
from plumbline.llm.main_text import extract_main_text
from plumbline.llm.neighbours import find_nearest_neighbours
from plumbline.llm.packing import SequenceLimits, pack_documents
from plumbline.llm.rows import text_or_empty
from plumbline.llm.secret_scan import find_secrets
from plumbline.llm.simhash import find_near_duplicate_groups
from plumbline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from plumbline.operators.joins import lookup_join

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold. Null ids yield null and are also left out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plaintext secret counts and digest, and the spans of all secrets."""

    def format_spans(secrets: Column) -> Column:
        def format_span(secret: Column) -> Column:
            prefix = F.when(F.size(secret["encodings"]) > 0, "encoded_").otherwise("")
            kind = F.concat(prefix, secret["kind"])
            return F.concat_ws(":", kind, secret["start"], secret["end"])

        return F.array_join(F.transform(secrets, format_span), ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("plain", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    scanned = find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", "secrets"
    )
    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["encodings"]) == 0
    )
    return scanned.withColumn("plain", plaintext_secrets).select(
        "doc_id",
        *map(count_secrets, ["assign", "access", "hex"]),
        F.sha2(format_spans(F.col("plain")), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "shared_lines",
        "marked_lines",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on labelled documents outside the 20% holdout. Conflicting labels resolve to toxic."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    train_docs = docs.select("doc_id", "text").filter(~_is_held_out(5, 0))
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(lookup_join(train_docs, doc_labels, ["doc_id"]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and number of toxic passages."""
    scored = score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum coverage."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        "coalesce(array_max(leaks.coverage), 0D) AS coverage",
        "bigint(size(filter(leaks, leak -> leak.reworded))) AS n_reworded",
    )


def piece_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 4096 tokens, and list each piece with a CRC of its ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    limits = SequenceLimits(tokens=4096, segments=256, loss_tokens=4096)
    return pack_documents(
        docs, vocabulary_file, END_OF_DOCUMENT_ID, limits, max_gap=4
    ).selectExpr(
        "example AS doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document's tokens in the packed training sequences."""
    return piece_digests(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on documents outside the 25% holdout."""
    docs = table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_held_out(4, 2)))
    return identify_languages(docs, model).select(
        "doc_id",
        _is_held_out(4, 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        "bits_per_byte",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license phrase positions and all detected licenses."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_licenses(
        docs.withColumn("n_words", word_count(text_or_empty("text")))
    )
    return scanned.selectExpr(
        "*", "filter(licenses, notice -> notice.exact) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.coverage), 0D) AS score",
    )


LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT row, unnest(list_filter(list_transform(words, lambda word, i: {
    'place': i - 1, 'label': CASE
        WHEN word = 'cc' AND words[i + 1] = 'by' THEN 'cc-by'
        WHEN word = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license' THEN 'gpl'
        WHEN word = 'all' AND words[i + 1] = 'rights' AND words[i + 2] = 'reserved' THEN 'reserved'
    END}), lambda found: found.label IS NOT NULL), recursive := true)
    FROM texts
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row)
GROUP BY row, doc_id
"""
