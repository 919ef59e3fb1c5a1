"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.decontamination import find_contamination
from plumbline.llm.reports import (
    TOXICITY_THRESHOLD,
    piece_digests,
    table,
    train_toxicity_model,
)
from plumbline.llm.secret_scan import redact_secrets
from plumbline.llm.simhash import drop_near_duplicates
from plumbline.llm.toxicity import score_toxicity
from plumbline.sources.storage import new_scratch_path


def _with_document_struct(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the row in ``document`` to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on labelled data and keep documents scoring below the threshold."""
    scored_df = score_toxicity(
        _with_document_struct(docs), train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = find_contamination(
        _with_document_struct(docs), table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and update ``n_chars``, if present, when the text changes."""
    redacted_df = redact_secrets(_with_document_struct(docs))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_changed = F.col("text") != F.col("document.text")
        n_chars = F.when(text_changed, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return redacted_df.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 4096-token sequence."""
    return piece_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
