"""Pipeline that turns a table of raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their input
columns, regardless of column names. Every stage treats null text as empty, sorts null ids last, processes long text
without truncation, and returns empty output for empty input. Only the near-duplicate stage deduplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.folders import create_work_dir
from telemere.llm import plans
from telemere.llm.jaccard_join import drop_similar
from telemere.llm.secret_scan import fit_format_model, label_examples, redact
from telemere.llm.substring_dedup import remove_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty text. The model is trained on `labels`."""
    scored_df = plans.with_quality_predictions(
        _wrap_original_rows(docs), plans.read_table(spark, sf_dir, "labels")
    )
    return _unwrap_original_rows(scored_df.filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the row with the smallest id in each group."""
    return drop_similar(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document. Drop documents that this empties."""
    deduped_df = remove_repeated_passages(_wrap_original_rows(docs))
    return _unwrap_original_rows(
        deduped_df.filter((F.col("text") != "") | (F.col("n_words") == 0))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped."""
    return _unwrap_original_rows(
        redact(_wrap_original_rows(docs), fit_format_model(label_examples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document segment with its token ids."""
    return plans.training_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared work directory."""
    docs = plans.read_table(spark, sf_dir, "documents")
    work_dir = create_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{work_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _wrap_original_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in an `original` struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("original")
    )


def _unwrap_original_rows(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original columns with the updated text, recomputing `n_chars` if that column exists."""
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in wrapped_df.schema["original"].dataType.names:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return wrapped_df.select(row.alias("row")).select("row.*")
