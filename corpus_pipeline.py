"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input schema. See each stage's operator for how null, empty,
duplicate and very long rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.corpus import WHITE_SPACE, read_table
from wardbook.llm.decontamination import drop_contaminated_documents
from wardbook.llm.jaccard_join import drop_near_duplicates
from wardbook.llm.line_dedup import drop_repeated_lines
from wardbook.llm.quality import QualityRules, drop_low_quality
from wardbook.llm.queries import verify_piece_round_trip
from wardbook.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or repetitive."""
    return drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` for modified documents.

    Modified documents below the quality rules' minimum word count are dropped. Unmodified ones are always kept.
    """
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    column_exprs = {
        name: F.col("text") if name == "text" else F.col("row")[name]
        for name in docs.columns
    }
    if "n_chars" in column_exprs:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        column_exprs["n_chars"] = F.when(F.col("n_dropped") > 0, length).otherwise(
            column_exprs["n_chars"]
        )
    has_min_words = F.col("text").rlike(
        rf"\A(?:[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++){{{QualityRules().min_words}}}"
    )
    cleaned = cleaned.where((F.col("n_dropped") == 0) | has_min_words)
    return cleaned.select([expr.alias(name) for name, expr in column_exprs.items()])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return verify_piece_round_trip(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
