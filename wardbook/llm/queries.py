"""Reports that each run one operator, with its production settings, on the tables in a folder.

Reports return one narrow row per document, with digests in place of long values, so that runs are easy
to audit and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.chat import format_reply_trees, extract_span_texts, parse_turns
from wardbook.llm.conversation_repair import (
    ROWS_PER_PART,
    repair_conversations,
    repair_summary,
    filter_surviving_edits,
)
from wardbook.llm.corpus import read_table, text_or_empty
from wardbook.llm.decontamination import with_contamination
from wardbook.llm.digests import digest_parts, store_parts
from wardbook.llm.jaccard_join import with_duplicate_groups
from wardbook.llm.language_id import train_dictionaries, with_language
from wardbook.llm.lexical_search import rank_documents
from wardbook.llm.line_dedup import drop_repeated_lines
from wardbook.llm.personal_data import CONTEXT_FREE_RECOGNIZERS, with_personal_data
from wardbook.llm.pieces import with_decoded_text, with_piece_ids
from wardbook.llm.quality import with_quality
from wardbook.llm.quality_classifier import train_quality_model, with_quality_score
from wardbook.llm.reply_trees import TURNS_PER_PART, as_reply_chains
from wardbook.llm.segments import resolve_tokenizer_path
from wardbook.llm.sharding import read_shards, row_size, write_shards
from wardbook.llm.token_store import read_token_store, write_token_store
from wardbook.sources.scratch import resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's line count, the number of boilerplate lines dropped, and a digest of the remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language, with a quarter of the documents ``held_out`` from training.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents")
    return with_language(docs, train_dictionaries(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        "score",
        "margin_bytes",
        (F.col("language") != F.col("best_language")).alias("rejected"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the quality rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    annotated = with_quality(read_table(spark, folder, "documents"))
    return annotated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which benchmark items they match."""
    annotated = with_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ``spans`` of personal data (PII) in each document, with counts and a digest of the context-free kinds."""
    context_free_kinds = [recognizer.kind for recognizer in CONTEXT_FREE_RECOGNIZERS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return with_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in context_free_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*context_free_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def token_store_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read back each one's offset, token count and checksum."""
    output_path = resolve_output_folder(spark, output)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    write_token_store(
        read_table(spark, folder, "documents"),
        output_path,
        tokenizer_path,
        end_id=1,
        by_word=True,
    )
    return read_token_store(spark, output_path, as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, at 85% Jaccard similarity of four-word shingles."""
    grouped = with_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, percent=85
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def piece_report(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece ids, and whether they decode back to the original text."""
    return verify_piece_round_trip(read_table(spark, folder, "documents"), tokenizers)


def verify_piece_round_trip(
    docs: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and whether the ids decode back to the text (empty if null)."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizers)
    return with_decoded_text(with_piece_ids(docs, model_path), model_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


def shard_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents to 40 shards by language, source and length, and read back each one's location.

    The shards have equal row counts, so adding a shard would rebalance all of them. ``grown_shard``
    is therefore null.
    """
    output_path = resolve_output_folder(spark, output)
    strategy = "rows"
    write_shards(
        read_table(spark, folder, "documents"),
        output_path,
        ["lang", "source", "n_chars"],
        shards=40,
        law=strategy,
    )
    return read_shards(spark, output_path).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit(strategy).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def chat_digests(
    conversations: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format flat conversations, and compute digests of the turns and loss-span text extracted from the output."""
    chats = format_reply_trees(
        as_reply_chains(conversations), turns_per_part=turns_per_part
    ).withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": F.array_join(
                extract_span_texts(F.col("formatted"), F.col("loss_spans")), ""
            ),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = chats.select(
        F.col("tree_id").alias("conv_id"),
        "part",
        "n_parts",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        "loss",
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    text_columns = ["turns", "loss"]
    digests = digest_parts(store_parts(parts, text_columns), "conv_id", text_columns)
    return digests.withColumnsRenamed({name: f"{name}_sha256" for name in text_columns})


def repair_digests(
    conversations: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Repair conversations, and return each one's ``repair_summary`` with a digest of its ``role:text`` lines."""
    parts = repair_conversations(conversations, rows_per_part=rows_per_part)
    lines = F.transform(
        filter_surviving_edits(F.col("edits")),
        lambda turn: F.concat_ws(":", turn["role"], turn["text"]),
    )
    derived_columns = {
        "repaired_sha256": F.array_join(lines, "\n"),
        "edits": F.transform("edits", lambda edit: edit.dropFields("text")),
    }
    stored_parts = store_parts(parts.withColumns(derived_columns), ["repaired_sha256"])
    digests = digest_parts(
        stored_parts.drop("edits"), "conv_id", ["repaired_sha256"], separator="\n"
    )
    digests = digests.withColumnRenamed("conv_id", "digested")
    return (
        repair_summary(stored_parts)
        .join(digests, F.col("conv_id").eqNullSafe(F.col("digested")))
        .drop("digested")
    )


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted quality, with a fifth of the documents ``held_out`` from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = train_quality_model(docs, labels.where(~held_out), metadata=["n_chars"])
    return with_quality_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top ten matching documents for each benchmark item."""
    return rank_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
