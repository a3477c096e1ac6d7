"""Command-line interface: each command applies one operator to a Parquet table and writes to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardbook.llm.chat import format_reply_trees
from wardbook.llm.conversation_repair import (
    repair_conversations,
    repair_summary,
    repaired_turns,
)
from wardbook.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated_documents,
)
from wardbook.llm.jaccard_join import drop_near_duplicates
from wardbook.llm.language_id import train_dictionaries, with_language
from wardbook.llm.lexical_search import rank_documents
from wardbook.llm.line_dedup import drop_repeated_lines
from wardbook.llm.line_index import LineIndex
from wardbook.llm.personal_data import redact_personal_data
from wardbook.llm.pieces import with_piece_ids
from wardbook.llm.quality import QualityRules, drop_low_quality
from wardbook.llm.quality_classifier import (
    QualityModel,
    drop_low_scores,
    evaluate_thresholds,
    train_quality_model,
    with_quality_score,
)
from wardbook.llm.reply_trees import as_reply_chains
from wardbook.llm.sharding import write_shards
from wardbook.llm.token_store import write_token_store
from wardbook.session import build_session
from wardbook.sources.files import exists


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Omitted options fall back to the operator's defaults."""
    parser = _build_parser()
    options = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    operator, input_path, output = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = SparkSession.getActiveSession() or build_session()
    if exists(spark, output):
        parser.error(f"{output} exists; choose another output folder")
    try:
        # These operators write their own output. All others return a DataFrame.
        if operator in (write_shards, write_token_store, _train_quality):
            operator(spark.read.parquet(input_path), output, **options)
        else:
            operator(spark.read.parquet(input_path), **options).write.parquet(output)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _filter_quality(docs: DataFrame, **limits: int) -> DataFrame:
    return drop_low_quality(docs, QualityRules(**limits))


def _dedup_lines(docs: DataFrame, index: str | None = None, **limits: int) -> DataFrame:
    return drop_repeated_lines(
        docs, index=LineIndex(docs.sparkSession, index) if index else None, **limits
    )


def _decontaminate(
    docs: DataFrame, benchmark: str, cut: bool, **options: int
) -> DataFrame:
    operator = cut_contaminated_spans if cut else drop_contaminated_documents
    return operator(docs, docs.sparkSession.read.parquet(benchmark), **options)


def _label_languages(docs: DataFrame, labelled: str, **limits: float) -> DataFrame:
    return with_language(
        docs, train_dictionaries(docs.sparkSession.read.parquet(labelled)), **limits
    )


def _format_chats(messages: DataFrame, flat: bool, **options: int) -> DataFrame:
    return format_reply_trees(
        as_reply_chains(messages) if flat else messages, **options
    )


def _repair_chats(turns: DataFrame, summary: bool) -> DataFrame:
    return (repair_summary if summary else repaired_turns)(repair_conversations(turns))


def _train_quality(
    docs: DataFrame, output: str, labels: str, **options: object
) -> None:
    train_quality_model(docs, docs.sparkSession.read.parquet(labels), **options).save(
        docs.sparkSession, output
    )


def _score_quality(
    docs: DataFrame, model: str, drop: bool, **limits: float
) -> DataFrame:
    operator = drop_low_scores if drop else with_quality_score
    return operator(docs, QualityModel.load(docs.sparkSession, model), **limits)


def _tune_quality(scored: DataFrame, labels: str, **options: object) -> DataFrame:
    return evaluate_thresholds(
        scored, scored.sparkSession.read.parquet(labels), **options
    )


def _search(docs: DataFrame, items: str, **options: int) -> DataFrame:
    return rank_documents(docs, docs.sparkSession.read.parquet(items), **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m wardbook.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, operator: Callable, description: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("--input", required=True, help="a Parquet table")
        subparser.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        return subparser.add_argument

    add_option = add_command(
        "filter-quality",
        _filter_quality,
        "drop documents that are too short or repeat themselves",
    )
    add_option("--min-words", type=int, help="the least length")
    add_option(
        "--max-covered-percent",
        type=int,
        help="the greatest share of words in repeated passages",
    )
    add_option("--max-repeat-words", type=int, help="the longest repeat allowed")

    add_option = add_command(
        "dedup-lines", _dedup_lines, "take out lines that many documents share"
    )
    add_option("--min-length", type=int, help="shorter lines always stay")
    add_option("--min-documents", type=int, help="lines in fewer documents always stay")
    add_option(
        "--index", help="a folder that remembers the lines of earlier deliveries"
    )

    add_option = add_command(
        "dedup-documents",
        drop_near_duplicates,
        "keep one document of each group of near duplicates",
    )
    add_option("--shingle-words", type=int, help="the words in a shingle")
    add_option(
        "--percent",
        type=int,
        help="the Jaccard similarity from which two documents link",
    )

    add_option = add_command(
        "decontaminate", _decontaminate, "drop documents that quote a benchmark"
    )
    add_option(
        "--benchmark", required=True, help="a Parquet table with item_id and text"
    )
    add_option("--window", type=int, help="the words in a quotation")
    add_option(
        "--cut",
        action="store_true",
        help="cut the quotations out and keep the documents",
    )

    add_option = add_command(
        "redact", redact_personal_data, "replace personal data by marks"
    )
    add_option(
        "--min-score", type=float, help="the score, 0 to 1, from which a find counts"
    )

    add_option = add_command(
        "label-languages", _label_languages, "add each document's language"
    )
    add_option(
        "--labelled",
        required=True,
        help="a Parquet table with text and lang to learn from",
    )
    add_option(
        "--min-score",
        type=float,
        help="the margin, 0 to 1, below which the language is undetermined",
    )

    add_option = add_command(
        "encode-pieces", with_piece_ids, "add each document's SentencePiece ids"
    )
    add_option("--model", required=True, help="a .model file")

    add_option = add_command(
        "write-tokens", write_token_store, "write token files with random access"
    )
    add_option("--tokenizer", required=True, help="a file of the tokenizers library")
    add_option(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )

    add_option = add_command(
        "write-shards", write_shards, "write shards that filters on metadata can skip"
    )
    add_option("--dimensions", nargs="+", required=True, help="the metadata columns")
    add_option("--shards", type=int, required=True, help="how many")
    add_option(
        "--law", choices=["rows", "bytes"], help="what all shards have equally much of"
    )

    add_option = add_command(
        "format-chats",
        _format_chats,
        "format the best branches of reply trees, with loss masks",
    )
    add_option("--per-tree", type=int, help="how many branches of each tree")
    add_option(
        "--flat", action="store_true", help="the input has conv_id, turn, role and text"
    )

    add_option = add_command(
        "repair-chats",
        _repair_chats,
        "make the turns of conversations alternate, by the cheapest edits",
    )
    add_option(
        "--summary",
        action="store_true",
        help="write each conversation's faults and edits instead of its turns",
    )

    add_option = add_command(
        "train-quality",
        _train_quality,
        "fit a quality classifier to labelled documents",
    )
    add_option(
        "--labels",
        required=True,
        help="a Parquet table with doc_id and a label of 0 or 1",
    )
    add_option("--label", help="the label's column (default: quality)")
    add_option(
        "--metadata", nargs="+", help="further columns of the documents to learn from"
    )
    add_option("--max-examples", type=int, help="the size of the sample to learn from")

    add_option = add_command(
        "score-quality", _score_quality, "add each document's learned quality"
    )
    add_option("--model", required=True, help="the output of train-quality")
    add_option(
        "--threshold",
        type=float,
        help="the score, 0 to 1, from which a document is good",
    )
    add_option(
        "--drop", action="store_true", help="keep only the good documents, unchanged"
    )

    add_option = add_command(
        "tune-quality",
        _tune_quality,
        "show what each threshold would keep of scored documents",
    )
    add_option(
        "--labels",
        required=True,
        help="a Parquet table with doc_id and held-out labels",
    )
    add_option("--label", help="the label's column (default: quality)")

    add_option = add_command(
        "search", _search, "rank the documents for each of many queries"
    )
    add_option("--items", required=True, help="a Parquet table with item_id and text")
    add_option("--top", type=int, help="how many documents per item")
    return parser
