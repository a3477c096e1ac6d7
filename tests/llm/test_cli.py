"""End-to-end CLI tests with Parquet input and output. The email address and chat turns are synthetic."""

import os

import pytest

from tests.llm.corpora import count_rows_by, create_corpus_df, generate_text
from wardbook.llm.cli import main
from wardbook.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from wardbook.llm.segments import resolve_tokenizer_path
from wardbook.llm.sharding import read_shards
from wardbook.llm.token_store import read_token_store
from wardbook.operators.sizing import create_small_dataframe


def run_cli(command, input_path, *options):
    output_path = input_path.with_name(command)
    main(
        [command, *map(str, ["--input", input_path, "--output", output_path, *options])]
    )
    return output_path


def test_commands_chain_from_raw_documents_to_tokens_and_shards(spark, tmp_path):
    raw_path = tmp_path / "raw"
    benchmark_path = tmp_path / "benchmark"
    footer = generate_text(9, 10)
    texts = [
        "too short",
        generate_text(1, 30),
        generate_text(1, 29),
        generate_text(3, 30),
        f"{generate_text(4, 30)} a@b.cd\n{footer}",
    ]
    texts.append(f"{generate_text(5, 30)}\n{footer}")
    create_corpus_df(spark, enumerate(texts), "lang").write.parquet(str(raw_path))
    create_small_dataframe(
        spark, [(1, generate_text(3, 12))], "item_id long, text string"
    ).write.parquet(str(benchmark_path))

    docs_path = run_cli("filter-quality", raw_path, "--min-words", 20)
    docs_path = run_cli(
        "dedup-lines",
        docs_path,
        "--min-documents",
        2,
        "--index",
        os.path.relpath(tmp_path / "line index"),
    )
    docs_path = run_cli(
        "decontaminate",
        run_cli("dedup-documents", docs_path),
        "--benchmark",
        benchmark_path,
    )
    docs_path = run_cli(
        "label-languages", run_cli("redact", docs_path), "--labelled", raw_path
    )
    docs_path = run_cli(
        "encode-pieces", docs_path, "--model", resolve_tokenizer_path(PIECE_MODEL)
    )
    shards_df = read_shards(
        spark,
        str(
            run_cli(
                "write-shards", docs_path, "--dimensions", "language", "--shards", 3
            )
        ),
    )
    assert set(
        count_rows_by(
            shards_df.where("size(token_ids) > 30"), "shard", "doc_id", "text"
        )
    ) == {
        (0, 1, texts[1]),
        (1, 4, f"{generate_text(4, 30)} [EMAIL]"),
        (2, 5, texts[5]),
    }
    tokens_path = run_cli(
        "write-tokens",
        docs_path,
        "--tokenizer",
        resolve_tokenizer_path(WORD_TOKENIZER),
        "--end-id",
        0,
    )
    assert sorted(
        (row.doc_id, row.ids[-1])
        for row in read_token_store(spark, str(tokens_path)).collect()
    ) == [(doc_id, 0) for doc_id in (1, 4, 5)]


def test_format_chats_writes_output_and_refuses_to_overwrite(spark, tmp_path, capsys):
    turns_df = create_small_dataframe(
        spark,
        [(1, 0, "user", "Hi")],
        "conv_id long, turn int, role string, text string",
    )
    turns_df.write.parquet(str(tmp_path / "turns"))
    chats_path = run_cli("format-chats", tmp_path / "turns", "--flat")
    with pytest.raises(SystemExit):
        run_cli("format-chats", tmp_path / "turns", "--flat")
    assert "choose another output folder" in capsys.readouterr().err
    assert (
        spark.read.parquet(str(chats_path)).first().formatted
        == "<|im_start|>user\nHi<|im_end|>\n"
    )


def test_trains_quality_classifier_then_filters_and_searches(spark, tmp_path):
    raw_path, labels_path, items_path = (
        tmp_path / name for name in ("raw", "labels", "items")
    )
    create_corpus_df(
        spark, [(i, generate_text(i, 30) + " $$$" * 30 * (i % 2)) for i in range(40)]
    ).write.parquet(str(raw_path))
    spark.range(30).selectExpr("id AS doc_id", "1 - id % 2 AS good").write.parquet(
        str(labels_path)
    )
    create_small_dataframe(
        spark,
        [(1, f"{generate_text(36, 5)} {generate_text(37, 9)}")],
        "item_id long, text string",
    ).write.parquet(str(items_path))
    model_path = run_cli(
        "train-quality", raw_path, "--labels", labels_path, "--label", "good"
    )
    results_path = run_cli(
        "search",
        run_cli("score-quality", raw_path, "--model", model_path, "--drop"),
        "--items",
        items_path,
        "--top",
        1,
    )
    assert count_rows_by(spark.read.parquet(str(results_path)), "doc_id") == {(36,): 1}


def test_repair_chats_inserts_missing_user_turn(spark, tmp_path):
    turns_df = create_small_dataframe(
        spark,
        [(1, 4, "assistant", "Hi.")],
        "conv_id long, turn int, role string, text string",
    )
    turns_df.write.parquet(str(tmp_path / "turns"))
    repaired_df = spark.read.parquet(str(run_cli("repair-chats", tmp_path / "turns")))
    assert set(count_rows_by(repaired_df, "*")) == {
        (1, 0, "user", "", "I"),
        (1, 1, "assistant", "Hi.", "K"),
    }
