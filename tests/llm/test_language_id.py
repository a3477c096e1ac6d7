"""Tests for language identification on held-out documents and edge-case rows."""

import re

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_rows_by,
    create_corpus_df,
    generate_text,
)
from wardbook.llm import language_id
from wardbook.llm.corpus import read_table
from wardbook.llm.language_id import MAX_LANGUAGES, train_dictionaries, with_language
from wardbook.llm.queries import language_report
from wardbook.operators.sizing import create_small_dataframe

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [("fore", generate_text(i, 80)) for i in range(40)] + [
        ("back", generate_text(i, 80)[::-1]) for i in range(40)
    ]
    return create_small_dataframe(
        spark,
        [*rows, (None, "unlabelled"), ("none", None), ("none", "1234")],
        LABELLED_SCHEMA,
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    report = (
        language_report(spark, folder)
        .where("held_out")
        .join(read_table(spark, folder, "documents"), "doc_id")
    )
    outcomes = count_rows_by(
        report.withColumn("right", F.col("lang") == F.col("lang_pred")),
        "right",
        "rejected",
    )
    assert outcomes.total() > 200
    assert (
        outcomes[True, False] > 0.97 * outcomes.total() and not outcomes[False, False]
    )


def test_dictionaries_are_bounded_and_ignore_duplicates_and_row_order(labelled):
    dictionaries = train_dictionaries(labelled, excerpts=8, excerpt_length=50)
    assert set(dictionaries) == {"fore", "back"}
    assert all(
        8 * 50 <= len(content.decode()) <= 8 * 53 for content in dictionaries.values()
    )
    assert (
        train_dictionaries(
            labelled.union(labelled).repartition(5), excerpts=8, excerpt_length=50
        )
        == dictionaries
    )


def test_prediction_uses_full_text_and_rejects_low_margins(spark, labelled):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(100, 400) + generate_text(101, 2000)[::-1]),
        (2, "чужой язык и другие буквы"),
        (3, "1 + 2"),
    ]
    results = with_language(
        create_corpus_df(spark, rows, "result", "score"), train_dictionaries(labelled)
    ).collect()
    assert len(results) == len(rows) and all(
        0 <= row.score <= 1 and row.result == "result" for row in results
    )
    predictions = {row.doc_id: (row.best_language, row.language) for row in results}
    assert predictions[1] == ("back", "back") and predictions[905] == predictions[
        -(2**63)
    ] == ("fore", "fore")
    assert predictions[2][0] != "und" and predictions[2][1] == "und"
    assert {predictions[doc_id] for doc_id in (3, 900, 901, 902)} == {("und", "und")}


def test_predictions_and_margins_match_brute_force_compression(spark, labelled):
    dictionaries = train_dictionaries(labelled)
    expected = {}
    parameters = zstandard.ZstdCompressionParameters(**language_id._ZSTD_PARAMETERS)

    def get_compressed_size(text, content):
        zstd_dict = content and zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        if zstd_dict:
            zstd_dict.precompute_compress(compression_params=parameters)
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=parameters
        ).compress
        normalized = re.sub(
            r"[\t-\r]", " ", re.sub(r"[!-@\[-`{-~]", "", f" {text.lower()} ")
        ).encode()
        return sum(
            len(compress(normalized[i : i + 2048] + bytes(64)))
            for i in range(0, len(normalized), 2048)
        )

    rows = [
        (
            i,
            f"{generate_text(100 + i, 20 * i).title()}, 7\n{generate_text(200 + i, 400)[::-1]}",
        )
        for i in range(40)
    ]
    for doc_id, text in rows:
        (best_size, best_language), (second_size, _) = sorted(
            (get_compressed_size(text, content), language)
            for language, content in dictionaries.items()
        )
        expected[
            doc_id,
            best_language,
            max(min(second_size, get_compressed_size(text, None)) - best_size, 0),
        ] = 1
    result_df = with_language(create_corpus_df(spark, rows), dictionaries)
    assert (
        count_rows_by(result_df, "doc_id", "best_language", "margin_bytes") == expected
    )
    assert {best_language for _, best_language, _ in expected} == set(dictionaries)


def test_tie_is_broken_alphabetically_and_rejected(spark):
    identical_dictionaries = dict.fromkeys("ba", generate_text(1, 200).encode())
    result_df = with_language(
        create_corpus_df(spark, [(1, generate_text(1, 50))]), identical_dictionaries
    )
    assert count_rows_by(result_df, "best_language", "language") == {("a", "und"): 1}


def test_handles_empty_inputs_and_enforces_max_languages(spark):
    assert train_dictionaries(create_small_dataframe(spark, [], LABELLED_SCHEMA)) == {}
    assert count_rows_by(
        with_language(create_corpus_df(spark, [(1, "text")]), {}),
        "best_language",
        "score",
    ) == {("und", 0.0): 1}
    assert not count_rows_by(
        with_language(create_corpus_df(spark, []), {"a": b"some words"}), "language"
    )
    over_limit_df = create_small_dataframe(
        spark, [(str(i), "a") for i in range(MAX_LANGUAGES + 1)], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than"):
        train_dictionaries(over_limit_df)
    assert (
        len(train_dictionaries(over_limit_df, max_languages=2 * MAX_LANGUAGES))
        == MAX_LANGUAGES + 1
    )
