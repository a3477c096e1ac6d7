"""End-to-end pipeline tests on a corpus with a targeted case for each stage."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_rows_by,
    create_corpus_df,
    generate_text,
)
from tests.llm.test_jaccard_join import find_similar_pairs, build_shingle_sets
from wardbook.llm.corpus import read_table
from wardbook.operators.sizing import create_small_dataframe
from wardbook.sources.scratch import materialize

FOOTER = generate_text(50, 12)
QUESTION = generate_text(51, 15)


def write_inputs(spark, input_dir, docs):
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [(i, f"{generate_text(i, 80)}\n{FOOTER}") for i in range(6)]
    rows += [
        (10, generate_text(10, 30) * 4),
        (11, generate_text(11, 100)),
        (12, generate_text(11, 97)),
        (13, f"{generate_text(13, 90)} {QUESTION}"),
    ]
    rows += [
        (-1, f"{generate_text(21, 49)}\n{FOOTER}"),
        (-2, f"{generate_text(22, 50)}\n{FOOTER}"),
    ]
    rows += [(i, generate_text(20, 60)) for i in range(20, 25)]
    docs = create_corpus_df(
        spark,
        rows + EDGE_CASE_ROWS,
        "kept",
        "n_dropped",
        "row",
        "component_id",
        "items",
        "token_ids",
        "a.b",
    )
    docs = docs.withColumn("n_chars", F.length("text"))
    input_dir, expected_dtypes, id_counts, removed_by_stage = (
        write_inputs(spark, tmp_path, docs),
        docs.dtypes,
        count_rows_by(docs, "doc_id"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        assert docs.where(
            "NOT n_chars <=> length(text) OR n_dropped != 'n_dropped'"
        ).isEmpty()
        ids_with_footer = count_rows_by(
            docs.where(F.col("text").contains(FOOTER)), "doc_id"
        )
        docs = materialize(stage(spark, docs, input_dir))
        prev_id_counts, id_counts = id_counts, count_rows_by(docs, "doc_id")
        removed_by_stage[name] = Counter(
            doc_id for (doc_id,) in (prev_id_counts - id_counts).elements()
        )
    assert removed_by_stage == {
        "quality_rules": Counter([10, 900, 901, 902, 903, 904, None, 2**63 - 1]),
        "line_dedup": Counter([-1, 20, 21, 22, 23]),
        "jaccard_join": {12: 1, 905: 1},
        "decontamination": {13: 1},
        "sentencepiece": {},
    }
    assert ids_with_footer == {(5,): 1}
    assert set(count_rows_by(docs, "round_trip")) == {(True,)}


def test_empty_input_returns_no_rows(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, create_corpus_df(spark, []))
    )
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
        and encoded_df.isEmpty()
    )


def test_few_original_near_duplicate_pairs_remain_after_deduplication(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    stages = dict(corpus_pipeline.STAGES)
    docs = materialize(
        stages["quality_rules"](
            spark, read_table(spark, input_dir, "documents"), input_dir
        )
    )
    input_rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
    for name in ("line_dedup", "jaccard_join"):
        docs = materialize(stages[name](spark, docs, input_dir))
    retained_ids = {doc_id for (doc_id,) in count_rows_by(docs, "doc_id")}
    similar_pairs = find_similar_pairs(build_shingle_sets(input_rows, 5), 80)
    missed_pairs = [
        pair
        for pair in similar_pairs
        if all(input_rows[i][0] in retained_ids for i in pair)
    ]
    assert similar_pairs and len(missed_pairs) <= 0.1 * len(similar_pairs)
