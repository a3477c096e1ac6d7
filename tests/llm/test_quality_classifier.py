"""Tests for the factorization machine against its formula, and for the quality classifier on held-out documents."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_rows_by,
    create_corpus_df,
    generate_text,
)
from tests.support import get_physical_plan, settings
from wardbook.llm import quality_classifier
from wardbook.llm.corpus import read_table
from wardbook.llm.factorization import (
    SparseRows,
    compute_gradient,
    compute_logits,
    predict_probabilities,
)
from wardbook.llm.quality_classifier import (
    QualityModel,
    drop_low_scores,
    evaluate_thresholds,
    train_quality_model,
    with_quality_score,
)
from wardbook.llm.queries import quality_score_report
from wardbook.llm.text_features import extract_sparse_features
from wardbook.operators.sizing import create_small_dataframe

ROWS = SparseRows(
    np.array([0, 3, 4, 8]), np.array([0, 2, 5, 1, 0, 1, 3, 5]), np.linspace(-1, 2, 8)
)
PARAMETERS = np.random.default_rng(1).normal(0, 0.5, (6, 4))


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def generate_spam(seed):
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, 60).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = create_corpus_df(
        spark,
        [(i, generate_text(i, 60) if i % 3 else generate_spam(i)) for i in range(150)]
        + EDGE_CASE_ROWS,
    )
    edge_case_labels = [
        (900, 0),
        (901, 0),
        (905, 1),
        (905, 0),
        (903, None),
        (None, 1),
        (5_000, 1),
    ]
    return docs, create_labels_df(
        spark, [(i, int(i % 3 > 0)) for i in range(150)] + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, buckets=1024)


def test_sum_of_squares_logits_match_explicit_pairwise_sum():
    for start, stop, logit in zip(
        ROWS.offsets, ROWS.offsets[1:], compute_logits(PARAMETERS, ROWS)
    ):
        terms = [
            PARAMETERS[ROWS.features[i]] * ROWS.values[i] for i in range(start, stop)
        ]
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert logit == pytest.approx(sum(term[0] for term in terms) + pairwise_sum)


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def compute_log_loss(parameters):
        return -np.log(
            np.abs(1 - labels - predict_probabilities(parameters, ROWS))
        ).mean()

    features, gradient = compute_gradient(PARAMETERS, ROWS, labels)
    assert features.tolist() == [0, 1, 2, 3, 5]
    for (row, column), derivative in np.ndenumerate(gradient):
        perturbed = PARAMETERS.copy()
        perturbed[features[row], column] += 1e-6
        assert derivative == pytest.approx(
            (compute_log_loss(perturbed) - compute_log_loss(PARAMETERS)) / 1e-6,
            abs=1e-4,
        )


def test_features_use_full_text_and_are_independent_of_adjacent_rows():
    def extract_features(texts):
        rows = extract_sparse_features(
            pa.array(["skipped", *texts])[1:],
            np.zeros((len(texts), 0), np.int64),
            1 << 20,
        )
        single_rows = (rows.take(np.array([i])) for i in range(len(texts)))
        return [(row.features.tolist(), row.values.tolist()) for row in single_rows]

    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert extract_features(texts) == [extract_features([text])[0] for text in texts]
    first, second = extract_features(
        [generate_text(1, 30_000) + suffix for suffix in (" this", " that")]
    )
    assert first[0] != second[0]


def test_classifies_held_out_documents_in_sample_corpus(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    report = quality_score_report(spark, folder).cache()
    held_out_pdf = (
        report.where("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
        .toPandas()
    )
    positive_scores, negative_scores = (
        held_out_pdf.score[held_out_pdf.quality == label].to_numpy() for label in (1, 0)
    )
    assert (
        report.count() == 10_000
        and (positive_scores[:, None] > negative_scores).mean() > 0.75
    )
    assert (
        (held_out_pdf.predicted == held_out_pdf.quality).mean()
        > 0.92
        > held_out_pdf.quality.mean()
    )


def test_learns_interaction_between_word_and_metadata(spark):
    # The label is the XOR of a word and a site, which a linear model cannot represent.
    docs = create_corpus_df(
        spark,
        [(i, f"{('left', 'rite')[i % 2]} {generate_text(i, 1)}") for i in range(800)],
    )
    docs = docs.withColumn("site", F.expr("string(doc_id div 2 % 2)"))
    true_labels = {i: i % 2 ^ i // 2 % 2 for i in range(800)}
    model = train_quality_model(
        docs,
        create_labels_df(spark, list(true_labels.items())[:600]),
        metadata=["site"],
    )
    predictions = count_rows_by(
        with_quality_score(docs.where("doc_id >= 600"), model, threshold=0.5),
        "doc_id",
        "predicted",
    )
    assert sum(true_labels[doc_id] == label for doc_id, label in predictions) >= 190


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    docs = create_corpus_df(
        spark,
        [*EDGE_CASE_ROWS, (1, generate_text(777, 60)), (2, generate_spam(778))],
        "score",
        "result",
        "metadata",
    )
    scored_df = with_quality_score(docs, model)
    scores = {row.text: row.score for row in scored_df.collect()}
    assert count_rows_by(
        scored_df, "doc_id", "text", "result", "metadata"
    ) == count_rows_by(docs, "doc_id", "text", "result", "metadata")
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[generate_spam(778)] < 0.1 and scores[generate_text(777, 60)] > 0.9
    assert count_rows_by(drop_low_scores(docs, model), "text", "score") == {
        (text, "score"): count
        for (text,), count in count_rows_by(
            scored_df.where("predicted = 1"), "text"
        ).items()
    }
    assert with_quality_score(docs.limit(0), model).count() == 0
    unshuffled_df = create_small_dataframe(
        spark, EDGE_CASE_ROWS, "doc_id long, text string"
    )
    assert "Exchange" not in get_physical_plan(with_quality_score(unshuffled_df, model))


def test_sharded_training_is_invariant_to_row_order_and_duplicates(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_ENTRIES_PER_SHARD", 4_000)
    docs, labels = examples
    model = train_quality_model(docs, labels, buckets=1024, mixes=2)
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        retrained_model = train_quality_model(
            docs.union(docs).repartition(7),
            labels.repartition(2),
            buckets=1024,
            mixes=2,
        )
    assert np.array_equal(model.parameters, retrained_model.parameters)
    held_out_df = create_corpus_df(
        spark, [(1, generate_text(777, 60)), (0, generate_spam(778))]
    )
    assert count_rows_by(
        with_quality_score(held_out_df, model), "doc_id", "predicted"
    ) == {(0, 0): 1, (1, 1): 1}


def test_label_sample_is_bounded_and_empty_labels_give_neutral_scores(spark, examples):
    docs, labels = examples
    assert quality_classifier._sample_labels(labels, "quality", 20).count() == 20
    untrained_model = train_quality_model(docs, labels.limit(0), buckets=16)
    assert set(
        count_rows_by(with_quality_score(docs, untrained_model), "score", "predicted")
    ) == {(0.5, 1)}


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    QualityModel(model.parameters, ("site",)).save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.parameters, model.parameters) and loaded.metadata == (
        "site",
    )


def test_evaluate_thresholds_computes_precision_and_recall_on_labelled_rows(spark):
    scored_df = create_small_dataframe(
        spark,
        [(1, 0.1), (2, 0.25), (3, 0.3), (4, 0.6), (None, 0.6)],
        "doc_id long, score double",
    )
    labels = create_labels_df(
        spark, [(1, 0), (2, 1), (3, 0), (4, 1), (4, 1), (5, 1), (None, 0)]
    )
    expected = {
        (0.0, 5, 0.5, 1.0),
        (0.25, 4, 2 / 3, 1.0),
        (0.5, 2, 1.0, 0.5),
        (0.75, 0, None, 0.0),
    }
    assert (
        set(count_rows_by(evaluate_thresholds(scored_df, labels, steps=4), "*"))
        == expected
    )
    assert set(
        count_rows_by(evaluate_thresholds(scored_df.limit(0), labels, steps=1), "*")
    ) == {(0.0, 0, None, None)}
