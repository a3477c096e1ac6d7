"""A factorisation machine classifier that learns document quality from labelled examples.

The model is trained by iterative parameter mixing (McDonald, Hall and Mann, 2010): every task starts from
the same parameters and trains on its own shard of the examples, and Spark averages the results. The shards
are materialized once, so each round shuffles only parameters. Scoring is a single pass over the corpus with
no shuffle. Only the fixed-size parameter array and the ids of the bounded sample are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardbook.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    get_unused_column_name,
    with_derived_columns,
)
from wardbook.llm.factorization import (
    SparseRows,
    train_adagrad,
    initialize_parameters,
    predict_probabilities,
)
from wardbook.llm.text_features import HASHED_FEATURE_OFFSET, extract_sparse_features
from wardbook.llm.workers import to_list_array, iter_chunk_slices, prepare_workers
from wardbook.operators.joins import join_dimension
from wardbook.session import default_settings
from wardbook.sources.scratch import materialize, materialize_with_metrics

MAX_EXAMPLES = 50_000
THRESHOLD = 0.3

_ENTRIES_PER_SHARD = 1_000_000
_STEPS_PER_ROUND = 100
_PARAMETERS_PER_ROW = 1 << 16


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained model: a weight and latent factors per feature, plus the ``metadata`` columns required for scoring."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table to a new folder."""
        num_features, width = self.parameters.shape
        rows = to_list_array(
            self.parameters.ravel(), np.arange(num_features + 1) * width
        )
        model_df = spark.createDataFrame(
            pa.table({"feature": np.arange(num_features), "parameters": rows})
        )
        model_df.withColumn(
            "metadata", F.lit(list(self.metadata)).cast("array<string>")
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("feature")
        parameters = (
            table["parameters"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        return cls(parameters, tuple(table["metadata"][0].as_py()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    *,
    rank: int = 8,
    buckets: int = 1 << 16,
    mixes: int = 3,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Training uses the full texts of at most ``max_examples`` labelled ids, sampled by hash. Words and the
    values of the ``metadata`` columns are hashed into the same ``buckets`` features, with numeric values
    binned by order of magnitude. The model does not depend on row order.

    Null ids and labels are ignored, and multiple labels for one id are averaged. Null text is treated as
    empty, and rows are deduplicated. With no training examples, the model scores every text 0.5.
    """
    if min(rank, buckets, mixes, max_examples) < 1:
        raise ValueError("rank, buckets, mixes and max_examples must be positive")
    sampled_labels = F.broadcast(_sample_labels(labels, label, max_examples))
    labelled_docs = docs.select(
        "doc_id", "text", _hash_metadata(docs, metadata).alias("metadata")
    ).join(sampled_labels, "doc_id")
    feature_udf = _make_feature_udf(
        docs.sparkSession,
        buckets,
        _pack_sparse_rows,
        "features array<int>, values array<float>",
    )
    deduplicated = labelled_docs.withColumn(
        "key", F.xxhash64("doc_id", "text", "metadata")
    ).dropDuplicates(["key"])
    feature_rows = deduplicated.select(
        "key", "label", feature_udf("text", "metadata").alias("row")
    ).select("key", "label", "row.*")
    parameters = initialize_parameters(HASHED_FEATURE_OFFSET + buckets, rank)
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        examples, metrics = materialize_with_metrics(
            feature_rows, entries=F.sum(F.size("features"))
        )
        if not metrics["entries"]:
            return QualityModel(np.zeros_like(parameters), tuple(metadata))
        shards = materialize(
            _shard_examples(
                examples, math.ceil(metrics["entries"] / _ENTRIES_PER_SHARD)
            )
        )
        for seed in range(mixes):
            parameters = _train_and_average_shards(shards, parameters, seed)
    return QualityModel(parameters, tuple(metadata))


def with_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the model's probability of label 1, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Texts are never truncated. A score depends only on the row's text and the model's metadata columns, so
    duplicate rows get the same score. Null text is treated as empty and null metadata as a distinct value.
    Empty input returns no rows, and existing columns with the same name as an output column are overwritten.
    """

    def build_output_columns(score: Column) -> dict[str, Column]:
        return {"score": score, "predicted": (score >= threshold).cast("int")}

    return with_derived_columns(
        docs, _score_documents(docs, model), build_output_columns
    )


def drop_low_scores(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which ``with_quality_score`` predicts 1, unchanged."""
    score_column = get_unused_column_name(docs, "score")
    return (
        docs.withColumn(score_column, _score_documents(docs, model))
        .where(F.col(score_column) >= threshold)
        .drop(score_column)
    )


def evaluate_thresholds(
    scored: DataFrame, labels: DataFrame, label: str = "quality", steps: int = 20
) -> DataFrame:
    """Evaluate the output of ``with_quality_score`` at ``steps`` evenly spaced values of ``threshold``, starting at 0.

    ``kept`` counts all rows scoring at or above the threshold. ``precision`` and ``recall`` use only labelled
    rows and are null when undefined. ``labels`` should be a held-out set, and is aggregated as in training.
    """
    scores_with_labels = join_dimension(
        scored.select("doc_id", "score"),
        _mean_labels(labels, label),
        "doc_id",
        spread_by="score",
    )

    def build_threshold_metrics(threshold: float) -> Column:
        is_kept = F.col("score") >= threshold
        kept_label = F.when(is_kept, F.col("label"))
        recall = F.try_divide(F.coalesce(F.sum(kept_label), F.lit(0)), F.sum("label"))
        return F.struct(
            F.lit(threshold), F.count_if(is_kept), F.avg(kept_label), recall
        )

    metrics = scores_with_labels.agg(
        F.array(
            *(build_threshold_metrics(step / steps) for step in range(steps))
        ).alias("outcomes")
    )
    return metrics.select(F.inline("outcomes")).toDF(
        "threshold", "kept", "precision", "recall"
    )


def _score_documents(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_parameters = docs.sparkSession.sparkContext.broadcast(model.parameters)

    def score_rows(rows: SparseRows) -> pa.Array:
        return pa.array(predict_probabilities(broadcast_parameters.value, rows))

    score_udf = _make_feature_udf(
        docs.sparkSession,
        len(model.parameters) - HASHED_FEATURE_OFFSET,
        score_rows,
        "double",
    )
    return score_udf("text", _hash_metadata(docs, model.metadata))


def _mean_labels(labels: DataFrame, label: str) -> DataFrame:
    non_null_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))


def _sample_labels(labels: DataFrame, label: str, size: int) -> DataFrame:
    """Return the ``size`` labelled ids with the lowest hashes."""
    mean_labels, metrics = materialize_with_metrics(
        _mean_labels(labels, label), ids=F.count("*")
    )
    # Prefilter by hash so the single task that applies the limit receives only about twice the sample size.
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**53))
    candidates = mean_labels.where(
        id_hash / 2**53 < (2 * size + 100) / max(metrics["ids"], 1)
    )
    return materialize(candidates.orderBy(id_hash, "doc_id").limit(size))


def _hash_metadata(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.col(name).cast("string")
        value = F.col(name).cast("double")
        return (F.signum(value) * F.rint(F.log2(1 + F.abs(value)))).cast("string")

    return F.array(
        *(F.xxhash64(F.lit(name), to_category(name)) for name in column_names)
    ).cast("array<long>")


def _make_feature_udf(
    spark: SparkSession,
    buckets: int,
    compute: Callable[[SparseRows], pa.Array],
    result_type: str,
) -> Callable[..., Column]:
    """Build an Arrow UDF that extracts features from text and metadata hashes and passes them to ``compute`` in chunks."""
    prepare_workers(spark)

    def process_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        hashes = metadata.flatten().to_numpy().reshape(len(texts), -1)
        feature_chunks = (
            extract_sparse_features(texts[chunk].fill_null(""), hashes[chunk], buckets)
            for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(list(map(compute, feature_chunks)))

    return F.arrow_udf(process_batch, result_type)


def _pack_sparse_rows(rows: SparseRows) -> pa.StructArray:
    list_arrays = [
        to_list_array(rows.features, rows.offsets),
        to_list_array(rows.values, rows.offsets),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _shard_examples(examples: DataFrame, count: int) -> DataFrame:
    """Pack the examples into one row per ``shard``, sorted by key within each shard."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        labels, features, values = (
            shard[name].combine_chunks() for name in ("label", "features", "values")
        )
        arrays = {
            "labels": labels,
            "offsets": features.offsets,
            "features": features.values,
            "values": values.values,
        }
        list_arrays = {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
        return pa.table({"shard": shard["shard"][:1], **list_arrays})

    schema = "shard int, labels array<double>, offsets array<int>, features array<int>, values array<float>"
    partitioned = examples.withColumn(
        "shard", F.pmod("key", F.lit(count)).cast("int")
    ).repartitionById(count, "shard")
    return partitioned.groupBy("shard").applyInArrow(pack_shard, schema)


def _train_and_average_shards(
    shards: DataFrame, parameters: np.ndarray, seed: int
) -> np.ndarray:
    """Train on each shard starting from ``parameters``, and average the results weighted by example count."""
    broadcast_parameters = shards.sparkSession.sparkContext.broadcast(parameters)
    block_offsets = np.append(
        np.arange(0, parameters.size, _PARAMETERS_PER_ROW), parameters.size
    )

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            labels, *sparse_arrays = (
                shard[name].values.to_numpy()
                for name in ("labels", "offsets", "features", "values")
            )
            updated_parameters = train_adagrad(
                broadcast_parameters.value,
                SparseRows(*sparse_arrays),
                labels,
                _STEPS_PER_ROUND,
                seed,
            )
            shard_info = {"shard": shard["shard"].as_py(), "examples": len(labels)}
            columns = {
                name: np.full(len(block_offsets) - 1, value)
                for name, value in shard_info.items()
            }
            yield pa.record_batch(
                {
                    "start": block_offsets[:-1],
                    "values": to_list_array(updated_parameters.ravel(), block_offsets),
                    **columns,
                }
            )

    def average_blocks(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("shard")
        values = (
            blocks["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(blocks), -1)
        )
        mean = np.average(values, axis=0, weights=blocks["examples"].to_numpy()).astype(
            np.float32
        )
        return pa.table(
            {
                "start": blocks["start"][:1],
                "values": to_list_array(mean, np.array([0, len(mean)])),
            }
        )

    averaged = (
        shards.mapInArrow(
            train_shards, "start long, values array<float>, shard long, examples long"
        )
        .groupBy("start")
        .applyInArrow(average_blocks, "start long, values array<float>")
        .toArrow()
    )
    broadcast_parameters.unpersist()
    return (
        averaged.sort_by("start")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(parameters.shape)
    )
