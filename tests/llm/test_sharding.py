"""Property tests for the Hilbert curve and round-trip tests for sharding."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, count_rows_by, create_corpus_df
from tests.support import settings
from wardbook.llm import sharding
from wardbook.llm.hilbert import hilbert_index
from wardbook.llm.sharding import read_shards, row_size, with_shards, write_shards
from wardbook.operators.sizing import create_small_dataframe


def create_docs_df(spark, num_rows):
    rng = random.Random(4)
    sources = [None, *"abcdefgh", *"h" * 4]
    rows = [
        (i, "é" * rng.randint(0, 50), rng.choice(sources), rng.randint(0, 999))
        for i in range(num_rows)
    ]
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string, year int"
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    coords = [F.shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)]
    curve = sorted(
        spark.range(2 ** (dimensions * bits))
        .select(hilbert_index(coords, bits), *coords)
        .collect()
    )
    assert [point[0] for point in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(curve)
    )
    assert (
        len(
            {
                (point[0] >> dimensions, *(coord >> 1 for coord in point[1:]))
                for point in curve
            }
        )
        == len(curve) >> dimensions
    )


def test_shards_are_balanced_in_hilbert_order_and_filters_prune_files(spark, tmp_path):
    docs_df = create_docs_df(spark, 1003)
    output_dir = str(tmp_path)
    with settings(
        spark,
        {
            "spark.sql.files.maxRecordsPerFile": "20",
            "spark.sql.parquet.compression.codec": "gzip",
        },
    ):
        num_files = write_shards(
            docs_df, output_dir, ["source", "year"], shards=16, bits=4
        ).count()
    stored_rows = read_shards(spark, output_dir).orderBy("shard", "slot").collect()
    assert sorted(row[:4] for row in stored_rows) == docs_df.collect()
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row.curve_index, row.doc_id)
    )
    shard_sizes = Counter(row.shard for row in stored_rows)
    assert list(shard_sizes) == list(range(16)) and set(shard_sizes.values()) == {
        62,
        63,
    }
    assert [row.slot for row in stored_rows] == [
        slot for size in shard_sizes.values() for slot in range(size)
    ]

    for column, low, high in (("source", "b", "b"), ("year", 100, 199)):
        filtered_df = read_shards(spark, output_dir, {column: (low, high)})
        assert sorted(filtered_df.collect()) == sorted(
            row for row in stored_rows if row[column] and low <= row[column] <= high
        )
        assert (
            sum("/data/" in file for file in filtered_df.inputFiles()) < 0.4 * num_files
        )
    assert read_shards(spark, output_dir, {"year": (2000, 3000)}).isEmpty()


def test_ten_thousand_shards_match_reference_implementation(spark):
    docs_df = create_docs_df(spark, 25_003)
    num_shards = 10_000
    rows = docs_df.collect()
    coords = [F.shiftright("id", 4), F.col("id") % 16]
    index_by_cell = {
        (x, y): index
        for x, y, index in spark.range(256)
        .select(*coords, hilbert_index(coords, 4))
        .collect()
    }

    def quantize(values):
        sorted_values = sorted(values)
        return [
            bisect_left(sorted_values, value) * 16 // len(values) for value in values
        ]

    cells = zip(
        quantize([row.source or "" for row in rows]),
        quantize([row.year for row in rows]),
    )
    sorted_keys = sorted(
        (index_by_cell[cell], row.doc_id) for cell, row in zip(cells, rows)
    )
    expected = Counter(
        (*key, rank * num_shards // len(rows)) for rank, key in enumerate(sorted_keys)
    )
    assert (
        count_rows_by(
            with_shards(docs_df, ["source", "year"], num_shards, bits=4),
            "curve_index",
            "doc_id",
            "shard",
        )
        == expected
    )


def test_max_range_bytes_limits_output_size_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_RANGE_BYTES", 5_000)
    docs_df = create_docs_df(spark, 600).withColumn(
        "text", F.expr("repeat('x', if(year > 900, 984, 4))")
    )
    write_shards(docs_df, str(tmp_path), ["year"], shards=2)
    file_sizes_df = (
        spark.read.parquet(str(tmp_path / "data"))
        .groupBy("_metadata.file_name")
        .agg(F.sum(row_size()))
    )
    assert max(size for _, size in file_sizes_df.collect()) <= 6_000


def test_shards_are_balanced_by_bytes_when_metadata_is_constant(spark):
    sharded_df = with_shards(
        create_docs_df(spark, 500).withColumn("year", F.lit(1)),
        ["year"],
        7,
        law="bytes",
    )
    shard_sizes = [
        size for _, size in sharded_df.groupBy("shard").agg(F.sum(row_size())).collect()
    ]
    assert len(shard_sizes) == 7 and all(
        abs(size - sum(shard_sizes) / 7) <= 116 for size in shard_sizes
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_and_empty_tables_round_trip(spark, tmp_path, rows):
    docs_df = create_corpus_df(
        spark, rows, "shard", "slot", "key", "_metadata", "source_file"
    ).withColumn("size", F.length("text"))
    write_shards(docs_df, str(tmp_path), ["size", "key"], shards=40)
    stored_df = read_shards(spark, str(tmp_path))
    assert count_rows_by(stored_df, "doc_id", "text", "_metadata") == Counter(
        (*row, "_metadata") for row in rows
    )
    assert len(count_rows_by(stored_df, "shard", "slot")) == len(rows)


def test_shards_stay_balanced_when_half_the_rows_are_identical(
    spark, either_plan, tmp_path
):
    rows = [(i // 3, "copied") for i in range(100)] + [(None, None)] * 103
    docs_df = create_corpus_df(
        spark, rows, "shard", "row", "key", "each", "part"
    ).withColumn("year", F.col("doc_id") % 5)
    write_shards(docs_df, str(tmp_path), ["year"], shards=10)
    stored_df = read_shards(spark, str(tmp_path))
    shard_sizes = count_rows_by(stored_df, "shard")
    assert sorted(shard_sizes.values()) == [20] * 7 + [21] * 3
    assert set(count_rows_by(stored_df, "shard", "slot")) == {
        (*shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    assert count_rows_by(stored_df, "doc_id", "text", "row", "part") == Counter(
        (*row, "row", "part") for row in rows
    )
