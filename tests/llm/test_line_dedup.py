"""Tests for line deduplication against an in-memory reference, and for the line index's sorted runs."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    count_rows_by,
    create_corpus_df,
    generate_text,
    uses_python_workers,
)
from wardbook.llm.line_dedup import drop_repeated_lines
from wardbook.llm.line_index import LineIndex
from wardbook.operators.sizing import create_small_dataframe

COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


def compute_expected_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 9) for seed in range(40)] + ["", "short"]
    transforms = [str, str, lambda line: f" \t{line}\r", str.upper, str.capitalize]
    rows = [
        (
            i,
            "\n".join(
                rng.choice(transforms)(line) for line in rng.choices(line_pool, k=4)
            ),
        )
        for i in range(60)
    ]
    rows += [(100 + i, f"{'é' * 39}\n{'é' * 40}\n{'é' * 40}\n") for i in range(5)]
    rows += [(110 + i % 4, "f" * 40) for i in range(8)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, "\n".join(line_pool)),
        (7, "\n".join(line_pool * 500)),
    ]
    deduplicated_df = drop_repeated_lines(
        create_corpus_df(spark, rows, "finding", "text_hash", "n_lines", "a.b")
    )
    expected = Counter(
        (*row, "finding", "a.b") for row in compute_expected_line_dedup(rows)
    )
    assert count_rows_by(deduplicated_df, *COLUMNS, "finding", "`a.b`") == expected
    assert not uses_python_workers(deduplicated_df)


def test_empty_corpus_returns_no_rows(spark):
    assert not count_rows_by(drop_repeated_lines(create_corpus_df(spark, [])), *COLUMNS)


def test_incremental_load_deduplicates_against_earlier_load(spark, tmp_path):
    def ingest(doc_ids):
        docs = create_corpus_df(
            spark, [(doc_id, f"own {doc_id}\nfooter") for doc_id in doc_ids]
        )
        return count_rows_by(
            drop_repeated_lines(docs, 1, 3, 1, LineIndex(spark, str(tmp_path))),
            "doc_id",
            "text",
        )

    assert set(ingest([1, 2])) == {(1, "own 1\nfooter"), (2, "own 2\nfooter")}
    assert set(ingest([3])) == {(3, "own 3")}


def test_load_is_idempotent_after_failure_or_replay(spark, tmp_path, monkeypatch):
    rows = [(i, f"own {i}\nin all" + "\nin three" * (i % 3 == 0)) for i in range(9)]
    index = LineIndex(spark, str(tmp_path), fanout=2)
    original_write = LineIndex._write

    def ingest(documents, batches=2):
        return count_rows_by(
            drop_repeated_lines(
                create_corpus_df(spark, documents), 1, 5, batches, index
            ),
            "doc_id",
            "text",
        )

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(LineIndex, "_write", write_then_fail)
        for _ in range(2):
            with pytest.raises(RuntimeError, match="stopped on purpose"):
                ingest(rows)
    expected = Counter(
        (doc_id, text if doc_id == 8 else text.replace("\nin all", ""))
        for doc_id, text in rows
    )
    assert ingest(rows) == expected
    assert set(ingest([(10, "in three"), (11, "in three")], batches=1)) == {
        (10, ""),
        (11, ""),
    }
    assert ingest(rows[::-1], batches=3) == expected and index.runs()[-1].stop == 3


def test_index_sorts_runs_compacts_by_level_and_ignores_incomplete_runs(
    spark, tmp_path
):
    (tmp_path / "batches_0_to_9_in_3_buckets_unfinished").mkdir()
    index = LineIndex(spark, str(tmp_path), fanout=2)
    batches_per_run = []
    for batch in range(4):
        lines = [(batch, line * 7 % 31, 0) for line in range(10 + batch)]
        index.add(
            create_small_dataframe(
                spark, lines, "doc_id long, hash_high long, hash_low long"
            )
        )
        batches_per_run.append([run.stop - run.start for run in index.runs()])
    assert batches_per_run == [[1], [2], [2, 1], [4]]
    assert count_rows_by(index.entries(), "n_documents", "keeper") == {
        (4, 0): 10,
        (3, 1): 1,
        (2, 2): 1,
        (1, 3): 1,
    }
    buckets = [
        pq.read_table(file)["hash_high"].to_pylist()
        for file in Path(index.runs()[0].path).glob("*.parquet")
    ]
    assert len(buckets) == 3 and all(hashes == sorted(hashes) for hashes in buckets)
