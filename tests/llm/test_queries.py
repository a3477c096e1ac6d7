"""Tests for the sample corpus reports against reference SQL or values computed from the source documents."""

import hashlib
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import count_rows_by
from tests.llm.test_personal_data import REFERENCE_RULES, by_plain_rules
from tests.llm.test_quality import compute_expected_metrics
from tests.support import assert_matches_sql
from wardbook.definitions import load_definition
from wardbook.llm import queries
from wardbook.llm.corpus import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small):
    return dict(
        read_table(spark, small, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.line_dedup_report,
        queries.contamination_report,
        queries.near_duplicate_report,
        queries.search_report,
    ],
)
def test_report_matches_reference_sql(spark, data_dir, report):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(report(spark, folder), load_definition(report.__name__), folder)


def test_chat_digests_match_reference_sql(spark, small):
    digests = queries.chat_digests(read_table(spark, small, "conversations"))
    assert_matches_sql(digests, load_definition("chat_digests"), small)


def test_quality_report_matches_reference_metrics(spark, small, texts):
    report = queries.quality_report(spark, small).drop("base_failed", "kept")
    assert count_rows_by(report, "*") == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in texts.items()
    )


def test_personal_data_report_matches_reference_rules(spark, small, texts):
    report = {
        row.doc_id: row for row in queries.personal_data_report(spark, small).collect()
    }
    for doc_id, matches in zip(texts, map(by_plain_rules, texts.values())):
        spans = [f"{kind}:{start}:{end}" for start, end, kind, _ in matches]
        counts = (
            sum(match[2] == kind for match in matches) for kind in REFERENCE_RULES
        )
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(report[doc_id].spans.split(","))


def test_shard_report_includes_every_document(spark, small, texts):
    report = queries.shard_report(spark, small)
    expected = Counter(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert count_rows_by(report, "doc_id", "size", "text_crc32") == expected
    assert count_rows_by(report, "shard", "slot") == Counter(
        divmod(i, len(texts) // 40) for i in range(len(texts))
    )
