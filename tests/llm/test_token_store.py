"""Test token file round trips and compare token stores with the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_rows_by,
    create_corpus_df,
    generate_text,
)
from tests.support import settings
from wardbook.llm.corpus import read_table
from wardbook.llm.direct_codes import TokenFile, pack
from wardbook.llm.queries import WORD_TOKENIZER, token_store_report
from wardbook.llm.segments import resolve_tokenizer_path
from wardbook.llm.token_store import read_token_store, read_tokens, write_token_store


class CountingReader(pa.BufferReader):
    bytes_read = 0

    def read_at(self, nbytes, offset):
        self.bytes_read += nbytes
        return super().read_at(nbytes, offset)


def pack_token_ids(token_ids):
    return pack(
        pa.array([None, 5], pa.int64()), np.array([0, 1, len(token_ids)]), token_ids
    )


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_token_file_supports_random_access(distinct):
    rng = np.random.default_rng(distinct)
    token_ids = (
        rng.permutation(
            np.r_[np.arange(distinct), rng.zipf(1.5, 3000) % distinct]
        ).astype(np.int32)
        * 30_000
    )
    reader = CountingReader(pack_token_ids(token_ids))
    token_file = TokenFile(reader)
    assert token_file.doc_ids().to_pylist() == [None, 5] and np.array_equal(
        token_file.tokens(0, len(token_ids)), token_ids
    )
    for pos in (
        0,
        511,
        512,
        513,
        len(token_ids) - 1,
        *rng.integers(len(token_ids), size=300).tolist(),
    ):
        reader.bytes_read = 0
        assert (
            token_file.tokens(pos, pos + 1).tolist() == [token_ids[pos]]
            and reader.bytes_read < 160
        )
        assert np.array_equal(
            token_file.tokens(pos // 2, pos), token_ids[pos // 2 : pos]
        )
    assert not token_file.tokens(len(token_ids), len(token_ids)).size


def test_rejects_corrupt_files_and_out_of_range_positions():
    content = pack_token_ids(np.arange(300, dtype=np.int32))
    for corrupted in (content[:-8], b"x" + content[1:], b""):
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(corrupted))
    with pytest.raises(IndexError):
        TokenFile(pa.BufferReader(content)).tokens(299, 301)


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_store_matches_reference_tokenizer_in_document_order(
    spark, tmp_path, name, by_word
):
    edge_case_text = (
        "It's é.́ don't!'s A.B,c... x  y\n\n ΑΣ. <|endoftext|>a!<|endoftext|> 12.5"
    )
    rows = [(i * 37 % 101, generate_text(i, i) + ".") for i in range(60)] + [
        (200, edge_case_text),
        *EDGE_CASE_ROWS,
    ]
    store_dir = str(tmp_path / "a store")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs_df = create_corpus_df(spark, rows, "ids", "start")
        manifest_df = write_token_store(
            docs_df,
            store_dir,
            resolve_tokenizer_path(name),
            1,
            by_word,
            tokens_per_file=500,
        )
    assert manifest_df.count() > 6
    (tmp_path / "a store" / "tokens-of-a-lost-task.dac").write_bytes(b"unfinished")

    expected, all_token_ids = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(all_token_ids), token_ids))
        all_token_ids += token_ids
    assert read_token_store(spark, store_dir).orderBy("start").collect() == expected
    assert read_tokens(spark, store_dir, 100, 10**9).tolist() == all_token_ids[100:]


def test_skewed_doc_id_is_split_across_tasks_and_sorted_by_text(
    spark, at_scale, tmp_path
):
    texts = [generate_text(i, 30) for i in range(90)]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    store_dir = str(tmp_path / "store")
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    manifest_df = write_token_store(
        create_corpus_df(spark, [(None, text) for text in texts]),
        store_dir,
        tokenizer_path,
        1,
    )
    assert max(entry.n_documents for entry in manifest_df.collect()) < 45
    stored_ids = [
        row.ids[:-1]
        for row in read_token_store(spark, store_dir).orderBy("start").collect()
    ]
    assert stored_ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in sorted(texts)
    ]


def test_empty_corpus_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        create_corpus_df(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    assert write_token_store(*args).isEmpty() and not count_rows_by(
        read_token_store(spark, args[1]), "ids"
    )
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_report_includes_token_id_checksum_per_document(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    docs = read_table(spark, input_dir, "documents").collect()
    ids_by_doc = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for row in docs
    }
    report = count_rows_by(
        token_store_report(spark, input_dir), "doc_id", "n_tokens", "ids_crc32"
    )
    assert report == {
        (doc_id, len(token_ids), zlib.crc32(token_ids)): 1
        for doc_id, token_ids in ids_by_doc.items()
    }
