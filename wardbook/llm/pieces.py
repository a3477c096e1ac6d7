"""SentencePiece encoding and decoding of a corpus. Both work row by row, without a shuffle."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.piece_model import PieceModel
from wardbook.llm.workers import prepare_workers, release_memory, make_text_udf


def with_piece_ids(docs: DataFrame, model: Path | str) -> DataFrame:
    """Add ``token_ids``: the full ``text`` encoded by streaming Viterbi search with a unigram or BPE ``model``.

    No BOS or EOS token is added, and control strings such as ``</s>`` are treated as plain text. A null
    or empty text has no tokens. Reads only ``text``, so document ids and duplicates have no effect. An
    empty corpus returns no rows, and an existing ``token_ids`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _load_model(broadcast_model.value).encode(texts),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def with_decoded_text(docs: DataFrame, model: Path | str) -> DataFrame:
    """Add ``decoded``: the text decoded from ``token_ids``, or null if ``token_ids`` is null.

    The result is the original text after model normalisation, with any literal U+2581 replaced by a space.
    Control ids decode to an empty string, and null or out-of-vocabulary ids to the unknown-token marker.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def decode(ids: pa.Array) -> pa.Array:
        texts = _load_model(broadcast_model.value).decode(ids)
        release_memory()
        return texts

    return docs.withColumn("decoded", F.arrow_udf(decode, "string")("token_ids"))


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> PieceModel:
    return PieceModel(content)
