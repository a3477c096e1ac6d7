"""Test that Python workers limit memory use when processing text and release unused memory."""

from functools import partial

import pyarrow as pa

from wardbook.llm import workers


def test_batch_is_processed_in_small_chunks_without_splitting_texts(spark):
    def measure_lengths(texts):
        sizes = [len(text) for text in texts.to_pylist()]
        return pa.array([{"own": size, "others": sum(sizes[:-1])} for size in sizes])

    lengths_udf = workers.make_text_udf(spark, measure_lengths, "own long, others long")
    result = lengths_udf.func(
        pa.array(["a" * 10_000] * 400 + [None, "b" * 5_000_000, "c"])
    )
    assert result.field("own").to_pylist() == [10_000] * 400 + [0, 5_000_000, 1]
    assert max(result.field("others").to_pylist()) < 2 << 20


def test_unused_memory_is_released_after_each_batch(spark, monkeypatch):
    calls = []

    class FakeMemoryPool:
        release_unused = staticmethod(partial(calls.append, "arrow"))

    def identity(texts):
        calls.append("work")
        return texts

    monkeypatch.setattr(pa, "default_memory_pool", FakeMemoryPool)
    monkeypatch.setattr(
        workers, "_heap_trimmer", lambda: lambda _: calls.append("heap")
    )
    assert workers.make_text_udf(spark, identity, "string").func(
        pa.array(["a"])
    ).to_pylist() == ["a"]
    assert calls == ["work", "arrow", "heap"]
