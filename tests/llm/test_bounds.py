"""Test the helpers that limit per-task memory usage."""

from types import SimpleNamespace

import pyarrow as pa

from boretrace.llm.bounds import split_batches_by_bytes


def test_releases_unused_memory_after_each_slice(monkeypatch):
    events = []
    batch = pa.record_batch({"text": ["ab", "cd", "efgh"]})
    pool = SimpleNamespace(release_unused=lambda: events.append("released"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    for batch_slice in split_batches_by_bytes([batch], "text", 4):
        events.append(batch_slice["text"].to_pylist())
    assert events == [["ab", "cd"], "released", ["efgh"], "released"]
