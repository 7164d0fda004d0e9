import pyarrow as pa

from meterloom.llm.batches import split_batches

TEXTS = [None, "", "a" * 5000, *["b" * 200] * 20]


def test_split_batches_preserves_texts_and_order():
    batches = list(split_batches([pa.record_batch({"text": TEXTS})], limit=1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == TEXTS
    assert max(len(batch) for batch in batches) <= 3


def test_closing_early_restores_memory_pool():
    original_backend = pa.default_memory_pool().backend_name
    batches = split_batches([pa.record_batch({"text": TEXTS})], limit=1000)
    next(batches)
    assert pa.default_memory_pool().backend_name == "system"
    batches.close()
    assert pa.default_memory_pool().backend_name == original_backend
