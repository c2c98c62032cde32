"""Token ids by way of remembered words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kestrel.llm import encoding


def test_known_words_are_looked_up_without_taking_them_apart(monkeypatch):
    # made-up words, enough texts for several slices
    texts = pa.array([f"Word{i % 7}, and more-of\tthem! {i % 5}" for i in range(200)] + [None, "", " "])
    monkeypatch.setattr(encoding, "SLICE_BYTES", 500)
    encoder, taken_apart, split = encoding.WordEncoder(encoding.default_tokenizer()), [], encoding._split
    monkeypatch.setattr(encoding, "_split", lambda word: taken_apart.append(word) or split(word))
    for _ in range(2):
        found = [ids[a:b] for _, ids, edges in encoder.encode(texts, 1) for a, b in zip(edges, edges[1:])]
        for text, ids in zip(texts.to_pylist(), found, strict=True):
            assert np.array_equal(ids, encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
    assert len(taken_apart) == len(set(taken_apart))


def test_only_words_that_return_take_up_memory():
    # made-up words; those that start with "once" stand in one text only
    texts = pa.array([f"common word{i % 3}, once{i}" for i in range(500)])
    encoder = encoding.WordEncoder(encoding.default_tokenizer())
    found = [ids[a:b].tolist() for _, ids, edges in encoder.encode(texts, 1) for a, b in zip(edges, edges[1:])]
    assert found == [encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts.to_pylist()]
    assert set(encoder.known) == {"", "common", "word0,", "word1,", "word2,"}
