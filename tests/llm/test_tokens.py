"""The word memory of the tokenizer, on made-up words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from pressroom.llm import tokens
from pressroom.llm.jobs import tokenizer_file


@pytest.mark.parametrize("name, spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_a_full_memory_keeps_frequent_words_and_right_ids(monkeypatch, name, spaced):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 40)
    encoder = tokens.WordTokenizer(tokenizer_file(name), spaced)
    rng = np.random.default_rng(2)
    for _ in range(30):
        texts = [" ".join(["often", *(f"w{i}" for i in rng.integers(0, 500, rng.integers(0, 12))), "often"]) for _ in range(5)]
        ids, starts = encoder.encode(pa.array(texts))
        for text, a, b in zip(texts, starts, starts[1:]):
            assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert any("often" in word for word in encoder.known)
    assert len(encoder.known) < 120
