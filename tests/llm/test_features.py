"""Features of long texts equal those of the same text read at once."""

import random

import numpy as np
import pytest

from tessera.llm import features


@pytest.mark.parametrize("stretch", [1, 7, 40])
@pytest.mark.parametrize("make", [features.word_ngrams, features.char_ngrams])
@pytest.mark.parametrize("orders", [(1, 2), (1, 3), (2,)])
def test_features_do_not_depend_on_where_a_text_is_cut(monkeypatch, make, orders, stretch):
    draw = random.Random(5)
    words = ["a", "the", "Bridge", "x!", "--", "straße", "長い", "\n", "\u00a0", "unbroken" * 8]
    texts = ["", " ", "A A A", "SHOUTED WORDS", *[" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(60)]]
    whole = [make(orders, 18)(text) for text in texts]
    monkeypatch.setattr(features, "STRETCH", stretch)
    for text, expected in zip(texts, whole, strict=True):
        assert np.array_equal(make(orders, 18)(text), expected), text
