"""A sentence encoder that needs no download, for :func:`flowlens.operators.sentiment.embed_with`."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np


def ngram_encoder(dim: int = 96, sizes: tuple[int, ...] = (1, 2, 3)) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """Texts as unit-length sums of a fixed random direction for each of their character n-grams.

    Texts with much wording in common get near vectors, whatever their language; meaning is not known.
    Put a pretrained model in its place for that: anything that turns a batch of texts into vectors fits.
    """

    def make() -> Callable[[np.ndarray], np.ndarray]:
        @lru_cache(maxsize=1 << 16)
        def direction(gram: str) -> np.ndarray:
            return np.random.default_rng(zlib.crc32(gram.encode())).standard_normal(dim)

        def encode(texts: np.ndarray) -> np.ndarray:
            vectors = np.zeros((len(texts), dim))
            for row, text in enumerate(texts):
                for size in sizes:
                    for i in range(len(text) - size + 1):
                        vectors[row] += direction(text[i : i + size])
            return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)

        return encode

    return make
