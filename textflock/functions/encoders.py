"""Text encoders as Arrow-batched column functions.

An encoder is any object with ``dim`` and ``encode(texts) -> ndarray``
(one row per text).  ``embed_column`` wraps an encoder *factory* in an
iterator ``pandas_udf``: the factory runs once per Python worker, then
whole Arrow batches are encoded per call.  A sentence-embedding model (for
example an ONNX export run with ``onnxruntime``) plugs in the same way.

The offline default is signed feature hashing: lower-case the text, split
it into maximal runs of Unicode letters and digits, and add +1 or -1 to one
of ``dim`` buckets per token, bucket and sign taken from the token's MD5
digest.  It captures shared words, not meaning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F, types as T

try:
    import regex as _re
    _TOKEN = _re.compile(r"[\p{L}\p{N}]+")
except ImportError:  # the standard module has no Unicode classes
    import re as _re
    _TOKEN = _re.compile(r"[^\W_]+")

HASH_DIM = 384
MOST_CACHED = 50_000  # tokens of a worker whose hash is kept; texts may hold any number


class HashingEncoder:
    """Signed token hashing into ``dim`` buckets (raw counts, not normalized)."""

    def __init__(self, dim: int = HASH_DIM):
        self.dim = dim
        self._cache: dict[str, tuple[int, int]] = {}

    def _slot(self, token: str) -> tuple[int, int]:
        slot = self._cache.get(token)
        if slot is None:
            digest = hashlib.md5(token.encode("utf-8")).digest()
            bucket = int.from_bytes(digest[:4], "big") % self.dim
            sign = 1 if digest[4] & 1 == 0 else -1
            slot = (bucket, sign)
            if len(self._cache) < MOST_CACHED:
                self._cache[token] = slot
        return slot

    def encode(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), self.dim))
        for i, text in enumerate(texts):
            if text is None:
                continue
            for token in _TOKEN.findall(text.lower()):
                bucket, sign = self._slot(token)
                out[i, bucket] += sign
        return out


def embed_column(text: Column, encoder_factory: Callable[[], object] = HashingEncoder,
                 normalize: bool = False, element: str = "double") -> Column:
    """Vectors for a text column; ``normalize`` divides by the norm (NULL at 0)."""
    elem = T.DoubleType() if element == "double" else T.FloatType()
    dtype = np.float64 if element == "double" else np.float32

    @F.pandas_udf(T.ArrayType(elem))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            vectors = np.asarray(encoder.encode(texts.tolist()), dtype=np.float64)
            if normalize:
                norms = np.sqrt((vectors * vectors).sum(axis=1))
                vectors /= np.where(norms == 0, 1, norms)[:, None]
                rows = [None if n == 0 else v for v, n in zip(vectors.astype(dtype, copy=False), norms)]
            else:
                rows = list(vectors.astype(dtype))
            yield pd.Series(rows)

    return _embed(text)
