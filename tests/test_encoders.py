"""The hashing encoder's memory."""

import numpy as np

from textflock.functions.encoders import MOST_CACHED, HashingEncoder


def test_kept_words_are_bounded():
    # made-up words, more than a worker keeps
    encoder = HashingEncoder(16)
    first = encoder.encode(["one two three"])
    encoder.encode([" ".join(f"w{i}" for i in range(MOST_CACHED + 10_000))])
    assert len(encoder._cache) == MOST_CACHED
    late = f"w{MOST_CACHED + 5000}"
    assert np.array_equal(encoder.encode(["one two three", late]), np.vstack((first, HashingEncoder(16).encode([late]))))
