"""Folded words of text columns, each distinct word held once.

Words are runs of a-z, 0-9 and characters outside ASCII; A-Z are folded first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, the number of each word in the texts, and where each row's words begin.

    A null text has no words.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(column.fill_null("")), BETWEEN_WORDS)
    words = pc.list_flatten(lists).dictionary_encode()
    numbers, distinct = words.indices.to_numpy(), words.dictionary
    first = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
    blank = pc.index(distinct, "").as_py()  # before a leading mark and after a closing one
    if blank >= 0:
        real = numbers != blank
        first = np.append(0, np.cumsum(real))[first]
        numbers = numbers[real]
    return distinct, numbers, first
