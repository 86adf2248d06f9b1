"""Find licence statements in texts, whole or with parts changed.

One suffix automaton holds all known wordings, each closed by a mark that no text has.
Texts are streamed through it word by word.  Its state and a length then tell the longest
phrase of any wording that ends at each word (the text's matching statistics), in a time
that doesn't depend on how many wordings there are.

A statement counts where a match ends with it.  For a longer notice, matches of several
words are chained where they follow each other in the text and in the notice, with little
in between.  A chain that covers enough of the notice is a span of it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm.licence_texts import NOTICES, STATEMENTS
from textflock.llm.suffixes import suffix_automaton
from textflock.llm.terms import folded_words
from textflock.llm.words import slices
from textflock.session import ship_package

LEAST_MATCH = 4
LEAST_COVER = 0.75
GAP = 8


class Wordings:
    """The automaton of all statements and notices; every task holds one."""

    def __init__(self, statements: Mapping[str, str], notices: Sequence[tuple[str, str]], least_match: int):
        texts = [*statements, *(text for _, text in notices)]
        distinct, numbers, first = folded_words(pa.array(texts, pa.string()))
        self.vocabulary = {word: i + 1 for i, word in enumerate(distinct.to_pylist())}
        ids, owner, place = [], [], []
        for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            ids += [n + 1 for n in numbers[a:b].tolist()] + [-k - 1]
            owner += [k] * (b - a + 1)
            place += range(b - a + 1)
        self.follow, self.link, self.length, prefixes = suffix_automaton(ids)
        self.labels = [*statements.values(), *(label for label, _ in notices)]
        self.sizes = np.diff(first).tolist()

        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by state: where its phrases end, as notice and word
        for state, k, end in zip(prefixes, owner, place):
            while k >= len(statements) and self.length[state] >= least_match:
                ends[state].append((k, end + 1))
                state = self.link[state]
        self.ends = dict(ends)

        stated = {}
        for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if k < len(statements) and b > a:
                state = 1
                for n in numbers[a:b].tolist():
                    state = self.follow[state][n + 1]
                stated.setdefault(state, []).append((b - a, k))
        self.stated: list[tuple[tuple[int, int], ...]] = [()] * len(self.link)  # by state: statements that its phrases end with
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.stated[state] = (*self.stated[self.link[state]], *stated.get(state, ()))
        self.states_something = np.array([bool(x) for x in self.stated])

    def matches(self, words: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """After each word, the automaton's state and how many words the longest match has."""
        follow, link, length = self.follow, self.link, self.length
        states, sizes, state, size = [], [], 1, 0
        for word in words:
            while word not in follow[state] and state != 1:
                state = link[state]
                size = length[state]
            if word in follow[state]:
                state, size = follow[state][word], size + 1
            states.append(state)
            sizes.append(size)
        return np.array(states, np.int64), np.array(sizes, np.int64)

    def spans(self, found: list[tuple[int, int, int]], gap: int, least_cover: float) -> list[tuple[str, int, int, float]]:
        """Chain matches, given as last word, state and size; returns ``label, start, length, cover``."""
        chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)  # by notice: end in text and notice, covered words, start in text
        for last, state, size in found:
            for k, end in self.ends[state]:
                covered, start = size, last + 1 - size
                for before, its_end, its_cover, its_start in reversed(chains[k]):
                    if before < last + 1 - size - gap:
                        break
                    new = min(size, last + 1 - before, end - its_end)
                    if new > 0 and end - size - its_end <= gap and its_cover + new > covered:
                        covered, start = its_cover + new, its_start
                chains[k].append((last + 1, end, covered, start))
        out = []
        for k, ended in chains.items():
            taken = None
            for end, _, covered, start in sorted(ended, key=lambda c: (c[3], -c[2])):
                if covered >= least_cover * self.sizes[k] and (taken is None or start >= taken):
                    out.append((self.labels[k], start, end - start, covered / self.sizes[k]))
                    taken = end
        return sorted(out, key=lambda s: (s[1], s[2], s[0]))


def find_licences(docs: DataFrame, statements: Mapping[str, str] = STATEMENTS, notices: Sequence[tuple[str, str]] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", least_match: int = LEAST_MATCH, least_cover: float = LEAST_COVER, gap: int = GAP) -> DataFrame:
    """Where each document states a licence.

    Returns the id, ``n_words`` and ``spans``: structs of ``label``, ``start`` and ``length`` in
    words, ``cover`` and ``stated``, ordered by start.  ``stated`` marks the places of
    ``statements`` (phrase to label), which must be there word for word.  ``notices`` (label
    and text) count if matches of ``least_match`` words or more, at most ``gap`` words apart,
    cover the share ``least_cover`` of them.  Words are runs of a-z, 0-9 and characters
    outside ASCII, with A-Z folded.  A null or blank text has no words and no spans.  Each
    input row gives one row, rows with repeated or null ids too.
    """
    ship_package(docs.sparkSession)
    wordings = Wordings(statements, notices, least_match)
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("cover", pa.float64()), ("stated", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                distinct, numbers, first = folded_words(part.column("text"))
                known = np.array([wordings.vocabulary.get(w, 0) for w in distinct.to_pylist()], np.int64)
                words = np.insert(known[numbers], first[:-1], 0)  # a foreign word before each text ends the matches of the last one
                first = first + np.arange(len(first))
                states, sizes = wordings.matches(words.tolist())
                longer = np.append(sizes[1:] > sizes[:-1], False)
                used = (sizes >= least_match) & ~longer | wordings.states_something[states]
                spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
                at = np.flatnonzero(used)
                rows = np.searchsorted(first, at, "right") - 1
                cuts = np.flatnonzero(np.diff(rows, prepend=-1, append=part.num_rows))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    row = int(rows[a])
                    found = [(int(i - first[row] - 1), int(states[i]), int(sizes[i])) for i in at[a:b]]
                    some = [(wordings.labels[k], last + 1 - n, n, 1.0, True) for last, state, size in found for n, k in wordings.stated[state] if n <= size]
                    ended = [(last, state, size) for (last, state, size), i in zip(found, at[a:b]) if not longer[i] and state in wordings.ends and size >= least_match]
                    some += [(*s, False) for s in wordings.spans(ended, gap, least_cover)]
                    spans[row] = [dict(zip(("label", "start", "length", "cover", "stated"), s)) for s in sorted(some, key=lambda s: (s[1], s[2], s[0], s[4]))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(first) - 1), pa.array(spans, pa.list_(span))], ["id", "n_words", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, spans array<struct<label:string,start:long,length:long,cover:double,stated:boolean>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of short statements
    alone, ``labels`` of notices too.  ``score`` is the largest share found of any wording.
    """
    found = find_licences(spark.read.parquet(f"{root}/documents.parquet")).withColumn("base", F.filter("spans", lambda s: s.stated))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.col(f"{spans}.label"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        names("base").alias("base_labels"), names("spans").alias("labels"), F.coalesce(F.array_max("spans.cover"), F.lit(0.0)).alias("score"))
