"""Find stretches of text that repeat themselves back to back, and fold them to one copy.

A run is a stretch of consecutive words in which words one period apart are equal, at
least twice the period long, and as long as it can be.  Menus printed several times,
stuck generators and padded pages look like this.

A suffix automaton of the words holds every phrase of a text.  Its states form a tree by
suffix; the path from a state to the root holds all phrases that end at one word.  Words
are then read in order.  Each marks its path with its own position, as the latest place
where those phrases end, and so splits it into segments by the place marked before.  A
link-cut forest finds these segments in few steps.  If a segment's longest phrase is at
least as long as the distance to its place before, that phrase follows itself directly:
a square, which is then extended to a run.  The latest place is the nearest, so the
distance is the run's smallest period.

Only stretches that can hold a run go to the automaton.  A run of ``least`` words or
more repeats each of its phrases of half that length inside itself, so every one of
its words lies in a phrase that its stretch repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textflock.llm import words as W
from textflock.llm.suffixes import suffix_automaton
from textflock.session import ship_package

LEAST = 12


class LatestPlaces:
    """The latest place of every state of a suffix tree, kept for whole paths at once.

    States that were marked together form a path, held as a splay tree with the states
    nearer to the root on the left.  The tree's top carries the path's place.
    """

    def __init__(self, parents: list[int]):
        self.up = parents[:]
        self.left, self.right, self.place = ([0] * len(parents) for _ in range(3))

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g

    def _to_top(self, x: int) -> None:
        up, left, right, top = self.up, self.left, self.right, x
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = top = up[p]
            if g and (left[g] == p or right[g] == p):
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            else:
                top = p
            self._rotate(x)
        self.place[x] = self.place[top]

    def mark(self, state: int, place: int) -> list[tuple[int, int]]:
        """Mark the path from ``state`` to the root.

        Returns the lowest state and the place before of each segment that had one.
        """
        found, below = [], 0
        while state:
            self._to_top(state)
            before = self.place[state]
            if before:
                found.append((state, before))
            self.place[self.right[state]] = before  # the rest of that path keeps its place
            self.right[state] = below
            below, state = state, self.up[state]
        self.place[below] = place
        return found


def find_runs(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of ``least`` words or more, in that order."""
    numbers: dict = {}
    ids = [numbers.setdefault(w, len(numbers)) for w in words]
    _, link, length, prefixes = suffix_automaton(ids)
    latest, known, runs = LatestPlaces(link), {}, []
    for i, state in enumerate(prefixes):
        for lowest, before in latest.mark(state, i + 1):
            period = i + 1 - before
            if period > length[lowest] or known.get(period, 0) > i:
                continue
            end = i + 1
            while end < len(ids) and ids[end] == ids[end - period]:
                end += 1
            start = i - 2 * period + 1
            while start and ids[start - 1] == ids[start - 1 + period]:
                start -= 1
            known[period] = end
            if end - start >= least:
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeating_stretches(hashes: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """Begin and end of the stretches of words that may hold runs, as two columns.

    ``first`` holds the number of the first word of each row.  Every word of a stretch is
    in a phrase of half of ``least`` words that the stretch holds twice.
    """
    size = -(-least // 2)
    phrases = W.run_hashes(hashes, size)
    part = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, _ = W.run_starts(first, size)
    while True:
        keys = W.mix(phrases[at] + part[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        if again.all():
            break
        at = at[again]
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
        covered = np.cumsum(change)[:-1] > 0
        new = covered.copy()
        new[1:] &= ~covered[:-1] | (part[1:] != part[:-1])
        part = np.where(covered, np.cumsum(new), 0)
    if not len(at):
        return np.empty((0, 2), np.int64)
    cut = np.flatnonzero(part[at[1:]] != part[at[:-1]])
    return np.stack((at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)] + size), 1)


def fold_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """Each document's runs, and its text with every run cut to its first period.

    Returns the id, ``n_words``, ``runs`` (structs of ``start, length, period`` in words,
    ordered by start and period) and ``folded``: the kept words joined by one space.  Words
    are runs of characters other than space and tab to carriage return.  A null or blank
    text has no words and no runs, and its folded text is empty.  Each input row gives one
    row, rows with repeated or null ids too; other columns are left out.
    """
    if least < 2:
        raise ValueError("a run has at least two words")
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                raw, offsets = W.text_bytes(part.column("text"))
                starts, ends, first = W.word_spans(raw, offsets)
                data = raw.tobytes()
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(part.num_rows)]
                for a, b in repeating_stretches(W.hash_spans(raw, starts, ends), first, least).tolist():
                    row = int(np.searchsorted(first, a, "right")) - 1
                    shift = a - int(first[row])
                    runs[row] += [(start + shift, n, period) for start, n, period in find_runs(data[starts[a]:ends[b - 1]].split(), least)]
                folded = []
                for found, a, b in zip(runs, offsets[:-1].tolist(), offsets[1:].tolist()):
                    words = data[a:b].split()
                    if found:
                        keep = np.ones(len(words), bool)
                        for start, n, period in found:
                            keep[start + period:start + n] = False
                        words = compress(words, keep.tolist())
                    folded.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(first)), pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], pa.list_(run)),
                     pa.array(folded, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "folded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, folded string"
    return rows.mapInArrow(fold, schema).withColumnRenamed("id", id_col)


def summarize_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One line for each document of ``fold_runs``: its longest run, and checksums.

    Of equally long runs the first one counts, then the one with the smallest period.
    ``exponent_milli`` is how often the run holds its period, in thousandths.  The
    checksums tell whether two versions of a corpus have the same runs and folded texts.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = found.withColumn("longest", longest)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("folded", 256).alias("collapsed_sha256"))
