"""Remove passages that occurred earlier in the corpus.

A window is ``size`` consecutive words of one document.  A word goes if some
window over it has the word sequence of a window that starts earlier: in a
document with a smaller id, or further up in the same one.

1. Texts are written once as chunks of some megabytes.
2. A count-min sketch tells which windows may be repeated; it misses none.  Equal
   windows have the same lowest run of a few words, so only these runs are counted: about
   one for every five words.  The sketch is one wide row of cells that grows with the text.
   No task holds it: segments of it merge what the chunks counted, and tell each chunk
   which of its own cells were hit twice.
3. Only windows that may be repeated are grouped exactly, by a 96-bit hash.  Each chunk
   keeps the first of its windows with one hash and marks the others, so a passage that
   a third of all documents share sends one window for each chunk.
4. Marks go back to their chunks, where the words are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm import words as W
from textflock.llm.packed import bounds, pack, pack_counts, unpack, unpack_counts
from textflock.llm.textchunks import SEGMENT_ENTRIES, cell_bits, hit_twice, repeated_cells, text_chunks
from textflock.session import ship_package

WINDOW = 20
_LOWEST = -(1 << 63)
_KEPT = pa.schema([("doc", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbours."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


class _Windows:
    """The windows of a chunk, and the cells of the sketch that they hit."""

    def __init__(self, docs: bytes, sizes: bytes, text: bytes, size: int, bits: int):
        self.docs, self.raw = unpack(docs, np.int64), np.frombuffer(text, np.uint8)
        self.offsets = np.append(0, np.cumsum(unpack_counts(sizes)))
        self.starts, self.ends, self.first = W.word_spans(self.raw, self.offsets)
        self.words = W.hash_spans(self.raw, self.starts, self.ends)
        self.at, self.counts = W.run_starts(self.first, size)
        run = max(1, size * 3 // 5)
        runs, width = W.run_hashes(self.words, run) | np.uint64(1), size - run + 1
        lowest = _sliding(np.minimum, runs, width)
        inside = np.zeros(len(lowest) + 2 * (width - 1), np.uint64)  # 0 for windows that cross texts
        inside[self.at + width - 1] = lowest[self.at]
        chosen = runs[_sliding(np.maximum, inside, width) == runs] if len(self.at) else runs[:0]
        shift = np.uint64(64 - bits)
        self.cells, hits = np.unique(chosen >> shift, return_counts=True)
        self.twice = hits > 1
        self.cell = np.searchsorted(self.cells, lowest[self.at] >> shift)


def _first_of_each(hashes: np.ndarray, check: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the earliest window of each hash, and of all that come later."""
    order = np.lexsort((check, hashes))
    h, c, d, p = hashes[order], check[order], doc[order], place[order]
    new = np.append(True, (h[1:] != h[:-1]) | (c[1:] != c[:-1]))
    at, group = np.flatnonzero(new), np.cumsum(new) - 1
    same_doc = d == np.minimum.reduceat(d, at)[group]
    first_place = np.minimum.reduceat(np.where(same_doc, p, np.iinfo(np.int64).max), at)
    earliest = same_doc & (p == first_place[group])
    _, one = np.unique(group[earliest], return_index=True)
    return order[np.flatnonzero(earliest)[one]], order[~earliest]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = WINDOW, sketch_bits: int | None = None) -> DataFrame:
    """Texts without the passages that occurred earlier.

    Returns ``doc_id, text, n_words, n_removed``, one row for each input row:
    the kept words joined by one space, the number of words before, and how many
    went.  Words are runs of characters other than space and tab to carriage
    return, compared as they are.  A null or empty text has no words and stays
    an empty text; a text of fewer than ``size`` words stays whole.  Rows that are
    equal count as one document, so neither removes the other.  Rows that share an
    id but not the text are ordered by a checksum of the text.  A null id counts as
    the smallest.  Other columns are ignored.

    The sketch has ``2**sketch_bits`` cells; by default, at least 16 for each word.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST)).alias("doc"), F.col(text_col).cast("string").alias("text"))
    chunks, n_words = text_chunks(rows)
    bits = sketch_bits or cell_bits(n_words)
    segments = 1 + n_words // (4 * SEGMENT_ENTRIES)  # a run is counted for about every fifth word
    parts = 1 + n_words // SEGMENT_ENTRIES

    def windows(row: dict) -> _Windows:
        return _Windows(row["docs"], row["sizes"], row["text"], size, bits)

    def cells(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found = windows(row)
        return found.cells, found.twice

    def candidates(table: pa.Table, answer: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        found = windows(row)
        repeated = hit_twice(answer)
        keep = np.flatnonzero(repeated[found.cell]) if len(found.cell) else np.empty(0, np.int64)
        start, text = found.at[keep], np.repeat(np.arange(len(found.docs)), found.counts)[keep]
        hashes = W.run_hashes(found.words, size)[start]
        check = (W.run_hashes(found.words, size, seed=7)[start] >> np.uint64(32)).astype(np.uint32)
        # the text's checksum above the word's number: only rows that share an id differ in it
        place = _text_tags(found.words, found.first)[text] << 40 | (start - found.first[text])
        doc = found.docs[text]
        first, later = _first_of_each(hashes, check, doc, place) if len(keep) else (keep, keep)
        part = ((hashes[first] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)  # first is in the order of the hashes
        cuts = bounds(part)
        out = [(int(part[a]), pack(hashes[i]), pack(check[i]), pack(doc[i]), pack(place[i]), pack_counts(start[i]))
               for a, b in zip(cuts[:-1], cuts[1:]) for i in [first[a:b]]]
        if len(later):
            out.append((row["chunk"] % parts, None, None, None, None, pack_counts(start[later])))
        names = ("part", "hash", "check", "doc", "place", "start")
        return pa.Table.from_pylist([dict(zip(names, x), chunk=row["chunk"]) for x in out],
                                    pa.schema([("chunk", pa.int64()), ("part", pa.int64()), *((c, pa.binary()) for c in names[1:])]))

    def later_windows(table: pa.Table) -> pa.Table:
        marked = table.filter(table.column("hash").is_null()).select(["chunk", "start"])
        table = table.filter(table.column("hash").is_valid())
        if not table.num_rows:
            return marked
        column = lambda name, dtype: np.concatenate([unpack(x.as_py(), dtype) for x in table.column(name)])
        start = [unpack_counts(x.as_py()) for x in table.column("start")]
        _, later = _first_of_each(column("hash", np.uint64), column("check", np.uint32), column("doc", np.int64), column("place", np.int64))
        later.sort()
        cuts = np.searchsorted(later, np.append(0, np.cumsum([len(x) for x in start])))
        start = np.concatenate(start)
        found = [(chunk.as_py(), pack_counts(start[later[a:b]])) for chunk, a, b in zip(table.column("chunk"), cuts[:-1], cuts[1:]) if b > a]
        return pa.concat_tables([marked, pa.table({"chunk": pa.array([x[0] for x in found], pa.int64()), "start": pa.array([x[1] for x in found], pa.binary())})])

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        at = np.concatenate([np.empty(0, np.int64), *(unpack_counts(x.as_py()) for x in marks.column("start"))])
        return _without(unpack(row["docs"], np.int64), np.frombuffer(row["text"], np.uint8), np.append(0, np.cumsum(unpack_counts(row["sizes"]))), at, size)

    answers = repeated_cells(chunks, cells, bits, segments)
    marks = (chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
             .applyInArrow(candidates, "chunk long, part long, hash binary, check binary, doc binary, place binary, start binary")
             .groupBy("part").applyInArrow(later_windows, "chunk long, start binary"))
    kept = chunks.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(cut, "doc long, text string, n_words long, n_removed long")
    return kept.select(F.when(F.col("doc") != _LOWEST, F.col("doc")).alias(id_col), "text", "n_words", "n_removed")


def _text_tags(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 16-bit checksum of each row's words."""
    at = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(W.mix(words + at.astype(np.uint64)), out=total[1:])
    return ((total[first[1:]] - total[first[:-1]]) >> np.uint64(48)).astype(np.int64)


def _without(docs: np.ndarray, raw: np.ndarray, offsets: np.ndarray, at: np.ndarray, size: int) -> pa.Table:
    """The texts of a chunk without the words under the windows that start at the words ``at``."""
    starts, ends, first = W.word_spans(raw, offsets)
    over = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + size, minlength=len(starts) + 1)
    keep = np.cumsum(over[:-1]) == 0
    if len(np.unique(docs)) < len(docs):  # of rows that are equal, only the first one's windows were grouped
        rows = np.stack((docs, _text_tags(W.hash_spans(raw, starts, ends), first), np.diff(first)))
        _, one, same = np.unique(rows, axis=1, return_index=True, return_inverse=True)
        keep = keep[W.ragged(first[:-1][one[same.reshape(-1)]], np.diff(first))]
    before = np.concatenate(([0], np.cumsum(keep)))
    kept = before[first[1:]] - before[first[:-1]]
    # one space follows each kept word but the last one of its row
    row = np.repeat(np.arange(len(docs)), np.diff(first))[keep]
    s, e = starts[keep], ends[keep]
    more = np.append(row[1:] == row[:-1], False) if len(row) else np.empty(0, bool)
    steps = np.zeros(len(raw) + 2, np.int8)
    steps[s] = 1
    steps[e + more] -= 1  # at a word's first byte where only one space lies between
    take = np.cumsum(steps[:len(raw)], dtype=np.int8).astype(bool)
    text = np.where((raw == 0x20) | (raw - np.uint8(9) <= 4), np.uint8(0x20), raw)[take]
    sizes = np.concatenate(([0], np.cumsum(take)))
    cuts = sizes[offsets].astype(np.int32)
    column = pa.Array.from_buffers(pa.string(), len(docs), [None, pa.py_buffer(cuts), pa.py_buffer(text)])
    return pa.Table.from_arrays([pa.array(docs), column, pa.array(np.diff(first), pa.int64()), pa.array(np.diff(first) - kept, pa.int64())], schema=_KEPT)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document, as a digest: word counts and a SHA-256 of the kept text."""
    kept = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
