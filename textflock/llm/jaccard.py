"""Join documents whose sets of word n-grams are similar, and group them.

A document's set holds the hashes of its runs of five words.  Two documents link when
they share at least 75 % of the union of their sets.  The search loses no link:

1. A count-min sketch of all sets tells how many n-grams of a document may be in another
   one.  A document of which less than 75 % may be elsewhere has no partner.  The sketch is
   one row of cells that grows with the text; each task holds a segment of it.  Equal sets
   become one class, and the classes left are tested again among themselves (``repeats``).
2. Classes that share one of their lowest n-grams are compared with the smallest of
   them.  This joins most near copies at the cost of one comparison each.
3. Classes that still aren't joined and share one of these n-grams are compared with the
   closest one only, so that many near copies don't meet as pairs in the next step.
4. Any two linked sets share an n-gram among the first quarter of both, in one order of
   all n-grams.  Where such an n-gram still joins different groups, its members' count
   vectors go to an R-tree (``counttree``).  Pairs whose bound allows a link are bounded
   again by counts of finer groups, then verified on the n-grams themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from textflock.llm import words as W
from textflock.llm.cells import meet
from textflock.llm.components import connected_components
from textflock.llm.counttree import GROUPS, close_pairs, count_vector, fine_counts, most_common
from textflock.llm.embeddings import _groups
from textflock.llm.packed import bounds, pack, pack_counts, pack_sorted, unpack, unpack_counts, unpack_sorted
from textflock.llm.repeats import repeat_sketch
from textflock.session import materialize, ship_package

WORDS = 5
PERCENT = 75
MOST_BITS = 28  # of the second sketch, which tasks hold: 64 MB
_LOWEST = 3
_CHUNK = 500_000
_PAIRS = 1 << 16  # that are compared at a time
_SEGMENT_BYTES = 12 << 20  # of text: about two million n-grams
_MARKS = ["n", "f1", "f2"]


def cell_bits(text_bytes: int) -> int:
    """A sketch of ``2**cell_bits(n)`` cells has at least two for each byte of text, so about twelve for each n-gram."""
    return max(16, (2 * text_bytes).bit_length())


def _marked_sets(column: pa.Array, words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-grams of each text, and three numbers that tell different sets apart: the size and two sums."""
    found = list(W.shingle_sets(column, words))
    ends = np.cumsum([0, *map(len, found)])
    every = np.concatenate([np.empty(0, np.uint64), *found])
    sums = np.zeros((2, len(every) + 1), np.uint64)
    np.cumsum(W.mix(every), out=sums[0, 1:])
    np.cumsum(W.mix(every + np.uint64(1)), out=sums[1, 1:])
    return found, np.stack((np.diff(ends), *(sums[:, ends[1:]] - sums[:, ends[:-1]]).view(np.int64)))


def _with_likely_partner(rows: DataFrame, words: int, percent: int, bits: int, segments: int) -> DataFrame:
    """``doc, n, f1, f2, likely`` for each row ``doc, text``: its set's marks, and whether enough of it may be elsewhere.

    Chunks of documents send the cells that they hit, and the number of the document with
    each, to segments of the sketch.  A segment tells each chunk which documents hit cells
    that were hit twice.  Chunks are written first, as they must be the same for all segments.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk(held: list[tuple]) -> pa.RecordBatch:
            nonlocal count
            count += 1
            docs, marks = np.concatenate([x[0] for x in held]), np.concatenate([x[2] for x in held], 1)
            cells = np.concatenate([y for x in held for y in x[1]]) >> np.uint64(64 - bits)
            order = np.argsort(cells)
            cells, which = cells[order], np.repeat(np.arange(len(docs)), marks[0])[order]
            segment = ((cells >> np.uint64(max(bits - 32, 0))) * np.uint64(segments) >> np.uint64(min(bits, 32))).astype(np.int64)
            cuts = bounds(segment)
            out = [{"segment": int(segment[a]), "lowest": int(cells[a]), "cells": pack_sorted(cells[a:b] - cells[a]), "which": pack_counts(which[a:b])}
                   for a, b in zip(cuts[:-1], cuts[1:])]
            out.append({"docs": pack(docs), "marks": pack(marks.reshape(-1))})
            number = TaskContext.get().partitionId() << 32 | count
            return pa.RecordBatch.from_pylist([{"chunk": number, **x} for x in out], schema)

        schema = pa.schema([*((c, pa.int64()) for c in ("chunk", "segment", "lowest")), *((c, pa.binary()) for c in ("cells", "which", "docs", "marks"))])
        count, held, size = 0, [], 0
        for batch in batches:
            for part in W.slices(batch, "text"):
                held.append((part.column("doc").to_numpy(), *_marked_sets(part.column("text"), words)))
                size += int(held[-1][2][0].sum()) + part.num_rows
                if size >= _CHUNK:
                    yield chunk(held)
                    held, size = [], 0
        if held:
            yield chunk(held)

    def merge(table: pa.Table) -> pa.Table:
        cells = [unpack_sorted(x.as_py()) + np.uint64(low.as_py()) for x, low in zip(table.column("cells"), table.column("lowest"))]
        every = np.concatenate(cells)
        order = np.argsort(every)
        same = every[order[1:]] == every[order[:-1]]
        twice = np.zeros(len(every), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        found = [np.sort(unpack_counts(x.as_py())[hit]) for x, hit in zip(table.column("which"), np.split(twice, np.cumsum([len(x) for x in cells])[:-1]))]
        return pa.table({"chunk": table.column("chunk"), "which": pa.array([pack_sorted(x.astype(np.uint64)) for x in found], pa.binary())})

    def judge(chunk: pa.Table, hits: pa.Table) -> pa.Table:
        docs, marks = (unpack(chunk.column(c)[0].as_py(), np.int64) for c in ("docs", "marks"))
        marks, elsewhere = marks.reshape(3, -1), np.zeros(len(docs), np.int64)
        for x in hits.column("which"):
            elsewhere += np.bincount(unpack_sorted(x.as_py()).astype(np.int64), minlength=len(docs))
        return pa.table({"doc": docs, **dict(zip(_MARKS, marks)), "likely": (marks[0] > 0) & (100 * elsewhere >= percent * marks[0])})

    written = materialize(rows.mapInArrow(chunks, "chunk long, segment long, lowest long, cells binary, which binary, docs binary, marks binary"), "sketch-chunks", "zstd")
    hits = (written.where("segment is not null").select("chunk", "segment", "lowest", "cells", "which")
            .groupBy("segment").applyInArrow(merge, "chunk long, which binary"))
    documents = written.where("segment is null").select("chunk", "docs", "marks")
    return materialize(documents.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(judge, "doc long, n long, f1 long, f2 long, likely boolean"), "marked-sets")


def _bitmap(rows: DataFrame, cells: int) -> np.ndarray:
    """One bit for each of ``cells`` numbers, set for those in the column ``cell``."""
    size = 1 << 15  # bits that Spark gathers in a row
    found = rows.groupBy(F.floor(F.col("cell") / size).alias("part")).agg(F.bitmap_construct_agg(F.col("cell") % size).alias("bits"))
    out = np.zeros(cells // 8, np.uint8)
    for row in found.toLocalIterator():
        out[row.part * size // 8:(row.part + 1) * size // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                      percent: int = PERCENT, sketch_bits: int | None = None) -> DataFrame:
    """Each document's set size and group.

    Returns ``doc_id, n_shingles, component_id``, one row for each input row: how many
    distinct runs of ``words`` words the text has, and the smallest id reachable by
    links.  A-Z are folded; words are runs of characters other than space and tab to
    carriage return.  A text with fewer words is one run; a null or blank text has an
    empty set and links with nothing.  Repeated rows link like any equal texts.  Rows
    without an id are left out, as they can't be named in a group.

    The sketch has ``2**sketch_bits`` cells; by default, at least two for each byte of text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = sketch_bits or cell_bits(size)
    every = _with_likely_partner(rows, words, percent, bits, max(64, size // _SEGMENT_BYTES))
    classes = materialize(every.where("likely").groupBy(*_MARKS).agg(F.min("doc").alias("first")), "shingle-classes")

    n_classes, n_shared = classes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    cells = 1 << min(MOST_BITS, max(16, (32 * n_classes).bit_length()))
    cell = F.pmod(F.xxhash64("doc"), F.lit(cells)).alias("cell")
    wanted = spark.sparkContext.broadcast(_bitmap(classes.select(F.col("first").alias("doc")).select(cell), cells))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("cell").to_numpy()
            batch = batch.filter(pa.array((wanted.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for part in W.slices(batch, "text"):
                found, marks = _marked_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays([part.column("doc"), *map(pa.array, marks), pa.array([pack(x) for x in found], pa.binary())], ["doc", *_MARKS, "shared"])

    # whole texts aren't shuffled; the join drops the few sets that the bitmap lets pass, and rows that share an id but not the text
    shared = (rows.select("doc", "text", cell).mapInArrow(sets, "doc long, n long, f1 long, f2 long, shared binary")
              .join(classes.withColumnRenamed("first", "doc"), ["doc", *_MARKS], "left_semi").dropDuplicates(["doc", *_MARKS]))
    shared = materialize(shared.select("doc", "n", "shared"), "class-sets", "zstd")
    links = _links_between(shared, percent, min(bits, max(16, (4 * n_shared).bit_length()), MOST_BITS))
    groups = materialize(classes.join(connected_components(links).withColumnRenamed("id", "first"), "first", "left")
                         .select(*_MARKS, F.coalesce("component_id", "first").alias("component_id")), "groups")
    found = every.select("doc", *_MARKS).join(groups, _MARKS, "left")
    return found.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def _links_between(classes: DataFrame, percent: int, sketch_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all classes of different sets which similarity connects."""
    spark = classes.sparkSession

    def hashes(column: pa.Array) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *(unpack(x.as_py(), np.uint64) for x in column)])

    sketch = spark.sparkContext.broadcast(repeat_sketch(classes, "shared", hashes, sketch_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, n, shared in zip(batch.column("doc").to_pylist(), batch.column("n").to_pylist(), batch.column("shared")):
                some = unpack(shared.as_py(), np.uint64)
                some = some[sketch.value.may_repeat(some)]
                if 100 * len(some) >= percent * n:
                    first = n + 1 - -(-percent * n // 100) - (n - len(some))  # n-grams that are nowhere else come first in the order
                    out.append((doc, n, pack(some), some[:first].view(np.int64), count_vector(some).astype(np.int32), fine_counts(some)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()))],
                                                 ["doc", "n", "shared", "keys", "counts", "fine"])

    some = materialize(classes.mapInArrow(candidates, "doc long, n long, shared binary, keys array<long>, counts array<int>, fine binary"), "similar-candidates")
    sketch.unpersist()
    lowest = some.select("doc", F.explode(F.slice("keys", 1, _LOWEST)).alias("key"))
    pivots = lowest.groupBy("key").agg(F.min("doc").alias("a"), F.count("*").alias("n")).where("n > 1").select("key", "a")
    near = materialize(_verified(lowest.join(pivots, "key").where("a < doc").select("a", F.col("doc").alias("b")).distinct(), some, percent), "near-links")

    links = near
    for keys, most in [(F.slice("keys", 1, _LOWEST), 1), (F.col("keys"), None)]:
        pairs = materialize(_far_pairs(some, links, keys, percent, most), "far-pairs")
        rest = materialize(_verified(pairs, some, percent, "fine", most_common), "far-candidates")
        sets = some.join(rest.select(F.col("a").alias("doc")).unionAll(rest.select("b")), "doc", "left_semi")  # whole sets of these alone
        links = links.unionAll(materialize(_verified(rest, sets, percent), "far-links"))
    return links


def _far_pairs(some: DataFrame, links: DataFrame, keys: Column, percent: int, most: int | None) -> DataFrame:
    """Pairs ``a, b`` with one of ``keys`` in common that ``links`` don't connect and whose bound allows a link.

    With ``most``, a document gives only so many pairs in each block of a cell, the closest ones.
    """
    groups = materialize(some.select("doc", "n", "keys", "counts").join(connected_components(links).withColumnRenamed("id", "doc"), "doc", "left")
                         .withColumn("component", F.coalesce("component_id", "doc")), "near-groups")
    held = groups.select("doc", "component", F.explode(keys).alias("cell"))
    mixed = held.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("cell")
    members = meet(held.join(mixed, "cell"), "cell", "doc", 4 * int(some.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    members = members.join(groups.select("doc", "n", "counts"), "doc").withColumnRenamed("doc", "id")

    def search(table: pa.Table) -> pa.Table:
        out = [np.empty((2, 0), np.int64)]
        for group in _groups(table):
            ids, component, side, n = (group[c].to_numpy() for c in ("id", "component", "side", "n"))
            counts = group["counts"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
            a, b = close_pairs(counts, n, percent)
            keep = component[a] != component[b]
            if group["left"][0] != group["right"][0]:
                keep &= side[a] != side[b]
            a, b = a[keep], b[keep]
            a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
            if most:
                a, b = _closest(counts, n, a, b, most)
            out.append(np.stack((ids[a], ids[b])))
        pairs = np.unique(np.concatenate(out, 1), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return members.groupBy("bucket").applyInArrow(search, "a long, b long").distinct()


def _closest(counts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the index pairs ``a, b``, for each ``b`` the ``most`` that may share the largest part."""
    common = [np.minimum(counts[a[i:i + _PAIRS]], counts[b[i:i + _PAIRS]]).sum(1) for i in range(0, len(a), _PAIRS)]
    order = np.lexsort((-np.concatenate([np.empty(0), *common]) / (sizes[a] + sizes[b]), b))
    cuts = bounds(b[order])
    order = order[np.arange(len(b)) - np.repeat(cuts[:-1], np.diff(cuts)) < most]
    return a[order], b[order]


def _common_hashes(a: bytes, b: bytes) -> int:
    return len(np.intersect1d(unpack(a, np.uint64), unpack(b, np.uint64), assume_unique=True))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, column: str = "shared", common: Callable[[bytes, bytes], int] = _common_hashes) -> DataFrame:
    """The pairs whose sets share ``percent`` of their union, if ``common`` says how much they share."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            both = np.array([common(x.as_py(), y.as_py()) for x, y in zip(batch.column("x_a"), batch.column("x_b"))], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * (sizes - both)))

    side = lambda x: sets.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col(column).alias(f"x_{x}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(check, "a long, b long")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate texts among all documents."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
