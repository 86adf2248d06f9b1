"""Near-duplicate vectors by random-hyperplane signatures.

The signs of a vector's products with random hyperplanes are a code; vectors at a
small angle often share it.  Several tables with their own planes make it unlikely
that a near pair shares none.  Vectors with one code meet in groups of bounded
size, where the exact cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm.cells import meet
from textflock.llm.components import connected_components
from textflock.session import materialize, ship_package

LEAST_COSINE = 0.98
RECALL = 0.995


def tables_for(count: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a code and number of tables, so that codes grow with the data and recall does not fall."""
    bits = min(24, max(6, round(math.log2(max(count, 1) / 64))))
    same = (1 - math.acos(least_cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def _components(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's component, from a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(label)).min(1, initial=len(label))
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least_cosine`` or more.

    Returns ``vec_id, n_links, component_id, kept``, one row for each id: how many other
    vectors it is linked with, the smallest id reachable by links, and whether that is
    its own.  A pair at exactly the threshold is found with probability ``recall``, closer
    ones more often; no pair below it is linked.  Cosines are in double precision.
    Vectors that are null, empty, zero, of another length than their label's others or
    hold null or non-finite components link with nothing, as do rows without a label.
    Equal vectors count as links but are compared once.  Rows that repeat an id count
    once, with the smallest vector; rows without id are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("x")).select("id", "x.label", "x.v")
    usable = F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = materialize(rows.withColumn("class", F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("v").cast("array<string>")), 256))), "vectors")
    classes = rows.where("class is not null").groupBy("class").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    points = materialize(classes.join(rows.select("id", "label", "v"), "id"), "distinct-vectors")
    bits, tables = tables_for(points.count(), least_cosine, recall)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            size = np.array(batch.column("v").value_lengths())
            for d in np.unique(size).tolist():
                part = batch.filter(pa.array(size == d))
                if d not in planes:
                    planes[d] = np.random.default_rng(d).standard_normal((d, tables * bits))
                v = part.column("v").flatten().to_numpy().reshape(-1, d)
                code = ((v @ planes[d] > 0).reshape(-1, tables, bits) * (1 << np.arange(bits))).sum(2)
                every = pa.array(list(code.astype(np.int32)), pa.list_(pa.int32()))
                for t in range(tables):
                    cell = pa.array([f"{t}/{d}/{label}/{c}" for label, c in zip(part.column("label").to_pylist(), code[:, t])])
                    yield pa.RecordBatch.from_arrays([cell, pa.array(np.full(len(part), t), pa.int32()), part.column("id"), part.column("copies"), every, part.column("v")],
                                                     ["cell", "tab", "id", "copies", "codes", "v"])

    def links(table: pa.Table) -> pa.Table:
        out = []
        for group in _groups(table):
            tab, ids, copies, side = group["tab"][0].as_py(), group["id"].to_numpy(), group["copies"].to_numpy(), group["side"].to_numpy()
            v = group["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            v = v / np.abs(v).max(1, keepdims=True)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            near = v @ v.T >= least_cosine
            np.fill_diagonal(near, False)
            if group["left"][0] != group["right"][0]:
                near &= side[:, None] != side[None, :]
            code = group["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            for t in range(tab):  # pairs that met in an earlier table are counted there
                near &= code[:, t][:, None] != code[:, t][None, :]
            if near.any():
                some = near.any(1)
                out.append((ids[some], ids[_components(near)][some], (near @ copies)[some]))
        a, b, n = (np.concatenate(x) for x in zip(*out)) if out else [np.empty(0, np.int64)] * 3
        return pa.table({"a": a, "b": b, "n": n})

    met = meet(points.select("id", "copies", "label", "v").mapInArrow(codes, "cell string, tab int, id long, copies long, codes array<int>, v array<double>"), "cell", "id", buckets)
    found = materialize(met.groupBy("bucket").applyInArrow(links, "a long, b long, n long"), "vector-links")
    linked = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    components = connected_components(found).withColumnRenamed("id", "first")
    result = (rows.select("id", "class").join(classes.select("class", F.col("id").alias("first"), "copies"), "class", "left")
              .join(linked, "first", "left").join(components, "first", "left"))
    component = F.coalesce("component_id", "first", "id")
    return result.select(F.col("id").alias(id_col), (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                         component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _groups(table: pa.Table) -> Iterator[pa.Table]:
    """The parts of a bucket whose rows are to be compared."""
    table = table.sort_by([("cell", "ascending"), ("left", "ascending"), ("right", "ascending"), ("id", "ascending")])
    key = [table[c].to_numpy() for c in ("cell", "left", "right")]
    at = np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in key], 0))) if len(table) else np.empty(0, np.int64)
    for a, b in zip(at, np.append(at[1:], len(table))):
        if b - a > 1:
            yield table.slice(a, b - a)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings of the same label."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
