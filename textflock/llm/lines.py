"""Drop the lines that a site repeats on many of its pages.

For each site, the number of pages that hold a line is divided by the site's number
of pages.  Lines above a ratio are boilerplate: menus, notices, footers.

The lines of a much copied document are on many pages too, and must stay.  So only pages
with text of their own count.  A line is a page's own if most of its phrases are rare on
the site, so that a changed line of a copy isn't.  A menu stands beside other text on each
of its pages; the lines of a copied document stand beside each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from textflock.llm import words as W
from textflock.session import materialize, ship_package

RATIO = 0.01  # a footer is often on a small part of a site only
LEAST_PAGES = 5
LEAST_OWN = 0.05
_PHRASE_WORDS = 5
_PHRASES = 8


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line of a page, its number of words and a few of its phrases, the same ones wherever they occur."""
    for batch in batches:
        for part in W.slices(batch, "text"):
            lines = pc.split_pattern(part.column("text"), "\n")
            flat, first = pc.list_flatten(lines), pa.array(np.append(0, np.cumsum(pc.list_value_length(lines).to_numpy())), pa.int32())
            phrases = pa.array([found[:_PHRASES].view(np.int64) for found in W.shingle_sets(flat, _PHRASE_WORDS)], pa.list_(pa.int64()))
            words = pa.array(np.diff(W.hash_words(flat)[1]))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("site", "page", "held")), pa.ListArray.from_arrays(first, phrases), pa.ListArray.from_arrays(first, words)],
                                             ["site", "page", "held", "phrases", "words"])


def drop_boilerplate(docs: DataFrame, site_col: str, text_col: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The same rows and columns, with boilerplate lines cut from the text.

    A line is boilerplate if more than ``ratio`` of its site's pages hold it, and at
    least ``least_pages`` of them, so that small sites keep their text.  Lines are
    compared without surrounding spaces; blank ones stay.  A page counts a line once, and
    equal pages are one.  Pages that hold hardly any text of their own, like the copies of
    one document, don't count.  Rows without a site or a text stay as they are.  A text
    whose lines all go becomes empty; its row stays.
    """
    ship_package(docs.sparkSession)
    pages = docs.select(F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text")).dropna()
    totals = materialize(pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages")), "site-pages")

    def common(rows: DataFrame, item: str) -> DataFrame:
        """By site, the items on many pages, of rows that name an item once for each page.

        A page has few items, so a site has at most a few divided by ``ratio`` of these.
        """
        many = rows.groupBy("site", item).agg(F.count("*").alias("n")).where(F.col("n") >= least_pages).join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
        # written, so that Spark knows its size and broadcasts it where it is small
        return materialize(many.groupBy("site").agg(F.collect_list(item).alias(f"{item}s")), f"common-{item}s")

    keys = F.array_remove(F.array_distinct(F.transform(F.split("text", "\n"), _line_key)), _line_key(F.lit("")))
    frequent = common(pages.select("site", "page", F.explode(keys).alias("line")).distinct(), "line")
    held = pages.join(frequent, "site").withColumn("held", F.array_intersect(keys, "lines")).where(F.size("held") > 0)
    held = held.select("site", "page", "text", "held").mapInArrow(
        _phrases, f"site {pages.schema['site'].dataType.simpleString()}, page long, held array<long>, phrases array<array<long>>, words array<long>")
    held = materialize(held.dropDuplicates(["site", "page"]), "pages-with-common-lines", "zstd")
    phrases = common(held.select("site", F.explode(F.array_distinct(F.flatten("phrases"))).alias("phrase")), "phrase")

    rare = F.array_except(F.flatten("phrases"), F.coalesce("known", F.array().cast("array<long>")))
    own_words = F.zip_with("phrases", "words", lambda found, n: F.when(2 * F.size(F.array_intersect(found, "rare")) > F.size(found), n).otherwise(0))
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)
    judged = (held.join(phrases.withColumnRenamed("phrases", "known"), "site", "left").withColumn("rare", rare)
              .select("site", "held", (total(own_words) > LEAST_OWN * total("words")).alias("own")))
    judged = materialize(judged, "pages-with-own-text", "zstd")
    copies = judged.where("not own").groupBy("site").agg(F.count("*").alias("copies"))
    counts = totals.join(copies, "site", "left").select("site", (F.col("pages") - F.coalesce("copies", F.lit(0))).alias("pages"))
    lines = judged.select("site", "own", F.explode("held").alias("line")).groupBy("site", "line").agg(F.count_if("own").alias("n"), F.count("*").alias("all"))
    # a few copies may look like pages with own text; a menu's pages mostly do
    lines = lines.where((F.col("n") >= least_pages) & (10 * F.col("n") >= F.col("all"))).join(counts, "site").where(F.col("n") > ratio * F.col("pages"))
    lines = materialize(lines.groupBy("site").agg(F.collect_list("line").alias("lines")), "boilerplate")

    lines = lines.select(F.col("site").alias("__site"), F.col("lines").alias("__lines"))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line: ~F.array_contains("__lines", _line_key(line))), "\n")
    found = docs.join(lines, docs[site_col] == F.col("__site"), "left")
    return found.withColumn(text_col, F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(kept)).select(*docs.columns)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_boilerplate(spark.read.parquet(f"{root}/documents.parquet"), "source")
