"""Batch and stream readers for the Parquet tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textflock.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """The Parquet path of a table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    A file stream treats each new Parquet file dropped into the folder as
    new input, the same guarantee a bus connector gives, and its offsets
    live in the query checkpoint, so a restarted query neither loses nor
    repeats input.
    """
    return read_stream_path(spark, table_path(root, name), name, max_files_per_trigger)


def read_stream_path(spark: SparkSession, path: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files or a single file.

    A file source watches a folder, so a single file is read through a glob
    that matches exactly that file.  Extra partition columns of a landing
    folder are dropped; the declared columns are returned.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not path.endswith("/"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path).select(*SCHEMAS[name].fieldNames())


def from_records(spark: SparkSession, records, schema) -> DataFrame:
    """A bounded DataFrame from an in-memory list, with its position as ``seq``.

    ``records`` are tuples matching ``schema`` (a DDL string or StructType);
    ``seq`` (1, 2, ...) keeps the list order for order-dependent jobs.
    """
    from pyspark.sql import types as T

    if isinstance(schema, T.StructType):
        with_seq = T.StructType(list(schema.fields) + [T.StructField("seq", T.LongType(), False)])
    else:
        with_seq = f"{schema}, seq long"
    rows = [(*r, i + 1) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, with_seq)
