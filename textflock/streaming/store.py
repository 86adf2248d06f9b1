"""Document store: merge the embedded stream into one row per document id.

The store is a log of runs.  Each micro-batch appends one run, which holds only the
documents that it touches, and readers merge the runs by document.  After every
``FAN_IN`` runs of one size these are merged into a larger one, which readers take
instead.  So a document is rewritten a few times over the life of the store, not in every
micro-batch, and the number of runs to merge grows with the logarithm of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.session import scratch_dir
from textflock.sources.tables import read_stream, read_stream_path
from textflock.streaming.runner import committed_versions, run_until_caught_up

STORE_COLUMNS = ["doc_uuid", "feed_id", "text", "embedding", "model_version", "first_seq",
                 "last_seq", "versions"]
STORE_SCHEMA = ("doc_uuid string, feed_id long, text string, embedding array<float>, model_version string, "
                "first_seq long, last_seq long, versions long")
FAN_IN = 8


def summarize(rows: DataFrame) -> DataFrame:
    """Per id: latest row's fields by ``seq``, first/last seq and row count."""
    latest = F.max_by(F.struct("feed_id", "text", "embedding", "model_version"), "seq")
    return rows.groupBy("doc_uuid").agg(
        latest.alias("l"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count("*").alias("versions")).select(
        "doc_uuid", "l.feed_id", "l.text", "l.embedding", "l.model_version", "first_seq",
        "last_seq", "versions")


def merge(runs: DataFrame) -> DataFrame:
    """One row per document from summaries of disjoint sets of rows, in any grouping."""
    latest = F.max_by(F.struct("feed_id", "text", "embedding", "model_version"), "last_seq")
    return runs.groupBy("doc_uuid").agg(
        latest.alias("l"), F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"), F.sum("versions").alias("versions")).select(
        "doc_uuid", "l.feed_id", "l.text", "l.embedding", "l.model_version", "first_seq",
        "last_seq", "versions")


def live_runs(spark: SparkSession, out: str) -> list[tuple[int, int]]:
    """Size and last micro-batch of the fewest runs that hold all micro-batches.

    A run is in ``size=<micro-batches>/v=<last one>``.
    """
    runs, covered = [], -1
    found = [(size, last) for size in committed_versions(spark, f"{out}/store", "size=", marker=None)
             for last in committed_versions(spark, f"{out}/store/size={size}")]
    for size, last in sorted(found, key=lambda r: (r[1] - r[0], -r[0])):
        if last > covered:
            runs.append((size, last))
            covered = last
    return runs


def read_runs(spark: SparkSession, out: str, runs: list[tuple[int, int]]) -> DataFrame:
    """The documents of several runs, not merged."""
    return spark.read.schema(STORE_SCHEMA).parquet(*(f"{out}/store/size={size}/v={last}" for size, last in runs))


def upsert_stream(stream: DataFrame, out: str, fan_in: int = FAN_IN) -> None:
    """Append each micro-batch's documents as a run, and merge runs when there are enough.

    Which runs are merged depends on the micro-batch's number alone, so one that is
    repeated after a failure writes the same runs again.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{out}/store/size=1/v={batch_id}")
        size = 1
        while (batch_id + 1) % (size * fan_in) == 0:
            parts = [(size, batch_id - k * size) for k in range(fan_in)]
            size *= fan_in
            merge(read_runs(spark, out, parts)).write.mode("overwrite").parquet(f"{out}/store/size={size}/v={batch_id}")

    run_until_caught_up(stream, handle, f"{out}/_checkpoint")


def current_store(spark: SparkSession, out: str) -> DataFrame:
    """The document store after the last committed micro-batch."""
    runs = live_runs(spark, out)
    return merge(read_runs(spark, out, runs)) if runs else spark.createDataFrame([], STORE_SCHEMA)


def upsert_document_store(spark: SparkSession, root: str, out: str | None = None,
                          source: str | None = None, fan_in: int = FAN_IN) -> DataFrame:
    """Stream ``doc_vectors`` into the store; return the final store."""
    out = out or scratch_dir(spark, "document-store")
    stream = (read_stream_path(spark, source, "doc_vectors", 1) if source
              else read_stream(spark, root, "doc_vectors"))
    upsert_stream(stream, out, fan_in)
    return current_store(spark, out)


UPSERT_DOCUMENT_STORE_SQL = """
WITH g AS (SELECT doc_uuid,
                  arg_max({'f': feed_id, 't': text, 'e': embedding, 'm': model_version}, seq) AS l,
                  min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS versions
           FROM doc_vectors GROUP BY doc_uuid)
SELECT doc_uuid, l.f AS feed_id, l.t AS text, l.e AS embedding, l.m AS model_version,
       first_seq, last_seq, versions
FROM g
"""
