"""Cluster an endless stream per feed, in state that stays bounded.

A feed's subclusters are a map in Spark's state store, one entry for each.  A micro-batch
writes only the entries that its documents joined or started.  Documents themselves are not
kept, so the state of a feed grows with its subclusters and not with its age.  A feed without
new documents for ``idle`` loses its state, by a timer in event time; its next document
starts a new model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from textflock.functions import vectors as V
from textflock.operators.birch import _Model
from textflock.plans.vectors import feed_thresholds, with_threshold
from textflock.session import scratch_dir, ship_package
from textflock.sources.tables import read_stream, read_stream_path

IDLE_DAYS = 14
LATE_DAYS = 7
OUTPUT = "feed_id long, model_since long, seq long, doc_uuid string, subcluster long, size long"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FeedClusterer(StatefulProcessor):
    """The threshold clustering of one feed; see ``cluster_active_feeds``."""

    def __init__(self, idle_ms: int):
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.subclusters = handle.getMapState("subclusters", "subcluster long", "n long, ls array<double>, ss double")
        self.activity = handle.getValueState("activity", "model_since long, latest_ms long")

    def _saved_model(self, dim: int) -> _Model:
        model = _Model(dim, False)
        for _, (n, ls, ss) in sorted((key[0], value) for key, value in self.subclusters.iterator()):
            model.append(int(n), np.array(ls, np.float64), float(ss))
        return model

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        since, latest = self.activity.get() if self.activity.exists() else (None, None)
        model, touched, out = self._saved_model(len(batch["unit"].iloc[0])), set(), []
        for row in batch.itertuples(index=False):
            vector = np.asarray(row.unit, np.float64)
            if latest is None or row.event_ms - latest >= self.idle_ms:
                since, latest, model, touched = row.seq, row.event_ms, _Model(len(vector), False), set()
                self.subclusters.clear()
            latest = max(latest, row.event_ms)
            j = model.add(1, vector, float(vector @ vector), row.threshold ** 2)
            touched.add(j)
            out.append((key[0], since, row.seq, row.doc_uuid, j, int(model.n[j])))
        for j in touched:
            self.subclusters.updateValue((j,), (int(model.n[j]), model.ls[j].tolist(), float(model.ss[j])))
        self.activity.update((int(since), int(latest)))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(int(latest) + self.idle_ms)
        yield pd.DataFrame(out, columns=["feed_id", "model_since", "seq", "doc_uuid", "subcluster", "size"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.subclusters.clear()
        self.activity.clear()
        return iter([])

    def close(self) -> None:
        pass


def cluster_active_feeds(stream: DataFrame, out: str, idle_days: float = IDLE_DAYS, late_days: float = LATE_DAYS) -> None:
    """Label each document of a stream with its feed's subcluster, and append the labels to ``out/labels``.

    ``stream``: rows ``seq, doc_uuid, feed_id, unit, threshold, embedded_at``.  The result names
    the feed, the first ``seq`` of the model (``model_since``), the document, its subcluster and
    that subcluster's size so far.  A feed's model ends when no document came for ``idle_days``
    after its latest one.  Where the stream is cut into micro-batches makes no difference, as long
    as a feed's documents come in ``seq`` order.  Documents more than ``late_days`` behind the
    whole stream are left out, since their feed's state may be gone.
    """
    spark = stream.sparkSession
    ship_package(spark)
    rows = (stream.where("embedded_at is not null").withWatermark("embedded_at", f"{int(late_days * 86400)} seconds")
            .select("feed_id", "seq", "doc_uuid", "unit", "threshold", F.unix_millis("embedded_at").alias("event_ms"), "embedded_at"))
    labels = rows.groupBy("feed_id").transformWithStateInPandas(FeedClusterer(int(idle_days * 86_400_000)), OUTPUT, "append", "eventTime")
    provider = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS_DB)  # typed state needs this one; the query keeps it
    try:
        query = (labels.writeStream.format("parquet").option("path", f"{out}/labels").option("checkpointLocation", f"{out}/_checkpoint")
                 .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(_PROVIDER, provider)


def expire_idle_feeds(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                      idle_days: float = IDLE_DAYS, late_days: float = LATE_DAYS) -> DataFrame:
    """Cluster the embedded stream per feed and forget feeds that went quiet; returns the labels."""
    out = out or scratch_dir(spark, "active-feeds")
    stream = read_stream_path(spark, source, "doc_vectors", 1) if source else read_stream(spark, root, "doc_vectors")
    usable = stream.where((V.quality_status("embedding", "model_version", V.DEFAULT_DIM) == "ok") & F.col("feed_id").isNotNull())
    rows = with_threshold(usable, feed_thresholds(spark, root)).withColumn("unit", V.unit_vector("embedding"))
    cluster_active_feeds(rows, out, idle_days, late_days)
    return spark.read.schema(OUTPUT).parquet(f"{out}/labels")
