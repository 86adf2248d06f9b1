"""Session settings and the scratch location for written tables.

Jobs that cut lineage or materialize intermediate tables write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting names
shared storage, so written tables survive the loss of any executor.  It is
only filled in here when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; AQE re-plans joins and
# coalesces or splits shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Limits of batches of rows, for tables of long texts: the setting, Spark's default and ours.
BATCH_LIMITS = [
    ("spark.sql.execution.arrow.maxBytesPerBatch", f"{64 << 20}b", f"{1 << 20}b"),
    ("spark.sql.parquet.columnarReaderBatchSize", "4096", "512"),
]


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "textflock") -> SparkSession:
    """A local session for tests and small runs, UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "16g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session.  Where it names none, a new folder under ``/tmp`` of
    Hadoop's default file system is set, which on a cluster is shared storage; a
    cluster whose default is the local file system must name a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        path = sc._jvm.org.apache.hadoop.fs.Path(f"/tmp/textflock-{uuid.uuid4().hex}")
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if fs.getScheme() == "file" and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = path.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/textflock/{name}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers.

    Jobs that run Python kernels call this first.  The package is zipped
    into the checkpoint folder and added with ``addPyFile`` once per
    context; a deployment that already ships it (``--py-files``) is not
    affected.  Where the session has Spark's default for one of
    ``BATCH_LIMITS``, it is lowered too: each task holds several copies of a batch.
    """
    import io
    import os
    import zipfile

    for key, default, limit in BATCH_LIMITS:
        if spark.conf.get(key, None) == default:
            spark.conf.set(key, limit)
    sc = spark.sparkContext
    if getattr(sc, "_textflock_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{checkpoint_root(spark)}/textflock-pkg-{uuid.uuid4().hex}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._textflock_shipped = True


def materialize(df, name: str, codec: str = "snappy", rows_per_file: int = 0):
    """Write ``df`` under the checkpoint root and return it read back.

    This cuts lineage like ``checkpoint()`` but costs one job: an eager
    reliable checkpoint computes its input once to count it and again to
    write it.  The table lives in shared storage, so later stages survive
    the loss of any executor.

    The codec ``zstd`` suits large tables: its buffers are reused, while those of
    ``snappy`` pile up outside the heap.  But Spark judges by the size of the files
    what to broadcast, so tables that are unpacked for a join keep ``snappy``.

    ``rows_per_file`` is for rows of some megabytes each: a reader's batch never spans
    files, so it bounds the batch.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.option("compression", codec).option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
