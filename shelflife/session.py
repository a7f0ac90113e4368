"""Spark session settings and shared storage locations.

The jobs rely on three session properties: UTC as the session time zone (a
day is always 24 hours and timestamps print as UTC), adaptive query execution
(runtime broadcast conversion, partition coalescing and skew-join splitting)
and a shared checkpoint folder that survives executor loss.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; a cluster deployment sets them in its defaults.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Files of a checkpointed DataFrame go once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shelflife",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Settings of a running session that reports rely on, whoever created the session.
REPORT_CONF = {
    # Report dates, hours and printed times are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Prune the snapshot history by a bloom filter of the live shipments, however large their table is.
    # The filter itself stays within spark.sql.optimizer.runtime.bloomFilter.maxNumBits.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    # Split a hot shipment in a join even if the aggregate after it needs another shuffle then.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Apply ``REPORT_CONF`` to the session."""
    for key, value in REPORT_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    That is the folder registered on the context, else the one that
    ``spark.checkpoint.dir`` names. Only a local master may do without either:
    it gets a temporary folder. On a cluster each executor would write to its
    own disk there, so a missing setting is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.split("[")[0] == "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="shelflife-ckpt-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


_work_dirs: list[tuple[SparkSession, str]] = []


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root, removed when the application ends."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    if not _work_dirs:
        atexit.register(delete_work_dirs)
    _work_dirs.append((spark, path))
    return path


def delete_work_dirs() -> None:
    """Remove the folders that ``new_work_dir`` made in this process; their tables can't be read afterwards."""
    while _work_dirs:
        spark, path = _work_dirs.pop()
        jvm = spark.sparkContext._jvm
        if jvm is None or spark.sparkContext._jsc is None:  # the session has been stopped
            continue
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def store_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts the lineage like a checkpoint, survives the loss of executors, is
    compressed, and tells the optimizer the real size of the result.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``: for a result that must not be recomputed, such as rows derived
    from the table that they are appended to."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
