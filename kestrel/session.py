"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or external tables
put them under the folder named by ``spark.checkpoint.dir``; on a cluster that
folder is shared storage, so lost executors and restarted drivers find it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster run wants for these jobs: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, and splits skewed
# join partitions (one user holds about a tenth of all clicks).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the per-session settings that results depend on.

    Timestamps are UTC everywhere; replaced partitions of output tables are
    only those a write touches, which makes per-batch writes idempotent.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def limit_text_batches(spark: SparkSession) -> None:
    """Send texts to Python workers a few MB at a time, however long they are.

    Spark's own limit is a number of rows and many times as many bytes, which
    the executor and its worker hold several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context). Only a local session without either gets a fresh
    temporary folder; a cluster session must name shared storage.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage")
        root = tempfile.mkdtemp(prefix="kestrel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/kestrel/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return it with a short lineage.

    Used where a result feeds several writes or a later stage re-reads it:
    it is computed once, and a lost executor does not force a recomputation
    from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
