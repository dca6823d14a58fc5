"""Session settings and the shared working folder.

Jobs that store tables or streaming checkpoints write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by every
executor, so a lost executor's work can be recomputed or re-read. Each run
takes its own fresh subfolder, so a job only ever overwrites files it made.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Settings a job of this package expects; AQE re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "orderlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A single-machine session (master ``local`` or ``local[n]``) without the
    setting gets a fresh folder, which is then set. Any other master must
    have the setting, since executors cannot see each other's local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that store tables")
    root = tempfile.mkdtemp(prefix="orderlens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique path for one run of ``job`` under the shared root.

    Nothing is created here: Spark's writers make the folder, on whatever
    file system the path names.
    """
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def remove_stored(spark: SparkSession, path: str) -> None:
    """Delete one stored intermediate table made by this process."""
    try:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    except (Py4JError, OSError, AttributeError):
        return  # the session has already ended; the folder stays


def materialize(df, spark: SparkSession | None = None, name: str = "stage"):
    """Write ``df`` as Parquet under a fresh shared folder and read it back.

    Cuts the lineage of an intermediate result used several times in one
    job (computed once instead of once per use), and survives the loss of
    the executors that computed it. The copy is removed when the process
    ends; results that read it must be written before that.
    """
    spark = spark or df.sparkSession
    path = new_run_dir(spark, name)
    atexit.register(remove_stored, spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
