"""Spark session defaults and the shared work folder.

Jobs that write (ingest, normalize, repair, streaming) need a folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; the
library reads that setting and never invents a machine-local folder on a
cluster. Only a local-mode session without the setting (a laptop or a test)
gets a fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "ledgerflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local-mode
    session without it gets a new temp folder, which is also registered as the
    session's checkpoint directory so ``DataFrame.checkpoint()`` works.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder "
            "that every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    run_id = f"{purpose}-{uuid.uuid4().hex[:12]}"
    return root.rstrip("/") + "/ledgerflow-runs/" + run_id

