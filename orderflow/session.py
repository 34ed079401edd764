"""Spark session set-up and the shared working folder.

Jobs that materialise intermediate results (streaming checkpoints, sinks, merged
tables, lineage cuts) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage so that a lost
executor's work can be recomputed elsewhere. Only when it is unset and Spark
runs in local mode does the library pick a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC session time, AQE with skew-join splitting,
# Arrow batches for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orderflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


_SHIPPED = False


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Pandas steps run inside Python workers, which may not have the package
    installed; pickling its functions by value makes them self-contained.
    """
    global _SHIPPED
    if _SHIPPED:
        return
    import orderflow
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(orderflow)
    _SHIPPED = True


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's materialised state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). If
    neither is set and the master is local, a private folder is created and
    registered as the checkpoint folder; on a cluster that is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="orderflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the working root for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
