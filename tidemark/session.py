"""Session helpers: a tuned SparkSession for jobs and the shared work folder.

Jobs never invent machine-local scratch space on a cluster.  Intermediate tables,
streaming checkpoints and job outputs live under the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets a
fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings every tidemark job relies on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a local-mode
    session without either gets a fresh private folder, which is then registered as the
    checkpoint dir so ``DataFrame.checkpoint()`` uses it too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark)
    path = f"{base}/tidemark/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``tidemark`` importable in Python workers of a local-mode session.

    Steps that run Python on executors (pandas functions, per-partition writers) pickle
    functions by reference to this package.  On a cluster the package is deployed with
    the job (``--py-files`` or an installed wheel), so nothing is done there.  In local
    mode the package is zipped once per application and added to the SparkContext.
    """
    import zipfile
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    root = Path(__file__).resolve().parent
    base = shared_dir(spark)
    local = base.startswith("file:") or "://" not in base
    folder = run_dir(spark, "library").removeprefix("file:") if local else tempfile.mkdtemp(prefix="tidemark-lib-")
    target = folder + "/tidemark.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in root.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("tidemark") / path.relative_to(root))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
