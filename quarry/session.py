"""Session-level helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

# Config tables (jobs, run logs, catalog declarations) are broadcast only below this
# many rows; above it the join falls back to a shuffle that Spark plans itself.
BROADCAST_ROW_LIMIT = 200_000
# Folder under the shared root that holds what single runs write.
RUN_FOLDERS = "quarry-runs"


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, taken from ``spark.checkpoint.dir``.

    When the session names none (a local session in tests), a fresh folder is
    created and registered as the checkpoint directory, so that later calls and
    ``DataFrame.checkpoint`` use the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no earlier call has used."""
    return f"{shared_root(spark)}/{RUN_FOLDERS}/{name}-{uuid.uuid4().hex[:12]}"


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a config-sized table, after checking its row count."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def located(uri: str, root: str | None) -> str:
    """Physical folder for a declared location: under ``root`` when one is given
    (the scheme is dropped, bucket and prefix kept), else the URI itself."""
    if root is None:
        return uri
    rest = uri.split("://", 1)[-1].strip("/")
    return f"{root.rstrip('/')}/{rest}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers by adding it as a py-file.

    Done once per application; harmless where the package is installed on the
    executors already.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-py-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
