"""Session helpers: building a session and finding shared work folders.

Jobs never pick their own scratch location.  Anything they write that must
survive executor loss (checkpoints, exported folders, saved models) goes
under the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "kestrel",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library is tuned for.

    ``checkpoint_dir`` is applied only when the session has none yet, so a
    cluster-wide setting always wins.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by the session for checkpoints and job output.

    A session on a local master (one machine, so its disk is every
    executor's disk) without a setting gets a fresh temporary folder; on a
    cluster the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and required and spark.sparkContext.master.startswith("local"):
            import tempfile
            root = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "this job writes intermediate data; set spark.checkpoint.dir to a "
            "folder every executor can reach")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Queries run inside use ``value`` for ``key``; the session's own value comes back afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Work sent to executors refers to library functions by module name, so the
    package is zipped on the driver and distributed with ``addPyFile``.
    Nothing happens when workers can already import it.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_kestrel_shipped", False):
        return
    if os.environ.get("KESTREL_ON_WORKER_PATH") == "1":
        sc._kestrel_shipped = True
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, archive = tempfile.mkstemp(prefix="kestrel-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._kestrel_shipped = True
