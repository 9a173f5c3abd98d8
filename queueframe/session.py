"""Session helpers: a tuned local session and the shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every queueframe job relies on: UTC wall clock for event time, AQE for
# runtime re-planning of the ack joins and for skewed keys.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "queueframe",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.  Only a
    local-mode session without one gets a fresh folder of its own; a cluster must name
    a shared folder, because executors on other hosts cannot see a local one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="queueframe-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in this session's Python workers.

    Python code that runs in tasks (the ``mq`` data source, providers) is imported by
    the workers.  When the package is not installed there, it is zipped once per Spark
    context and added with ``addPyFile``, the programmatic form of ``--py-files``.
    ``package_dir`` defaults to the queueframe package itself.
    """
    import os
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    parent, name = os.path.split(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc = spark.sparkContext
    sc.addPyFile(archive)
    # Python planners of data sources run beside the Spark driver and read their path
    # from the environment captured when a source is registered, not from addPyFile.
    current = sc.environment.get("PYTHONPATH", "")
    sc.environment["PYTHONPATH"] = archive + (os.pathsep + current if current else "")
    _SHIPPED.add(key)
