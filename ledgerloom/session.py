"""Session settings and shared storage locations.

Jobs that must cut lineage or persist intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session,
whose executors all run on this machine, gets a temporary folder when the
setting is missing.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: adaptive execution re-plans joins and merges
# small shuffle partitions at run time, skew handling splits hot partitions,
# checkpoint files are removed once nothing refers to them, and all calendar
# arithmetic is done in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerloom",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``conf`` entries override the defaults, e.g. ``spark.sql.shuffle.partitions``
    sized so that one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: jobs that persist state need a folder
    every executor can reach, and a local temporary folder is not one.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        # A local-mode session runs on one machine, so a private folder is
        # shared by all of its executor threads.
        folder = tempfile.mkdtemp(prefix="ledgerloom-checkpoints-")
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all "
        "executors before running jobs that persist intermediate tables"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerloom/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Code that runs in Python workers (the delivered-file splitter) is
    pickled by reference to its module. Workers started outside the folder
    holding the package, or on machines without it installed, get it from a
    zip added with ``addPyFile``, once per SparkContext.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-pyfiles-"), "ledgerloom.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
