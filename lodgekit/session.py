"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("lodgekit")

# Settings a job session should carry (the caller owns the session; these are
# applied by `configure` only where the caller has not set them).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF where the session leaves a setting unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    On a cluster this must be set to a folder every executor can reach. Only
    when the session has none (a local run) is a private folder created and
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    local = tempfile.mkdtemp(prefix="lodgekit-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Default location of one run's output table: a new folder inside the shared folder.

    Every call names another folder, so a later run never replaces what an
    earlier one returned.
    """
    return os.path.join(shared_dir(spark), "lodgekit", uuid.uuid4().hex, name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas-function operators).

    Zips the package's own source once per application and adds it with
    `addPyFile`, as `--py-files` would: the archive is code, built next to
    the driver process, and Spark copies it to every executor itself.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="lodgekit-code-"), "lodgekit")
    archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir), os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
