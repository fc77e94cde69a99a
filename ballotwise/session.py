"""Session settings and shipping this package to Python workers."""

from __future__ import annotations

import importlib.util
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# splitting, and Arrow for the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_SHIPPED_ATTR = "_ballotwise_shipped"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings above; extra settings override them."""
    builder = SparkSession.builder.master(master).appName("ballotwise")
    settings = {
        **DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``ballotwise`` importable by Python workers, once per context.

    The package folder is zipped and added with ``addPyFile``, the same
    as ``--py-files`` on submit, so pandas UDFs resolve on executors.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    spec = importlib.util.find_spec("ballotwise")
    if spec is None or not spec.submodule_search_locations:
        return
    pkg_dir = list(spec.submodule_search_locations)[0]
    root = os.path.dirname(pkg_dir)
    fd, zip_path = tempfile.mkstemp(prefix="ballotwise-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zip_path)
    setattr(sc, _SHIPPED_ATTR, True)
