"""Session-level helpers: the shared work folder and table reading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting (tests, a laptop) gets a fresh temporary
    folder, which is then recorded in the session so later calls reuse it.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="colscope-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps don't repeat its work."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``colscope`` importable by the Python workers of this session.

    Python UDFs refer to the package's modules by name.  When the package is
    not installed on the executors, this zips it once per SparkContext and
    adds the archive with ``addPyFile`` (the programmatic ``--py-files``).
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="colscope-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "colscope"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="colscope")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
