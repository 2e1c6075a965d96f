"""Session helpers: the shared work folder and table access."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  Only a local-mode session without either gets a fresh
    temporary folder; a cluster must name a shared folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="listinglens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet.

    Any other failure to read is raised: an unreadable table is not an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


_MATERIALISED: dict[tuple, str] = {}


def materialise(spark: SparkSession, key: tuple, build) -> DataFrame:
    """Write ``build()`` once per application under the work root and read it back.

    Derived tables that several jobs share (the vector index, for one) are
    written as Parquet so that later plans start from a short lineage and
    a lost executor never forces the whole derivation to rerun.
    """
    full_key = (spark.sparkContext.applicationId,) + key
    path = _MATERIALISED.get(full_key)
    if path is None:
        path = run_folder(spark, "_".join(str(k) for k in key[:1]))
        build().write.mode("errorifexists").parquet(path)
        _MATERIALISED[full_key] = path
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Python UDFs of the package run on executors; the package is zipped to
    the work root and added with ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    base = work_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        # Spark serves files added on the driver to every executor.
        base = tempfile.mkdtemp(prefix="listinglens-pkg-")
    local = f"{base}/pkg-{uuid.uuid4().hex[:8]}/listinglens.zip"
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(local)
    _SHIPPED.add(app)


class session_conf:
    """Set SQL confs for the actions run inside the block, then restore them.

    Used to shrink Arrow batches around jobs whose rows are large (page
    bodies of up to tens of kilobytes), so a Python worker never holds
    thousands of pages at once.
    """

    def __init__(self, spark: SparkSession, values: dict):
        self.spark = spark
        self.values = values
        self.saved: dict = {}

    def __enter__(self):
        for key, value in self.values.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, str(value))
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False
