"""Session helpers: shared folders for checkpoints and job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.churnlab.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.  Only
    in local mode, and only when nothing is configured, a fresh folder is made so
    that tests and single-machine runs can checkpoint.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if conf:
        if not current:
            sc.setCheckpointDir(conf)
        return conf
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    path = tempfile.mkdtemp(prefix="churnlab-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for job outputs (tables, reports) below the shared output root.

    The root is ``spark.churnlab.output.dir`` when set, else a folder next to the
    checkpoints.  Each call with ``parts`` returns a stable sub-path so that a
    rerun overwrites its own earlier output.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/churnlab-output"
    return "/".join([root.rstrip("/"), *parts])


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of a job."""
    return output_dir(spark, name, uuid.uuid4().hex[:12])


def input_name(root: str) -> str:
    """A folder name that stands for one input folder, to keep its outputs apart from others'."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system that Spark reads, is a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return place.getFileSystem(conf).getFileStatus(place).isDirectory()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``churnlab`` importable in Python workers (for Arrow UDFs).

    Where the package is installed on every executor this is a no-op in effect;
    otherwise a zip of the package is added with ``addPyFile``, which Spark
    distributes to executors itself.  Done once per SparkContext.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil
    pkg = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="churnlab-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "churnlab"), "zip",
                                  root_dir=os.path.dirname(pkg), base_dir="churnlab")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


#: Folders that ``materialize`` wrote in this process, by the DataFrame that reads them.
_WRITTEN: WeakKeyDictionary = WeakKeyDictionary()


def materialize(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used for intermediates that several passes read: they are computed once, a
    lost executor re-reads the written files instead of recomputing the chain,
    and later plans see the real (small or large) size of the data.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/churnlab-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark.read.parquet(path)
    _WRITTEN[written] = path
    return written


def discard(*tables) -> None:
    """Delete tables that ``materialize`` returned, once nothing that is still to run reads them."""
    for table in tables:
        spark, path = table.sparkSession, _WRITTEN.pop(table)
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
