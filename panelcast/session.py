"""Spark session helpers and the shared work folder.

Jobs that write intermediate or final files put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is missing
and Spark runs in local mode do we create one ourselves (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "panelcast",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset and the
    session is local, a private folder is created and registered, so local runs
    behave like a cluster run.  On a cluster an unset value is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="panelcast-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared root for one job output."""
    return f"{checkpoint_root(spark)}/panelcast/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the file instead of recomputing
    the plan) and lets several consumers share one computation.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``panelcast`` importable in Python workers (once per context).

    Vectorized UDFs and batch transforms refer to library functions by module,
    so executors need the package.  On a cluster it is normally installed on
    the executors or passed with ``--py-files``; when the shared folder is a
    local path (local mode) the package is zipped there and added here.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_panelcast_shipped", False):
        return
    root = checkpoint_root(spark)
    local = root.startswith("file:") or "://" not in root
    if local:
        import panelcast

        pkg_dir = os.path.dirname(os.path.abspath(panelcast.__file__))
        folder = work_path(spark, "package").replace("file:", "")
        os.makedirs(folder)
        archive = shutil.make_archive(
            os.path.join(folder, "panelcast"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="panelcast"
        )
        sc.addPyFile(archive)
    sc._panelcast_shipped = True
