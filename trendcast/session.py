"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, streaming state and their output tables below it,
    so that a lost executor or a restarted driver finds them again. The
    setting must be present; a cluster names a shared file system here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor and the driver can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, store: str | None = None) -> str:
    """Where ``job`` keeps its tables and models.

    That is ``store`` if given, so that a later run finds them again, or else a
    fresh folder for one run below the shared folder.
    """
    return store.rstrip("/") if store else f"{shared_dir(spark)}/trendcast/{job}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/trendcast/rdd")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``trendcast`` importable in the Python workers of this application.

    Stages that run Python on the executors (``mapInPandas``) unpickle
    functions of this package there. Cluster deployments ship the package
    with the job (``--py-files`` or the executors' environment). When the
    shared folder is a local file system, as on a single machine, the
    package is zipped into it once per application and added with
    ``addPyFile``; otherwise nothing is done here.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    target_dir = f"{shared_dir(spark)}/trendcast/pyfiles/{app}"
    path = sc._jvm.org.apache.hadoop.fs.Path(target_dir)
    if path.getFileSystem(sc._jsc.hadoopConfiguration()).getUri().getScheme() != "file":
        return
    local_dir = path.toUri().getPath()
    root = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(local_dir, exist_ok=True)
    archive = os.path.join(local_dir, "trendcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
