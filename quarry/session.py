"""Session construction and the shared folders jobs write to.

Jobs that store tables or checkpoints write below one *work root*. On a cluster this is the
shared folder named by ``spark.checkpoint.dir``; when that setting is absent the session's
``spark.sql.warehouse.dir`` is used instead, since it too names storage every executor can
reach. Nothing is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import io
import os
import time
import types
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, partitions: int | None = None, app: str = "quarry",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: adaptive execution, UTC, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if partitions:
        conf["spark.sql.shuffle.partitions"] = str(partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: ``spark.checkpoint.dir`` or the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and root.startswith(("/", "file:")):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder: {root} may be local to each machine")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a checkpoint folder the cluster set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark) + "/_checkpoints")


def run_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """A new, empty output folder for one run of a job (time-ordered name, unique suffix).

    One-shot jobs write here, so a rerun never deletes or overwrites an earlier run's files.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{job_dir(spark, job, source_root)}/run={stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """Stable output folder of one job run over one input root.

    The same job over the same inputs always lands in the same folder, so a rerun replaces or
    resumes its own output instead of adding a second copy.
    """
    digest = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12] \
        if "://" not in source_root else hashlib.sha1(source_root.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/quarry/{job}/{digest}"


_SHIPPED: set[tuple[str, str]] = set()


def _package_zip(package_dir: str, package_name: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    arc = os.path.join(package_name, os.path.relpath(full, package_dir))
                    info = zipfile.ZipInfo(arc, date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    return buf.getvalue()


def ship_package(spark: SparkSession, package: types.ModuleType) -> None:
    """Make ``package`` importable by the executors' Python workers, once per application.

    Steps that run Python on executors (pandas UDFs, ``mapInPandas``) refer to functions of
    this package by module name. The package is zipped, written once to the shared work root
    (named by its content, so concurrent jobs agree) and added with ``addPyFile``, which is
    what ``--py-files`` does at submit time. Nothing happens when it was already shipped.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, package.__name__)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(package.__file__))
    data = _package_zip(package_dir, package.__name__.split(".")[0])
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{work_root(spark)}/_pyfiles/{package.__name__}-{digest}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
