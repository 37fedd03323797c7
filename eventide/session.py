"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times in the inputs are epoch values; window bounds, dates and the
    text forms of times are all defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs that must survive the
    loss of an executor live below it. The setting belongs to the cluster; a
    job never invents one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a scratch folder and read back, so that later steps don't run its plan again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas functions).

    A zip of the package is built on the driver once per application, and Spark
    sends it to every executor, whatever kind of folder the checkpoint root is.
    Stateful streams also start a worker on the driver. It gets no sent files, so
    it finds the zip by its path.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="eventide-")) / f"{package.name}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in package.rglob("*.py"):
            archive.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(target))
    sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [str(target), sc.environment.get("PYTHONPATH")]))
    _SHIPPED.add(sc.applicationId)
