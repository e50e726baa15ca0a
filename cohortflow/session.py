"""Session settings and the shared working folder.

Jobs that stage tables or keep streaming progress write under the folder the
cluster names in `spark.checkpoint.dir`, which must be shared storage on a
cluster. Only when that setting is absent in a local-mode session (a local run or a
test) is a fresh local folder made and registered as the checkpoint folder;
on a cluster the missing setting is an error.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_APP_SUBDIR = "cohortflow"


def use_utc(spark: SparkSession) -> None:
    """Clinical times are UTC instants; month and day boundaries are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_ROOTS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Root of this package's working data: `<checkpoint folder>/cohortflow`.

    The checkpoint folder is `spark.checkpoint.dir`, or the folder already
    registered with the SparkContext. In local mode without either, a fresh
    local folder is made once per application and registered (the setting
    itself cannot change once the session runs).
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="cohortflow-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/") + "/" + _APP_SUBDIR


def export_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder of one application's export from one input folder; a later export replaces the earlier one."""
    key = hashlib.sha256(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/exports/{spark.sparkContext.applicationId}/{purpose}-{key}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
