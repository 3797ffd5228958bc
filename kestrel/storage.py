"""Where jobs keep the tables and checkpoints they write for themselves.

Intermediate tables, stream checkpoints and quarantine tables live under the
shared folder the cluster names in ``spark.checkpoint.dir``, never in a
machine-local temporary folder, so that any executor can read them back and
a job survives the loss of the machine that wrote them.  Each run takes a new
sub-folder, so reruns never clobber a folder another run is still reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails clearly when a cluster has none set.

    In local mode all tasks run on this machine, so a temporary folder of it
    serves a session without the setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="kestrel-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared root.

    With ``run`` given the folder is stable, so a rerun of the same run
    overwrites its own output instead of adding a copy.
    """
    return f"{shared_root(spark)}/kestrel/{job}/{run or uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the session's shared folder.

    Spark sets the context's checkpoint folder from ``spark.checkpoint.dir``
    at start-up; when the setting was given later, apply it now.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(spark))
