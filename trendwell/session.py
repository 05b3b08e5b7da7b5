"""Session settings the jobs rely on, and the shared work folder.

The library never creates its own session: callers pass one.  ``configure``
applies the few settings that change plans (never results), and
``work_root`` names the shared folder where streaming jobs keep checkpoints
and staged rows: the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Per-batch caps rank up to this many rows per group; ranking limits at or
# below the threshold are applied before the shuffle (WindowGroupLimit).
WINDOW_GROUP_LIMIT = 20_000


def allow_rank_limit(spark: SparkSession, limit: int) -> None:
    """Let Spark apply a per-group rank limit of ``limit`` rows before the shuffle.

    Spark plans ``row_number() <= limit`` as a ``WindowGroupLimit`` on both
    sides of the shuffle only up to ``spark.sql.optimizer.windowGroupLimitThreshold``;
    this raises the threshold when it is lower, so a hot group is cut to
    ``limit`` rows in every task.  Results do not change.
    """
    conf = spark.conf
    current = int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if 0 <= current < limit:
        conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(limit))


def configure(spark: SparkSession) -> SparkSession:
    """Enable adaptive execution and pre-shuffle rank limits up to the feed cap.

    Results are independent of the session time zone (all bucketing works on
    epoch microseconds); UTC is set so that displayed times read as UTC.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    allow_rank_limit(spark, WINDOW_GROUP_LIMIT)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh folder is
    made and set as the session's checkpoint folder; on a cluster the setting
    is required, since executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="trendwell-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
