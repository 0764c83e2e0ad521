"""Session helpers: time zone, working folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOT: str | None = None


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Year filters, day and hour buckets and the text form of ``updated`` are
    all defined in UTC; the session zone decides how Spark renders them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Use a session setting for one step, unless the session has its own."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  When neither is set, a local run gets a private temporary
    folder, registered once per process; on a cluster, whose executors could
    not see that folder, it is an error.
    """
    global _LOCAL_ROOT
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the driver and all executors share"
        )
    if _LOCAL_ROOT is None:
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="quotewise-")
    sc.setCheckpointDir(_LOCAL_ROOT + "/rdd")
    return _LOCAL_ROOT


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its plan.

    Reliable checkpoints survive executor loss; iterative jobs call this
    between rounds so plans do not grow with the number of rounds.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then share one computation, and a lost executor costs no more
    than the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a materialised table of a few short columns for broadcasting.

    Its rows are counted first; a larger table is left to an ordinary join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
