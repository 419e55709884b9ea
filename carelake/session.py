"""Session helpers: the shared output folder and a local session for tests
and single-machine runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.
    Only a local-mode session without the setting gets a fresh local folder,
    which is then also used for checkpoints.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
        base = tempfile.mkdtemp(prefix="carelake-")
        try:
            spark.conf.set("spark.checkpoint.dir", base)
        except Exception:
            pass
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/carelake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, for results that
    a job uses more than once. A lost executor loses none of it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions_for(table: DataFrame, rows: int = 500_000) -> int:
    """Partitions for a shuffle of ``table``, with about ``rows`` rows in each, so that the
    memory of a task doesn't grow with the table. Counting a Parquet table reads no column."""
    usual = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-table.count() // rows))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def local_session(cores: int = 8, app: str = "carelake", **conf) -> SparkSession:
    """A local session sized for development: shuffle partitions match the
    cores, adaptive execution on, Spark UI off, UTC session time zone."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.sql.shuffle.partitions", str(cores))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC"))
    for k, v in conf.items():
        b = b.config(k.replace("_", "."), v)
    return b.getOrCreate()
