"""Session helpers: settings every job relies on and where scratch state lives."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Report in UTC.

    Event times are parsed into instants independently of the session zone,
    but dates, displayed timestamps and collected values follow the session
    zone, and every report of this package is defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, replayable sinks and lineage cuts live below it so
    that they survive the loss of an executor.  Jobs never invent a
    machine-local folder; the cluster (or a test) must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and shuffle sizes from runtime statistics: it turns a
    sort-merge join into a broadcast join only once the small side's actual
    size is known, splits skewed shuffle partitions, and coalesces tiny ones.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark
