"""Session settings, the run clock and the shared checkpoint folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

AS_OF_CONF = "tallyhouse.as_of"

#: Folders written by ``stored`` in this process.
_STORED: list[str] = []
#: How often they were dropped. Whoever reuses stored tables has to look at it.
_DROPS = [0]


def times_dropped() -> int:
    """How often ``drop_stored`` has run: tables stored before the last time are gone."""
    return _DROPS[0]


def build_session(master: str | None = None, app_name: str = "tallyhouse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for warehouse jobs.

    Adaptive execution re-plans joins and aggregations from runtime sizes:
    it coalesces small shuffle partitions, splits skewed join partitions
    (a hot product or customer key) and turns a sort-merge join into a
    broadcast join when one side turns out small. The session clock is UTC so
    that dates and the run's as-of timestamp never shift with the host.
    Streaming state lives in RocksDB, which spills to disk, so de-duplication
    state that grows with the data never has to fit in executor memory.
    Spark removes checkpoint files of DataFrames that are no longer
    referenced, so lineage cuts do not pile up in the shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def resolve_as_of(spark: SparkSession, as_of=None) -> dt.datetime:
    """The run's as-of timestamp (UTC, whole seconds), fixed once per run.

    An explicit value wins; otherwise the session setting ``tallyhouse.as_of``.
    Without either, the current time is taken once and recorded in the
    session, so every job of the session uses the same clock. Every rule that
    depends on the clock (birth date bounds, load date stamps, recency) reads
    this one value.
    """
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of is None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        spark.conf.set(AS_OF_CONF, now.isoformat(sep=" "))
        return now
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of)).replace(tzinfo=None, microsecond=0)


def join_by_hash(spark: SparkSession) -> None:
    """Let adaptive execution join by hash where no task gets more than 64 MB
    of the smaller side. A merge join has each task sort its order lines first,
    and those of a frequent product or customer are many. A session with a
    limit of its own keeps it."""
    limit = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    if spark.conf.get(limit) in ("0", "0b"):
        spark.conf.set(limit, "64m")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and scratch tables.

    Reads ``spark.checkpoint.dir`` from the session. On a cluster it must be
    set to a folder every executor can reach. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "that every executor can reach")
    path = tempfile.mkdtemp(prefix="tallyhouse-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{name}-{stamp}-{os.getpid()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared scratch folder and
    return it as read back.

    This cuts the lineage: what follows reads the table, so a lost executor
    costs only the tasks it was running, and columns that are not needed are
    not read. The tables stay until ``drop_stored`` is called.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    _STORED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_stored(spark: SparkSession) -> int:
    """Delete the tables that ``stored`` has written in this process, once no
    result that reads them is needed any more. Returns how many."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dropped = 0
    _DROPS[0] += 1
    while _STORED:
        path = hadoop(_STORED.pop())
        dropped += bool(path.getFileSystem(conf).delete(path, True))
    return dropped
