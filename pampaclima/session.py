"""Session settings for the jobs.

On a cluster the session comes from the platform; ``tune`` applies the SQL
settings the jobs rely on (adaptive execution with partition coalescing and
skew splitting, UTC time zone, streaming state kept in RocksDB).
``local_session`` builds a single-machine session for trial runs and tests.
"""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Rows that one task sorts or joins at a time.
ROWS_PER_TASK = 300_000

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state in RocksDB on executor disk, not in the JVM heap, with
    # changelog checkpoints so a commit uploads only the changed keys.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pampaclima") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    The session setting wins; the context's checkpoint folder is pointed at
    it so ``DataFrame.checkpoint`` writes there too.  Only a local session
    without the setting gets a fresh folder of its own, kept by the context;
    a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    named = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not named and not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="pampaclima-checkpoints-"))
    return (named or sc.getCheckpointDir()).rstrip("/")


def partitions_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Partitions for an exchange of ``rows``, so that a task's share stays the
    same however many there are.

    Monthly series compress so well that Spark, which goes by the exchanged
    bytes, would put many millions of rows into one task.  The rows of a stored
    table are counted from its file footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_task))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Jobs that scan one intermediate table many times (iterative model fits)
    use it so each pass reads the written rows instead of recomputing the
    lineage, and a lost executor costs a re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
