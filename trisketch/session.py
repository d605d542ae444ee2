"""Session settings and the shared working folder.

Jobs that must survive lost executors write intermediate tables and
streaming checkpoints under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions at run time; ANSI mode turns overflow into an
# error instead of a wrong number.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete checkpoint files of intermediates it no longer needs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "trisketch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only locally.

    The folder already registered with the context comes first, so streaming
    state and checkpoints share one place; then ``spark.checkpoint.dir``.
    When neither is set on a local master, a fresh temporary folder is made
    and registered; on a cluster that is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    d = (spark.sparkContext.getCheckpointDir()
         or spark.conf.get("spark.checkpoint.dir", None))
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for jobs that "
                "write intermediate tables or streaming checkpoints")
        d = tempfile.mkdtemp(prefix="trisketch-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    base = shared_dir(spark)
    path = base.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for intermediates that several branches of one plan read: the
    shuffle that built them runs once, and a lost executor costs a re-read
    of the written files instead of a recomputation of the whole lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows that one task should aggregate at most: if hardly any repeat, they take some 200 MB.
TASK_ROWS = 1_000_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks that ``rows`` are dealt to before an aggregate whose keys hardly repeat.

    Left to the planner, tasks get equal shares of compressed bytes, which can
    hold many millions of short rows.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def save_table(df, name: str = "table"):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    For large tables of plain columns: they take less space than a checkpoint,
    which holds whole rows uncompressed, and are read much faster.  How rows lie
    in partitions is not kept.
    """
    path = new_work_dir(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class PassTable:
    """A table that a loop makes anew in each pass, kept as Parquet files.

    A checkpoint keeps what the planner knows about its rows.  In a loop that
    multiplies with each pass, until planning takes far longer than the work;
    files forget it.  Only the latest table stays on disk.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_work_dir(spark, name)
        self._passes = 0

    def save(self, df):
        """Write ``df``, which may read the table before it, and read it back."""
        df.write.parquet(f"{self._folder}/{self._passes}")
        if self._passes:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._passes - 1}")
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        self._passes += 1
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{self._passes - 1}")
