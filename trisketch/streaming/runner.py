"""Running streaming queries to completion and guarding their saved state."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StateMismatch(RuntimeError):
    """Raised when saved state was built under other parameters."""


def _local(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    return None if "://" in path else path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file on any Hadoop file system."""
    local = _local(path)
    if local is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "w") as fh:
            fh.write(text)
        return
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    local = _local(path)
    if local is not None:
        if not os.path.exists(local):
            return None
        with open(local) as fh:
            return fh.read()
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""


def path_exists(spark: SparkSession, path: str) -> bool:
    local = _local(path)
    if local is not None:
        return os.path.exists(local)
    fs, p = _fs(spark, path)
    return fs.exists(p)


def guard_state(spark: SparkSession, state_dir: str, params: dict) -> None:
    """Record ``params`` beside the state, or refuse if other ones are recorded.

    A sketch resumed under another depth, width or set of coefficients would
    silently mix incompatible counters, so resuming requires equal values.
    """
    path = state_dir.rstrip("/") + "/_params.json"
    text = json.dumps(params, sort_keys=True, default=str)
    saved = read_text(spark, path)
    if saved is None:
        write_text(spark, path, text)
    elif json.loads(saved) != json.loads(text):
        raise StateMismatch(
            f"state in {state_dir} was saved under {saved}; refusing to resume under {text}")


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None,
                      should_stop=None, poll_s: float = 0.2) -> None:
    """Wait until the query ends (input exhausted) or ``should_stop()`` holds.

    Failures inside the query are raised here instead of being lost; with
    ``timeout_s``, a query still running after so many seconds is stopped and
    reported.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while query.isActive:
            if should_stop is not None and should_stop():
                break
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
            query.awaitTermination(poll_s)
    finally:
        if query.isActive:
            query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def start_available_now(df: DataFrame, checkpoint: str, foreach_batch,
                        output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``df`` with an available-now trigger and a ``foreachBatch`` sink."""
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(foreach_batch).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    return w.start()
