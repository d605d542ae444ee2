"""Streaming jobs whose saved state stays within a fixed size, however long the stream runs.

* ``frequent_items``: a fixed number of counters for each port.  When more items
  are counted, the largest count that finds no place is taken off all others, so
  each such loss is spread over many counters and stays a small share of the stream.
* ``sampled_edges``: the edges of lowest random priority of each graph.  Priorities
  are hashes of the edge, so repeats change nothing, and all distinct edges are
  equally likely to stay.

Every epoch saves the whole state and reads only the one before; a replayed epoch
writes the same state again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.frequency import ranked_top_k
from ..operators.graph import canonical_edges
from ..operators.triangles import count_triangles
from ..session import materialize
from ..sources.items import parse_items
from .epochs import commit_epoch, last_epoch, read_snapshot, write_epoch
from .runner import guard_state, run_to_completion, start_available_now

COUNTERS = "port int, item bigint, freq bigint"
PORTS = "port int, n_items bigint"
SAMPLE = "graph_id bigint, u bigint, v bigint, priority bigint"
CUTS = "graph_id bigint, cut bigint"
# Priorities are whole numbers below this power of two, and are first compared by their upper bits.
PRIORITY_BITS, UPPER_BITS = 53, 20


def keep_counters(freqs: DataFrame, counters: int, by: str = "port") -> DataFrame:
    """At most ``counters`` items of each group, less the largest count that finds no place."""
    top = ranked_top_k(freqs, counters + 1, by)
    lost = F.max(F.when(F.col("rank") > counters, F.col("freq"))).over(Window.partitionBy(by))
    return (top.withColumn("freq", F.col("freq") - F.coalesce(lost, F.lit(0)))
            .where(F.col("freq") > 0).select(by, "item", "freq"))


def frequent_items(stream: DataFrame, root: str, checkpoint: str, counters: int = 400,
                   timeout_s: float | None = None, should_stop=None) -> None:
    """Keep ``counters`` counts for each port of an item stream.

    No count is above the item's frequency, and none is below it by more than
    the port's number of items divided by ``counters + 1``.
    """
    guard_state(stream.sparkSession, checkpoint, {"counters": counters})

    def sink(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        found = materialize(parse_items(df, on_error="drop").groupBy("port", "item")
                            .agg(F.count(F.lit(1)).alias("freq")))
        saved = read_snapshot(spark, root, "counters", COUNTERS, epoch_id - 1)
        both = saved.unionByName(found).groupBy("port", "item").agg(F.sum("freq").alias("freq"))
        lengths = (read_snapshot(spark, root, "ports", PORTS, epoch_id - 1)
                   .unionByName(found.select("port", F.col("freq").alias("n_items")))
                   .groupBy("port").agg(F.sum("n_items").alias("n_items")))
        write_epoch(keep_counters(both, counters), root, "counters", epoch_id)
        write_epoch(lengths, root, "ports", epoch_id)
        commit_epoch(spark, root, epoch_id)

    run_to_completion(start_available_now(stream, checkpoint, sink), timeout_s, should_stop)


def read_frequent_items(spark: SparkSession, root: str, share: float = 0.01, counters: int = 400) -> DataFrame:
    """``(port, item, estimate, n_items)`` of all items that make up ``share`` of their port's stream.

    Items down to that share less ``1 / (counters + 1)`` can be among them.
    """
    last = last_epoch(spark, root)
    found = read_snapshot(spark, root, "counters", COUNTERS, last)
    return (found.join(read_snapshot(spark, root, "ports", PORTS, last), "port")
            .where(F.col("freq") >= F.col("n_items") * (share - 1 / (counters + 1)))
            .select("port", "item", F.col("freq").alias("estimate"), "n_items"))


def lowest_priorities(edges: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The ``size`` edges of lowest priority of each graph, and the lowest priority left out.

    Edges are first counted by the upper bits of their priority.  That shows how far
    the lowest ones reach, and only those are brought together and sorted.
    """
    upper = F.shiftright("priority", PRIORITY_BITS - UPPER_BITS)
    so_far = F.sum("n").over(Window.partitionBy("graph_id").orderBy("upper"))
    reach = (edges.groupBy("graph_id", upper.alias("upper")).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("so_far", so_far).where(F.col("so_far") - F.col("n") <= size)
             .groupBy("graph_id").agg(F.max("upper").alias("reach")))
    order = Window.partitionBy("graph_id").orderBy("priority", "u", "v")
    low = materialize(edges.join(F.broadcast(reach), "graph_id").where(upper <= F.col("reach")).drop("reach")
                      .withColumn("rank", F.row_number().over(order)))
    return low.where(F.col("rank") <= size), low.where(F.col("rank") == size + 1).select(
        "graph_id", F.col("priority").alias("cut"))


def sampled_edges(stream: DataFrame, root: str, checkpoint: str, size: int, seed: int = 0,
                  timeout_s: float | None = None, should_stop=None) -> None:
    """Keep a random sample of ``size`` distinct edges of each graph of an edge stream.

    ``stream`` has ``graph_id``, ``src`` and ``dst``; direction, repeats, self-loops and
    rows with a null end don't matter.
    """
    guard_state(stream.sparkSession, checkpoint, {"size": size, "seed": seed})
    priority = F.shiftrightunsigned(F.xxhash64("u", "v", F.lit(seed)), 64 - PRIORITY_BITS).alias("priority")

    def sink(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        cuts = read_snapshot(spark, root, "cuts", CUTS, epoch_id - 1)
        new = (canonical_edges(df).select("graph_id", "u", "v", priority).join(F.broadcast(cuts), "graph_id", "left")
               .where(F.col("cut").isNull() | (F.col("priority") < F.col("cut"))).drop("cut"))
        saved = read_snapshot(spark, root, "sample", SAMPLE, epoch_id - 1)
        kept, left_out = lowest_priorities(materialize(saved.unionByName(new).distinct()), size)
        seen = df.select("graph_id", F.lit(None).cast("long").alias("cut")).distinct()
        write_epoch(kept.drop("rank"), root, "sample", epoch_id)
        write_epoch(cuts.unionByName(left_out).unionByName(seen).groupBy("graph_id").agg(F.min("cut").alias("cut")),
                    root, "cuts", epoch_id)
        commit_epoch(spark, root, epoch_id)

    run_to_completion(start_available_now(stream, checkpoint, sink), timeout_s, should_stop)


def sampled_triangles(spark: SparkSession, root: str, sizes: list[int]) -> DataFrame:
    """``(graph_id, sample_size, sampled_edges, estimate)`` for samples of up to the saved size.

    The lowest priority outside a sample is the chance by which each edge came in;
    a triangle of the sample stands for one divided by its third power.  If no edge
    is left out, the count is exact.
    """
    last = last_epoch(spark, root)
    cuts = read_snapshot(spark, root, "cuts", CUTS, last)
    order = Window.partitionBy("graph_id").orderBy("priority", "u", "v")
    sample = materialize(read_snapshot(spark, root, "sample", SAMPLE, last)
                         .withColumn("rank", F.row_number().over(order)))
    keys = ["graph_id", "sample_size"]
    sized = sample.select("*", F.explode(F.array(*map(F.lit, sizes))).alias("sample_size"))
    inside = F.col("rank") <= F.col("sample_size")
    state = sized.groupBy(*keys).agg(
        F.count_if(inside).alias("sampled_edges"), F.min(F.when(~inside, F.col("priority"))).alias("next"))
    triangles = count_triangles(materialize(sized.where(inside).select(*keys, "u", "v")), keys)
    chance = F.coalesce("next", "cut") / F.lit(float(1 << PRIORITY_BITS))
    return (cuts.select("*", F.explode(F.array(*map(F.lit, sizes))).alias("sample_size"))
            .join(state, keys, "left").join(triangles, keys, "left")
            .select(*keys, F.coalesce("sampled_edges", F.lit(0)).cast("long").alias("sampled_edges"),
                    (F.coalesce("triangles", F.lit(0)) / F.coalesce(chance * chance * chance, F.lit(1.0)))
                    .alias("estimate")))
