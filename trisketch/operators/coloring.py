"""Colour- and partition-based triangle estimators and the colour-triple count.

* Node colouring: each vertex gets a colour ``h(x) in [0, C)``; only edges
  whose ends share a colour survive (about ``1/C`` of them), triangles are
  counted within each colour class, and ``C^2`` times the total estimates the
  triangle count.  Repetitions use independent hash rows; their median is the
  reported estimate.
* Edge partitioning: each canonical edge goes to one of ``C`` parts; ``C^2``
  times the triangles whose three edges share a part estimates the count.
* Repetitions share the work: the triangles of all edges that any of them keeps
  are listed once, and each repetition then counts those that it keeps whole.
* Colour triples: every triangle belongs to the sorted triple of its vertex
  colours, so the counts per triple add up to the exact count.  An edge is
  needed by the ``C`` triples that contain its end colours.

Launch parameters arrive as small tables (one row per run and repetition);
they are broadcast, so the edge side is not shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import affine_hash, color_key, edge_part
from ..session import save_table
from .frequency import require_hash_rows
from .graph import _by, canonical_edges
from .triangles import count_triangles, list_triangles


def attach_params(edges: DataFrame, params: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-graph parameter rows on ``keys``, or all rows to every edge.

    Parameter tables (launches, hash rows) have a row per run and are broadcast.
    Left to the planner, a table without known size would be crossed with the
    edges by reading them again for each of its partitions.
    """
    if keys and all(k in params.columns for k in keys):
        return edges.join(F.broadcast(params), keys)
    return edges.crossJoin(F.broadcast(params))


def color_runs(launches: DataFrame, hash_coeffs: DataFrame) -> DataFrame:
    """``(run_id, repetition, graph_id, colors, a, b)``: one row per repetition.

    Repetition ``j`` of a launch uses hash row ``j``; a launch that asks for more
    repetitions than there are hash rows is an error.
    """
    require_hash_rows(launches, "repetitions", hash_coeffs)
    h = hash_coeffs.select(F.col("row_id").alias("repetition"), "a", "b")
    return (launches.select("run_id", "graph_id", "colors", "repetitions")
            .join(h, F.col("repetition") < F.col("repetitions"))
            .select("run_id", F.col("repetition").cast("int"), "graph_id",
                    F.col("colors").cast("int"), "a", "b"))


def vertex_colors(vertices: DataFrame, a: int, b: int, colors: int,
                  vertex: str = "vertex") -> DataFrame:
    """Add ``color`` = affine hash of the vertex id."""
    return vertices.withColumn("color", affine_hash(F.col(vertex), a, b, colors))


def monochromatic_edges(canonical: DataFrame, runs: DataFrame,
                        by: Sequence[str] | str = ("graph_id",)) -> DataFrame:
    """``(run keys..., color, u, v)``: edges whose ends share a colour.

    ``runs`` holds one row per colouring (``graph_id``, ``colors``, ``a``,
    ``b`` plus its own identifying columns) and is joined on the graph key;
    the colour test runs in the same stage as the join, so only about ``1/C``
    of the edges ever reach a shuffle.
    """
    keys = _by(by)
    run_keys = [c for c in runs.columns if c not in ("colors", "a", "b", *keys)]
    e = attach_params(canonical, runs, keys)
    cu = affine_hash(F.col("u"), F.col("a"), F.col("b"), F.col("colors"))
    cv = affine_hash(F.col("v"), F.col("a"), F.col("b"), F.col("colors"))
    return (e.select(*keys, *run_keys, "colors", cu.alias("color"), cv.alias("_cv"), "u", "v")
            .where(F.col("color") == F.col("_cv"))
            .drop("_cv"))


def _kept_by_any(canonical: DataFrame, runs: DataFrame, keys: list[str], kept: Column) -> DataFrame:
    """The edges for which ``kept`` holds in at least one run of their graph."""
    runs = runs.select(*[F.col(c).alias("run_" + c if c in keys else c) for c in runs.columns if c in
                         (*keys, "colors", "a", "b")]).distinct()
    for k in keys:
        if "run_" + k in runs.columns:
            kept = (F.col(k) == F.col("run_" + k)) & kept
    return canonical.join(F.broadcast(runs), kept, "left_semi")


def node_color_estimates(canonical: DataFrame, runs: DataFrame,
                         run_keys: Sequence[str] = ("run_id", "repetition"),
                         by: Sequence[str] | str = ("graph_id",),
                         graphs: DataFrame | None = None, triangles: DataFrame | None = None) -> DataFrame:
    """``(run_keys..., by..., colors, monochromatic, estimate)`` per colouring.

    With ``graphs``, a table of graph keys, ``runs`` has no such key: each run
    colours every graph, and edges need no join by graph.

    ``estimate = C^2 * monochromatic``; a colouring with no surviving edge
    or no monochromatic triangle still gets its row, with 0.  ``triangles`` are
    those of ``canonical`` from ``list_triangles``, if the caller needs them too.
    """
    keys, rk = _by(by), list(run_keys)
    rows = runs.select(*rk, *(keys if graphs is None else []), "colors", "a", "b")

    def same_color(x: str, y: str) -> Column:
        return (affine_hash(F.col(x), F.col("a"), F.col("b"), F.col("colors"))
                == affine_hash(F.col(y), F.col("a"), F.col("b"), F.col("colors")))

    if triangles is None:
        triangles = list_triangles(_kept_by_any(canonical, rows, keys, same_color("u", "v")), keys)
    tot = (attach_params(triangles, rows, keys).where(same_color("u", "v") & same_color("u", "w"))
           .groupBy(*keys, *rk).agg(F.count(F.lit(1)).alias("monochromatic")))
    if graphs is not None:
        runs = graphs.crossJoin(runs)
    grid = runs.select(*rk, *keys, "colors").distinct()
    return (grid.join(tot, [*keys, *rk], "left")
            .select(*rk, *keys, "colors",
                    F.coalesce("monochromatic", F.lit(0)).cast("long").alias("monochromatic"))
            .withColumn("estimate", (F.col("colors").cast("long") * F.col("colors")
                                     * F.col("monochromatic")).cast("long")))


def triangles_per_color(canonical: DataFrame, runs: DataFrame,
                        run_keys: Sequence[str] = (),
                        by: Sequence[str] | str = ("graph_id",),
                        graphs: DataFrame | None = None) -> DataFrame:
    """``(run_keys..., by..., color, triangles)`` for every colour ``0..C-1``.

    ``graphs`` is as in :func:`node_color_estimates`.
    """
    keys, rk = _by(by), list(run_keys)
    run_columns = [*rk, *(keys if graphs is None else []), "colors", "a", "b"]
    mono = monochromatic_edges(canonical, runs.select(*run_columns), keys)
    if graphs is not None:
        runs = graphs.crossJoin(runs)
    per_color = count_triangles(mono, [*keys, *rk, "color"])
    grid = (runs.select(*rk, *keys, F.explode(F.sequence(F.lit(0), F.col("colors") - 1)).alias("color")))
    return (grid.join(per_color, [*keys, *rk, "color"], "left")
            .select(*rk, *keys, F.col("color").cast("int"),
                    F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


def median_estimate(estimates: DataFrame, group: Sequence[str],
                    value: str = "estimate") -> DataFrame:
    """Median per group, averaging the middle two for an even count."""
    return estimates.groupBy(*group).agg(F.median(F.col(value).cast("double")).alias(value))


def assign_edge_parts(canonical: DataFrame, launches: DataFrame,
                      by: Sequence[str] | str = ("graph_id",)) -> DataFrame:
    """``(launch keys..., part, u, v)`` with the seeded MD5 part of each edge.

    ``launches`` holds ``colors`` (the number of parts) and ``split_salt``.
    """
    keys = _by(by)
    lk = [c for c in launches.columns if c not in ("colors", "split_salt", *keys)]
    e = attach_params(canonical, launches, keys)
    return e.select(*keys, *lk, "colors",
                    edge_part(F.col("u"), F.col("v"), F.col("colors"), F.col("split_salt")).alias("part"),
                    "u", "v")


def edge_partition_triangles(canonical: DataFrame, launches: DataFrame,
                             by: Sequence[str] | str = ("graph_id",),
                             graphs: DataFrame | None = None) -> DataFrame:
    """``(launch keys..., part, n_edges, triangles)`` for every part ``0..C-1``.

    With ``graphs``, a table of graph keys, ``launches`` has no such key and
    each launch splits every graph.
    """
    keys = _by(by)
    lk = [c for c in launches.columns if c not in ("colors", "split_salt", *keys)]
    # Written, as each of several steps would compute the digests of all edges again.
    parted = save_table(assign_edge_parts(canonical, launches, keys), "parts")
    tri = count_triangles(parted, [*keys, *lk, "part"])
    n_e = parted.groupBy(*keys, *lk, "part").agg(F.count(F.lit(1)).alias("n_edges"))
    if graphs is not None:
        launches = graphs.crossJoin(launches)
    grid = launches.select(*lk, *keys, F.explode(F.sequence(F.lit(0), F.col("colors") - 1)).alias("part"))
    return (grid.join(n_e, [*keys, *lk, "part"], "left").join(tri, [*keys, *lk, "part"], "left")
            .select(*lk, *keys, F.col("part").cast("int"),
                    F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges"),
                    F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


def edge_partition_estimates(canonical: DataFrame, launches: DataFrame,
                             by: Sequence[str] | str = ("graph_id",),
                             graphs: DataFrame | None = None, triangles: DataFrame | None = None) -> DataFrame:
    """``(launch keys..., colors, estimate)``: ``C^2`` times same-part triangles.

    ``graphs`` is as in :func:`edge_partition_triangles`, ``triangles`` as in
    :func:`node_color_estimates`.
    """
    keys = _by(by)
    lk = [c for c in launches.columns if c not in ("colors", "split_salt", *keys)]
    if triangles is None:
        if graphs is None and keys:
            canonical = canonical.join(F.broadcast(launches.select(*keys).distinct()), keys, "left_semi")
        triangles = list_triangles(canonical, keys)

    def part(x: str, y: str) -> Column:
        return edge_part(F.col(x), F.col(y), F.col("colors"), F.col("split_salt"))

    same = (F.col("colors") == 1) | ((part("u", "v") == part("u", "w")) & (part("u", "v") == part("v", "w")))
    tot = (attach_params(triangles, launches, keys).where(same)
           .groupBy(*keys, *lk).agg(F.count(F.lit(1)).alias("_t")))
    if graphs is not None:
        launches = graphs.crossJoin(launches)
    found = launches.select(*lk, *keys, "colors")
    found = found.join(tot, [*keys, *lk], "left") if keys or lk else found.crossJoin(tot)
    return found.select(*lk, *keys, "colors",
                        (F.col("colors").cast("long") * F.col("colors")
                         * F.coalesce("_t", F.lit(0))).cast("long").alias("estimate"))


def physical_partition_triangles(edges: DataFrame, parts: int,
                                 by: Sequence[str] | str = ("graph_id",),
                                 src: str = "src", dst: str = "dst",
                                 partitions: int | None = None) -> DataFrame:
    """``(by..., part, triangles)`` with parts from the engine's own split.

    The raw rows are spread round-robin over ``partitions`` Spark partitions
    (a multiple of ``parts``, by default the session's parallelism rounded
    up), and partition ``i`` belongs to part ``i mod parts``; each part is then
    counted on its own, copies of an edge possibly landing in different
    parts.  Spreading over many partitions keeps the split parallel: a part
    is a set of partitions, not one task holding ``1/parts`` of the data.
    The assignment depends on physical layout, so it is materialised with a
    reliable checkpoint, and a retried task sees the same parts instead of a
    fresh round-robin.
    """
    keys = _by(by)
    spark = edges.sparkSession
    if partitions is None:
        par = spark.sparkContext.defaultParallelism
        partitions = max(parts, -(-par // parts) * parts)
    if partitions % parts:
        raise ValueError("partitions must be a multiple of parts")
    raw = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
           .select(*keys, src, dst).repartition(partitions)
           .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(parts))))
    raw = raw.checkpoint(eager=True)
    canon = canonical_edges(raw, [*keys, "part"], src, dst)
    return count_triangles(canon, [*keys, "part"])


def replicate_by_color_triple(canonical: DataFrame, runs: DataFrame,
                              by: Sequence[str] | str = ("graph_id",)) -> DataFrame:
    """``(run keys..., c1, c2, c3, u, v)``: each edge under its ``C`` keys.

    An edge with end colours ``p, q`` goes to ``sort(p, q, i)`` for every
    ``i`` in ``[0, C)``; the ``C`` keys are always distinct.
    """
    keys = _by(by)
    rk = [c for c in runs.columns if c not in ("colors", "a", "b", *keys)]
    e = attach_params(canonical, runs, keys)
    cu = affine_hash(F.col("u"), F.col("a"), F.col("b"), F.col("colors"))
    cv = affine_hash(F.col("v"), F.col("a"), F.col("b"), F.col("colors"))
    e = e.select(*keys, *rk, "colors", cu.alias("cu"), cv.alias("cv"), "u", "v",
                 F.explode(F.sequence(F.lit(0), F.col("colors") - 1)).alias("i"))
    c1, c2, c3 = color_key(F.col("cu"), F.col("cv"), F.col("i"))
    return e.select(*keys, *rk, c1.alias("c1"), c2.alias("c2"), c3.alias("c3"), "u", "v")


def color_triple_triangles(canonical: DataFrame, runs: DataFrame,
                           by: Sequence[str] | str = ("graph_id",)) -> DataFrame:
    """``(run keys..., c1, c2, c3, triangles)`` for keys with a triangle.

    Each graph's triangles are listed once, whatever the number of runs and
    colours, and each counts under its sorted vertex colours; so the sum over
    keys is the exact count.
    """
    keys = _by(by)
    rk = [c for c in runs.columns if c not in ("colors", "a", "b", *keys)]
    if keys and all(k in runs.columns for k in keys):
        canonical = canonical.join(runs.select(*keys).distinct(), keys, "left_semi")
    tri = attach_params(list_triangles(canonical, keys), runs, keys)

    def col_of(x):
        return affine_hash(F.col(x), F.col("a"), F.col("b"), F.col("colors"))

    k1, k2, k3 = color_key(col_of("u"), col_of("v"), col_of("w"))
    return (tri.select(*rk, *keys, k1.alias("c1"), k2.alias("c2"), k3.alias("c3"))
            .groupBy(*rk, *keys, "c1", "c2", "c3").agg(F.count(F.lit(1)).alias("triangles")))


def color_triple_loads(canonical: DataFrame, runs: DataFrame,
                       by: Sequence[str] | str = ("graph_id",)) -> DataFrame:
    """``(run keys..., c1, c2, c3, n_edges)``: edges each key receives."""
    keys = _by(by)
    rk = [c for c in runs.columns if c not in ("colors", "a", "b", *keys)]
    rep = replicate_by_color_triple(canonical, runs, keys)
    return rep.groupBy(*rk, *keys, "c1", "c2", "c3").agg(F.count(F.lit(1)).alias("n_edges"))
