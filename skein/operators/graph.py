"""Property-graph operators on two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Structural operators are joins and grouped aggregates. Iterative algorithms run as a
loop of joins and aggregates that sends messages only from vertices that changed in
the previous round, and cut their lineage with ``checkpoint()`` into the session's
checkpoint folder each round, so plans stay small and a lost executor recomputes one
round at most. Messages are reduced with ``min`` or ``sum``, which Spark combines on
the map side before the shuffle, so a vertex with a very large degree does not load a
single task with its raw messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import checkpoint_root

INF = float("inf")


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- building and structure

def read_edge_list(spark, path: str, canonical: bool = False) -> DataFrame:
    """Whitespace-separated id pairs, skipping ``#`` comment lines; optionally oriented low to high."""
    parts = F.split(F.trim(F.col("value")), r"\s+")
    edges = (spark.read.text(path).where(~F.col("value").startswith("#") & (F.trim("value") != ""))
             .select(F.get(parts, 0).cast("long").alias("src"), F.get(parts, 1).cast("long").alias("dst")))
    if canonical:
        edges = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return edges


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as ``src`` or ``dst``: ``id``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def build_graph(vertices: DataFrame, edges: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Vertices plus every edge endpoint missing from them, which gets the ``defaults``.

    Adds ``defaulted`` (true only for the added endpoints). Isolated vertices stay.
    """
    missing = endpoint_ids(edges).join(vertices.select("id"), "id", "left_anti")
    fill = [F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name) for f in vertices.schema.fields if f.name != "id"]
    return (vertices.withColumn("defaulted", F.lit(False))
            .unionByName(missing.select("id", *fill, F.lit(True).alias("defaulted"))))


def triplets(vertices: DataFrame, edges: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Each edge with the given attributes of both endpoints, prefixed ``src_`` and ``dst_``."""
    s = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(s, "src", "left").join(d, "dst", "left")


def filter_elements(vertices: DataFrame, edges: DataFrame, vpred: Column | None = None,
                    epred: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Filter vertices and edges independently."""
    return (vertices if vpred is None else vertices.where(vpred)), (edges if epred is None else edges.where(epred))


def map_vertices(vertices: DataFrame, **exprs: Column) -> DataFrame:
    return vertices.withColumns(exprs)


def map_edges(edges: DataFrame, **exprs: Column) -> DataFrame:
    return edges.withColumns(exprs)


def subgraph(vertices: DataFrame, edges: DataFrame, vpred: Column,
             epred: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep matching vertices and the (matching) edges whose endpoints both remain."""
    v = vertices.where(vpred)
    e = edges if epred is None else edges.where(epred)
    ids = v.select("id")
    e = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return v, e


def mask_graph(vertices: DataFrame, edges: DataFrame, other_vertices: DataFrame,
               other_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep this graph's attributes on the other graph's structure."""
    return (vertices.join(other_vertices.select("id"), "id", "left_semi"),
            edges.join(other_edges.select("src", "dst").distinct(), ["src", "dst"], "left_semi"))


def join_vertices(vertices: DataFrame, updates: DataFrame, **exprs: Column) -> DataFrame:
    """Rewrite attributes of vertices with a row in ``updates`` (keyed by ``id``); leave the rest.

    Expressions name the attributes of ``updates`` as ``new.<name>``, so both sides may have the same names.
    """
    j = vertices.join(updates.select("id", F.struct(*[c for c in updates.columns if c != "id"]).alias("new")), "id", "left")
    return j.withColumns({k: F.when(F.col("new").isNotNull(), e).otherwise(F.col(k)) for k, e in exprs.items()}).select(*vertices.columns)


def outer_join_vertices(vertices: DataFrame, other: DataFrame, *select: Column) -> DataFrame:
    """Every vertex with its optional match in ``other``; ``select`` shapes the new schema."""
    return vertices.join(other, "id", "left").select("id", *select)


def aggregate_messages(trip: DataFrame, to: str, send: Column, msg: Column, *aggs: Column) -> DataFrame:
    """Send ``msg`` along every triplet where ``send`` holds to the ``to`` endpoint and aggregate per vertex.

    Vertices receiving no message have no row.
    """
    return trip.where(send).select(F.col(to).alias("id"), msg.alias("msg")).groupBy("id").agg(*aggs)


def degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree, degree`` for every vertex with at least one edge (self-loops count twice)."""
    ends = edges.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))
    return ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                  F.sum("o").cast("long").alias("out_degree"),
                                  F.count(F.lit(1)).alias("degree"))


def top_degrees(deg: DataFrame) -> DataFrame:
    """For each direction (in, out, total), every vertex whose degree equals the maximum."""
    m = deg.agg(F.max("in_degree"), F.max("out_degree"), F.max("degree")).first()
    parts = []
    for name, col, best in (("in", "in_degree", m[0]), ("out", "out_degree", m[1]), ("total", "degree", m[2])):
        parts.append(deg.where(F.col(col) == F.lit(best)).select(
            F.lit(name).alias("direction"), F.col("id").alias("vertex_id"), F.col(col).alias("degree")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collect_neighbors(vertices: DataFrame, edges: DataFrame, attrs: Sequence[str],
                      direction: str = "either") -> DataFrame:
    """Each vertex with the sorted list of its neighbours' ``id`` and attributes.

    Repeated and reciprocal edges repeat a neighbour; isolated vertices get an empty list.
    """
    pairs = []
    if direction in ("either", "out"):
        pairs.append(edges.select(F.col("src").alias("vid"), F.col("dst").alias("id")))
    if direction in ("either", "in"):
        pairs.append(edges.select(F.col("dst").alias("vid"), F.col("src").alias("id")))
    nb = pairs[0] if len(pairs) == 1 else pairs[0].unionByName(pairs[1])
    nb = nb.join(vertices.select("id", *attrs), "id", "left")
    lists = nb.groupBy("vid").agg(F.array_sort(F.collect_list(F.struct("id", *attrs))).alias("neighbors"))
    empty = F.array().cast(lists.schema["neighbors"].dataType)
    return (vertices.select(F.col("id").alias("vid")).join(lists, "vid", "left")
            .select(F.col("vid").alias("vertex_id"), F.coalesce("neighbors", empty).alias("neighbors")))


def aggregate_on_vertices(vertices: DataFrame, values: DataFrame, *aggs: Column) -> DataFrame:
    """Reduce keyed ``values(id, ...)`` for ids that exist as vertices only."""
    return values.groupBy("id").agg(*aggs).join(vertices.select("id"), "id", "left_semi")


# ---------------------------------------------------------------- iterative algorithms

def propagate(vertices: DataFrame, edges: DataFrame, init: Column, send: Column, better: str = "min") -> DataFrame:
    """Iterate neighbour messages to a fixed point.

    Every vertex starts with ``value = init``, null where nothing is known yet. In each round, vertices whose value
    changed in the previous round, at first those with a value, send ``send`` (an expression over ``value`` and edge
    columns) along their out-edges; a receiver keeps the ``better`` (``min`` or ``max``) of its value and the messages. The
    loop stops when no value improves, so messages must not get better around a cycle.
    """
    agg = F.min if better == "min" else F.max
    cmp = (F.col("m") < F.col("value")) if better == "min" else (F.col("m") > F.col("value"))
    state = _cut(vertices.select("id", init.alias("value")))
    frontier = state.where("value is not null")
    while True:
        msgs = (edges.join(frontier.withColumnRenamed("id", "src"), "src")
                .select(F.col("dst").alias("id"), send.alias("m"))
                .groupBy("id").agg(agg("m").alias("m")))
        improved = _cut(msgs.join(state, "id").where(cmp | (F.col("value").isNull() & F.col("m").isNotNull()))
                        .select("id", F.col("m").alias("value")))
        if improved.isEmpty():
            return state
        state = _cut(state.join(improved.withColumnRenamed("value", "nv"), "id", "left")
                     .select("id", F.coalesce("nv", "value").alias("value")))
        frontier = improved


def component_stars(edges: DataFrame) -> DataFrame:
    """``id, component`` of every vertex that ``edges(src, dst)`` link to a smaller one.

    Alternates two steps until nothing changes: each vertex links its larger neighbours to the smallest one it
    knows, then its smaller neighbours and itself. Every component shrinks to a star around its smallest id, in
    a number of rounds that grows with the logarithm of its size, not with its diameter. The smallest
    neighbour is a partial aggregate, and the join that follows can be split where one vertex has many edges.
    """
    known = _cut(edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    state = None
    while True:
        both = known.unionByName(known.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        links = small.select("u", F.col("m").alias("v")).unionByName(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        known = _cut(links.distinct())
        new = known.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            return known.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = new


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest vertex id in each weakly connected component."""
    stars = component_stars(edges)
    return vertices.select("id").join(stars, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source, weight: str = "weight") -> DataFrame:
    """``id, distance``: least total ``weight`` over directed paths from ``source`` (infinity if none).

    Weights must be non-negative; edges with a null weight are ignored.
    """
    e = _cut(edges.where(F.col(weight).isNotNull()).select("src", "dst", F.col(weight).cast("double").alias("w"))
             .groupBy("src", "dst").agg(F.min("w").alias("w")))
    init = F.when(F.col("id") == F.lit(source), F.lit(0.0))
    out = propagate(vertices.select("id"), e, init, F.col("value") + F.col("w"), "min")
    return out.select("id", F.coalesce("value", F.lit(INF)).alias("distance"))


def _by_source(edges: DataFrame) -> DataFrame:
    """Keep edges dealt out and sorted by ``src``, so that each round of a loop shuffles ranks only, not the edges again."""
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _cut(edges).repartition(parts, "src").sortWithinPartitions("src").persist()


def _share_edges(edges: DataFrame) -> DataFrame:
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    per_pair = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k"))
    return _by_source(per_pair.join(out, "src").select("src", "dst", (F.col("k") / F.col("out")).alias("share")))


def pagerank(vertices: DataFrame, edges: DataFrame, rounds: int | None = 10, tol: float | None = None,
             reset: float = 0.15, normalize: bool = False) -> DataFrame:
    """``id, rank`` of every vertex after ``rounds`` rounds, or once no rank moves by ``tol`` or more.

    Every vertex starts at 1; a round sets ``rank(v) = reset + (1 - reset) * sum(rank(u) / out(u))``
    over edge rows ``u -> v`` (repeated rows count). A fixed ``rounds`` wins over ``tol``.
    With ``normalize`` the ranks are scaled to sum to the number of vertices.
    """
    if rounds is None and tol is None:
        raise ValueError("give rounds or tol")
    shares = _share_edges(edges)
    ranks = _cut(vertices.select("id", F.lit(1.0).alias("rank")))
    for _ in count() if rounds is None else range(rounds):
        contrib = (shares.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("s")))
        new = _cut(ranks.withColumnRenamed("rank", "old").join(contrib, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1 - reset) * F.coalesce("s", F.lit(0.0))).alias("rank"), "old"))
        ranks = new.select("id", "rank")
        if rounds is None:
            delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is None or delta < tol:
                break
    shares.unpersist()
    if normalize:
        total, n = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
        ranks = ranks.withColumn("rank", F.col("rank") * F.lit(n / total))
    return ranks


def pagerank_links(edges: DataFrame, rounds: int = 10, reset: float = 0.15) -> DataFrame:
    """``id, rank`` over distinct links; a vertex receiving nothing in a round drops out.

    Vertices with links start at 1. Lost mass is not redistributed; ranks are not normalised.
    """
    links = edges.select("src", "dst").distinct()
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    shares = _by_source(links.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("share")))
    ranks = _cut(out.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")))
    for _ in range(rounds):
        ranks = _cut(shares.join(ranks.withColumnRenamed("id", "src"), "src")
                     .groupBy(F.col("dst").alias("id"))
                     .agg((F.lit(reset) + F.lit(1 - reset) * F.sum(F.col("rank") * F.col("share"))).alias("rank")))
    shares.unpersist()
    return ranks


def triangle_count(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, triangles``: triangles through each vertex, direction ignored, 0 included.

    Each undirected edge is oriented from the endpoint of lower (degree, id) to the
    higher one. A triangle is then found exactly once as a path ``x -> y -> z`` closed by
    an edge ``x -> z``; every vertex has at most about sqrt(2m) out-edges in this order,
    which bounds the work per vertex even for very popular members.
    """
    und = (edges.where(F.col("src") != F.col("dst"))
           .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    und = _cut(und)
    deg = (und.select(F.col("a").alias("v")).unionByName(und.select(F.col("b").alias("v")))
           .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    j = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    o = _cut(j.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                      F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w")))
    first = o.select(F.col("u").alias("x"), F.col("w").alias("y"))
    second = o.select(F.col("u").alias("y"), F.col("w").alias("z"))
    close = o.select(F.col("u").alias("x"), F.col("w").alias("z"))
    tri = first.join(second, "y").join(close, ["x", "z"], "left_semi")
    per_vertex = (tri.select(F.explode(F.array("x", "y", "z")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (vertices.select("id").join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles")))
