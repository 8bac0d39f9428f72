"""Jobs over the member graph: ``members`` are vertices, ``follows`` rows are directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators import graph as G
from skein.sources.tables import load

# Attributes given to an edge endpoint that has no member record.
MISSING_MEMBER = {"name": "None", "occupation": "Missing", "age": 0}
SOURCE_MEMBER = 1
RANK_ROUNDS = 10
RANK_TOLERANCE = 0.001
TOP_RANKS = 100


def _members(spark, root) -> DataFrame:
    return load(spark, root, "members").select(F.col("member_id").alias("id"), "name", "occupation", "age")


def _edges(spark, root) -> DataFrame:
    return load(spark, root, "follows").select("src", "dst", "kind", "weight")


def _vertices(spark, root) -> DataFrame:
    return G.build_graph(_members(spark, root), _edges(spark, root), MISSING_MEMBER)


def graph_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    """All members plus edge endpoints without a member record, which get default attributes."""
    return _vertices(spark, root).select(F.col("id").alias("vertex_id"), "name", "occupation", "age", "defaulted")


def graph_degrees(spark: SparkSession, root: str) -> DataFrame:
    """In-, out- and total degree of every vertex with an edge."""
    return G.degrees(_edges(spark, root)).select(F.col("id").alias("vertex_id"), "in_degree", "out_degree", "degree")


def top_degree_members(spark: SparkSession, root: str) -> DataFrame:
    """The vertices of highest in-, out- and total degree (all ties)."""
    return G.top_degrees(G.degrees(_edges(spark, root)))


def follower_mean_age(spark: SparkSession, root: str) -> DataFrame:
    """Per member, the number and mean age of followers older than them."""
    trip = G.triplets(_vertices(spark, root), _edges(spark, root), ["age"])
    older = F.col("src_age").isNotNull() & F.col("dst_age").isNotNull() & (F.col("src_age") > F.col("dst_age"))
    out = G.aggregate_messages(trip, "dst", older, F.col("src_age"),
                               F.count(F.lit(1)).alias("older_followers"),
                               F.avg("msg").cast("double").alias("mean_age"))
    return out.select(F.col("id").alias("vertex_id"), "older_followers", "mean_age")


def graph_triplets(spark: SparkSession, root: str) -> DataFrame:
    """Every edge with the name and age of both endpoints."""
    trip = G.triplets(_vertices(spark, root), _edges(spark, root), ["name", "age"])
    return trip.select("src", "dst", "kind", "weight", "src_name", "src_age", "dst_name", "dst_age")


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Each vertex labelled with the lowest id of its weakly connected component."""
    cc = G.connected_components(_vertices(spark, root), _edges(spark, root))
    return cc.select(F.col("id").alias("vertex_id"), "component")


def member_components(spark: SparkSession, root: str) -> DataFrame:
    """Component labels of the whole graph, restricted afterwards to real members."""
    cc = G.connected_components(_vertices(spark, root), _edges(spark, root))
    return cc.join(_members(spark, root).select("id"), "id", "left_semi").select(
        F.col("id").alias("member_id"), "component")


def triangle_count(spark: SparkSession, root: str) -> DataFrame:
    """Triangles through each vertex, direction ignored."""
    t = G.triangle_count(_vertices(spark, root), _edges(spark, root))
    return t.select(F.col("id").alias("vertex_id"), "triangles")


def shortest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Weighted directed distance from member 1 to every vertex."""
    d = G.shortest_paths(_vertices(spark, root), _edges(spark, root), SOURCE_MEMBER, "weight")
    return d.select(F.col("id").alias("vertex_id"), "distance")


def pagerank_links(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 members by simple link rank over distinct follow links after ten rounds."""
    ranks = G.pagerank_links(_edges(spark, root), RANK_ROUNDS)
    top = ranks.orderBy(F.desc(F.round("rank", 10)), F.asc("id")).limit(TOP_RANKS)
    w = Window.orderBy(F.desc(F.round("rank", 10)), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), F.col("id").alias("vertex_id"), "rank")


def pagerank_graph(spark: SparkSession, root: str) -> DataFrame:
    """Link rank of every vertex after ten rounds."""
    r = G.pagerank(_vertices(spark, root), _edges(spark, root), rounds=RANK_ROUNDS)
    return r.select(F.col("id").alias("vertex_id"), "rank")


def pagerank_converged(spark: SparkSession, root: str) -> DataFrame:
    """Link rank of every vertex, iterated until no rank changes by 0.001 or more in a round."""
    r = G.pagerank(_vertices(spark, root), _edges(spark, root), rounds=None, tol=RANK_TOLERANCE)
    return r.select(F.col("id").alias("vertex_id"), "rank")


def collect_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each vertex with its neighbours in either direction and their name and age."""
    return G.collect_neighbors(_vertices(spark, root), _edges(spark, root), ["name", "age"])


def vertex_weight_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per member, the number and total weight of outgoing edges (ids without a member record are left out)."""
    e = _edges(spark, root).where(F.col("weight").isNotNull())
    vals = e.select(F.col("src").alias("id"), "weight")
    out = G.aggregate_on_vertices(_members(spark, root), vals, F.count(F.lit(1)).alias("edges"),
                                  F.sum("weight").alias("total_weight"))
    return out.select(F.col("id").alias("member_id"), "edges", "total_weight")


_VERTICES = """
  SELECT member_id AS vertex_id, name, occupation, age, false AS defaulted FROM members
  UNION ALL
  SELECT id, 'None', 'Missing', 0, true FROM (
    SELECT src AS id FROM follows UNION SELECT dst FROM follows) e
  WHERE id NOT IN (SELECT member_id FROM members)"""

GRAPH_WITH_DEFAULTS_SQL = _VERTICES

GRAPH_DEGREES_SQL = """
SELECT vertex_id, sum(i) AS in_degree, sum(o) AS out_degree, count(*) AS degree FROM (
  SELECT src AS vertex_id, 0 AS i, 1 AS o FROM follows UNION ALL SELECT dst, 1, 0 FROM follows)
GROUP BY vertex_id
"""

TOP_DEGREE_MEMBERS_SQL = f"""
WITH d AS ({GRAPH_DEGREES_SQL})
SELECT 'in' AS direction, vertex_id, in_degree AS degree FROM d WHERE in_degree = (SELECT max(in_degree) FROM d)
UNION ALL
SELECT 'out', vertex_id, out_degree FROM d WHERE out_degree = (SELECT max(out_degree) FROM d)
UNION ALL
SELECT 'total', vertex_id, degree FROM d WHERE degree = (SELECT max(degree) FROM d)
"""

FOLLOWER_MEAN_AGE_SQL = f"""
WITH v AS ({_VERTICES})
SELECT f.dst AS vertex_id, count(*) AS older_followers, avg(s.age)::DOUBLE AS mean_age
FROM follows f JOIN v s ON s.vertex_id = f.src JOIN v d ON d.vertex_id = f.dst
WHERE s.age IS NOT NULL AND d.age IS NOT NULL AND s.age > d.age
GROUP BY f.dst
"""

GRAPH_TRIPLETS_SQL = f"""
WITH v AS ({_VERTICES})
SELECT f.src, f.dst, f.kind, f.weight, s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
FROM follows f LEFT JOIN v s ON s.vertex_id = f.src LEFT JOIN v d ON d.vertex_id = f.dst
"""

TRIANGLE_COUNT_SQL = f"""
WITH v AS ({_VERTICES}),
e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e1.b = e2.a JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
      GROUP BY id)
SELECT v.vertex_id, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c ON c.id = v.vertex_id
"""

COLLECT_NEIGHBORS_SQL = f"""
WITH v AS ({_VERTICES}),
p AS (SELECT src AS vid, dst AS nid FROM follows UNION ALL SELECT dst, src FROM follows),
l AS (SELECT p.vid, list_sort(list(struct_pack(id := p.nid, name := n.name, age := n.age))) AS neighbors
      FROM p LEFT JOIN v n ON n.vertex_id = p.nid GROUP BY p.vid)
SELECT v.vertex_id, coalesce(l.neighbors, []) AS neighbors FROM v LEFT JOIN l ON l.vid = v.vertex_id
"""

VERTEX_WEIGHT_TOTALS_SQL = """
SELECT src AS member_id, count(*) AS edges, sum(weight) AS total_weight FROM follows
WHERE weight IS NOT NULL AND src IN (SELECT member_id FROM members) GROUP BY src
"""


def _unrolled_rank_sql(rounds: int) -> str:
    ctes = [f"v AS ({_VERTICES})",
            "o AS (SELECT src, count(*) AS n FROM follows GROUP BY src)",
            "r0 AS (SELECT vertex_id, 1.0::DOUBLE AS rank FROM v)"]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS (SELECT v.vertex_id, 0.15 + 0.85 * coalesce(s.s, 0) AS rank FROM v LEFT JOIN "
            f"(SELECT f.dst, sum(r.rank / o.n) AS s FROM follows f JOIN o ON o.src = f.src "
            f"JOIN r{i - 1} r ON r.vertex_id = f.src GROUP BY f.dst) s ON s.dst = v.vertex_id)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT vertex_id, rank FROM r{rounds}"


def _unrolled_links_sql(rounds: int, top: int) -> str:
    ctes = ["l AS (SELECT DISTINCT src, dst FROM follows)",
            "o AS (SELECT src, count(*) AS n FROM l GROUP BY src)",
            "r0 AS (SELECT src AS id, 1.0::DOUBLE AS rank FROM o)"]
    for i in range(1, rounds + 1):
        ctes.append(f"r{i} AS (SELECT l.dst AS id, 0.15 + 0.85 * sum(r.rank / o.n) AS rank FROM l "
                    f"JOIN o ON o.src = l.src JOIN r{i - 1} r ON r.id = l.src GROUP BY l.dst)")
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT CAST(row_number() OVER (ORDER BY round(rank, 10) DESC, id) AS INTEGER) AS position, "
            f"id AS vertex_id, rank FROM r{rounds} ORDER BY round(rank, 10) DESC, id LIMIT {top}")


PAGERANK_GRAPH_SQL = _unrolled_rank_sql(RANK_ROUNDS)
PAGERANK_LINKS_SQL = _unrolled_links_sql(RANK_ROUNDS, TOP_RANKS)
