"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Each table cuts space into cells by random projections. A query visits its own cell and then those that lie
next to it, in the order of how likely they hold its neighbours: by the squared distance to the borders that a
step would cross. Candidates of all tables are merged and ranked by their exact inner product.

Vectors of similar length form a band. Each band is scaled into the unit ball and lifted onto its surface, where the
nearest vector is the one with the largest inner product; a query visits cells in every band. Equal vectors are
searched once. Cells are split into parts of bounded size, and each part sends on no more than the best of what it
holds for a query. Queries that find too few vectors in their cells are compared with all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 2
PROJECTIONS = 4
#: Width of a cell in standard deviations of a projected unit vector.
CELL = 1.5
#: Cells visited in each table, out of 3 ** PROJECTIONS.
PROBES = 60
#: Vectors of a cell that are compared at a time, on average.
PART_VECTORS = 4096

_STEPS = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))


def _hash_places(vectors: np.ndarray, table: int) -> np.ndarray:
    """Where vectors fall along each projection of a table, in cells."""
    r = np.random.default_rng(1000 + table)
    return (vectors @ r.normal(size=(vectors.shape[1], PROJECTIONS)) + r.uniform(0, CELL, PROJECTIONS)) / CELL


def _cell_names(cells: np.ndarray, index: int) -> np.ndarray:
    name = np.full(cells.shape[:-1], index, np.int64)
    for k in range(PROJECTIONS):
        name = name * 1_000 + (cells[..., k] % 1_000)
    return name


def _usable(v: Column) -> Column:
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` holds for: query_id, rank, vec_id, score.

    A row is no candidate of its own. Ties go to the smaller id. Rows without an id and vectors that are null, zero, or
    hold null or non-finite components take no part; vectors of different length don't meet.
    """
    rows = vectors.where(F.col(f"`{vec_id}`").isNotNull() & _usable(F.col(f"`{vector}`")))
    rows = rows.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("v"), is_query.alias("asks"))
    # of equal vectors a query can need k + 1 at most; the rank limit holds before rows are shuffled
    least = Window.partitionBy("v").orderBy("vec_id")
    members = rows.select("v", "vec_id").withColumn("n", F.row_number().over(least)).where(F.col("n") <= k + 1)
    members = members.groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where("asks").select("v").distinct().withColumn("asks", F.lit(True))
    classes = members.join(asked, "v", "left").select("v", "ids", F.col("ids")[0].alias("class"), F.coalesce("asks", F.lit(False)).alias("asks")).checkpoint()
    # logarithms, as the square of a very long or short vector is no finite number
    peak = F.array_max(F.transform("v", F.abs))
    length = F.transform(F.array(peak), lambda p: F.log2(p) + F.log2(F.aggregate("v", F.lit(0.0), lambda s, x: s + (x / p) * (x / p))) / 2)[0]
    lengths = classes.select(F.size("v").alias("size"), length.alias("length")).groupBy("size", F.floor(F.col("length") + 0.5).alias("band"))
    bands: dict[int, dict[int, tuple[int, float]]] = {}
    for n, b in enumerate(lengths.agg(F.max("length").alias("longest")).orderBy("size", "band").collect()):
        bands.setdefault(b["size"], {})[b["band"]] = n * TABLES, b["longest"]

    def places(batches: Iterator[pd.DataFrame], probing: bool) -> Iterator[pd.DataFrame]:
        for b in batches:
            for size, same in b.groupby(b["v"].map(len)):
                x = np.stack(same["v"].to_numpy()).astype(np.float64)
                if probing:
                    x = x / np.abs(x).max(1, keepdims=True)
                    x = np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros((len(x), 1))])
                    for table in range(TABLES):
                        at = _hash_places(x, table)
                        cell = np.floor(at).astype(np.int64)
                        below = at - cell
                        cost = np.where(_STEPS[None] < 0, below[:, None], np.where(_STEPS[None] > 0, 1 - below[:, None], 0))
                        best = np.argsort((cost**2).sum(2), axis=1, kind="stable")[:, :PROBES]
                        for first, _ in bands[size].values():
                            names = _cell_names(cell[:, None] + _STEPS[best], first + table)
                            n = names.shape[1]
                            yield pd.DataFrame({"cell": names.ravel(), "class": np.repeat(same["class"].to_numpy(), n), "v": list(itertools.chain.from_iterable(itertools.repeat(v, n) for v in same["v"]))})
                    continue
                for band, (first, longest) in bands[size].items():
                    inside = (same["band"] == band).to_numpy()
                    if not inside.any():
                        continue
                    peaks = np.abs(x[inside]).max(1, keepdims=True)
                    y = x[inside] / peaks * np.exp2(np.log2(peaks) - longest)
                    y = np.hstack([y, np.sqrt(np.maximum(0, 1 - (y * y).sum(1, keepdims=True)))])
                    for table in range(TABLES):
                        cell = np.floor(_hash_places(y, table)).astype(np.int64)
                        yield pd.DataFrame({"cell": _cell_names(cell, first + table), "class": same["class"].to_numpy()[inside], "v": same["v"].to_numpy()[inside]})

    def compare(there: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(there) and len(asking):
            x, q = np.stack(there["v"].to_numpy()), np.stack(asking["v"].to_numpy())
            keep = min(k + 1, len(x))
            for at in range(0, len(q), 1024):
                block = q[at : at + 1024]
                rough = block @ x.T
                least_kept = np.partition(rough, len(x) - keep, axis=1)[:, len(x) - keep]
                who, what = np.nonzero(rough >= least_kept[:, None] - 1e-12 * (1 + np.abs(least_kept[:, None])))
                exact = (block[who] * x[what]).sum(1)  # the same sum for a pair wherever it is computed
                out.append(pd.DataFrame({"asks": asking["class"].to_numpy()[at + who], "class": there["class"].to_numpy()[what], "score": exact}))
        return pd.concat(out) if out else pd.DataFrame({"asks": [], "class": [], "score": []}).astype({"asks": "int64", "class": "int64"})

    def best(index: DataFrame, probes: DataFrame) -> DataFrame:
        """The nearest of the vectors that share a cell with a query."""
        parts = index.groupBy("cell").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
        index = index.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")).drop("parts")
        split = parts.select(F.col("cell").alias("_cell"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        # new names tell the columns from those of the index, which can stem from the same table
        probes = probes.join(split, F.col("cell") == F.col("_cell")).select(*[F.col(c).alias(c) for c in ("cell", "class", "v", "part")])
        found = index.groupBy("cell", "part").cogroup(probes.groupBy("cell", "part")).applyInPandas(compare, "asks long, class long, score double")
        merged = found.groupBy("asks", "class").agg(F.max("score").alias("score"))
        order = (F.desc("score"), "class")
        merged = merged.withColumn("n", F.row_number().over(Window.partitionBy("asks").orderBy(*order))).where(F.col("n") <= k + 1)
        merged = merged.join(classes.select("class", "ids"), "class").select("asks", "score", F.explode("ids").alias("vec_id"))
        order = (F.desc("score"), "vec_id")
        return merged.withColumn("n", F.row_number().over(Window.partitionBy("asks").orderBy(*order))).where(F.col("n") <= k + 1)

    held, asking = "cell long, class long, v array<double>", classes.where("asks").select("class", "v")
    banded = classes.select("class", "v", F.floor(length + 0.5).alias("band"))
    merged = best(banded.mapInPandas(lambda b: places(b, False), held), asking.mapInPandas(lambda b: places(b, True), held)).checkpoint()
    full = merged.groupBy("asks").count().where(F.col("count") > k).select("asks")
    short = asking.join(full, F.col("class") == F.col("asks"), "left_anti").checkpoint()
    if not short.isEmpty():
        size = F.size("v").cast("long").alias("cell")
        merged = merged.join(full, "asks", "left_semi").unionByName(best(classes.select(size, "class", "v"), short.select(size, "class", "v")))
    lists = merged.groupBy("asks").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    lists = lists.join(classes.select(F.col("class").alias("asks"), "v"), "asks")
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "v").distinct().join(lists, "v")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return queries.select("query_id", F.posexplode(others).alias("at", "f")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("f.vec_id").alias("vec_id"), F.col("f.score").alias("score")
    )
