"""Versioned wide-column cells: current values, wide rows and cell lookups.

A cell is ``(row_key, family, qualifier, cell_ts, cell_type, value)``. For each
coordinate the newest cell decides; a Delete wins a tie with a Put at the same
time and hides the value; among Puts at the same time the greatest value wins.
The choice is one aggregate of a struct ordered by those rules, so it combines
partially on the map side and a row key with many cells does not load one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COORDS = ("row_key", "family", "qualifier")


def latest_values(cells: DataFrame) -> DataFrame:
    """``row_key, family, qualifier, value, cell_ts`` of every coordinate whose newest cell is a Put."""
    winner = F.max(F.struct(F.col("cell_ts"), (F.col("cell_type") == "Delete").alias("deleted"),
                            F.col("value"))).alias("w")
    return (cells.groupBy(*COORDS).agg(winner)
            .where(~F.col("w.deleted"))
            .select(*COORDS, F.col("w.value").alias("value"), F.col("w.cell_ts").alias("cell_ts")))


def wide_rows(current: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per row key with the given ``(family, qualifier, column)`` values as columns."""
    wanted = F.lit(False)
    for fam, qual, _ in columns:
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    picks = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
             for fam, qual, name in columns]
    return current.where(wanted).groupBy("row_key").agg(*picks)


def lookup_cell(df: DataFrame, cells: DataFrame, key: str, family: str, qualifier: str,
                alias: str | None = None) -> DataFrame:
    """Attach the current value of one cell per row, joined on ``key == row_key``; misses are null."""
    cur = latest_values(cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)))
    vals = cur.select(F.col("row_key").alias("_rk"), F.col("value").alias(alias or qualifier))
    return df.join(vals, df[key] == vals["_rk"], "left").drop("_rk")
