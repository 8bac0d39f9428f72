"""Frequent itemsets over baskets, with parallel FP-growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.2, items: str = "items") -> DataFrame:
    """Every item set contained in at least ``min_support`` of the non-empty baskets.

    Returns ``items`` (ascending array) and ``freq`` (baskets containing the set).
    No association rules are derived.
    """
    clean = baskets.select(F.array_distinct(F.col(items)).alias("items")).where(F.size("items") > 0)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(clean)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def flags_to_baskets(df: DataFrame, item_cols: Sequence[str], truthy: str = "T") -> DataFrame:
    """Turn a wide table of presence flags into one array of item names per row."""
    flags = [F.when(F.trim(F.col(c)) == truthy, F.lit(c)) for c in item_cols]
    return df.select(F.array_compact(F.array(*flags)).alias("items"))
