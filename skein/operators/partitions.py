"""Python work inside tasks: one-time setup for each task, and user-defined aggregates in two phases."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import TypeVar

import pandas as pd
from pyspark.sql import DataFrame

T = TypeVar("T")
#: A task holds the states of this many keys before it passes them on.
HELD_KEYS = 10_000
#: States of one key that are merged at a time.
MERGED = 64


class _Merger:
    """Merges states evenly, like a tree, so that no state is merged more often than the logarithm of their number."""

    def __init__(self, merge: Callable[[list[bytes]], bytes]):
        self._merge, self._levels = merge, [[]]

    def add(self, state: bytes, level: int = 0) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(state)
        if len(self._levels[level]) == MERGED:
            full, self._levels[level] = self._levels[level], []
            self.add(self._merge(full), level + 1)

    def result(self) -> bytes:
        return self._merge([state for level in self._levels for state in level])


def map_partitions(df: DataFrame, setup: Callable[[], T], step: Callable[[T, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``step`` on every batch of rows, with what ``setup`` made once for the task.

    Batches are streamed, so memory does not grow with a partition. A task without rows sets up nothing. A task that
    is repeated after a failure runs both again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = None
        for batch in batches:
            made = made or (setup(),)
            yield step(made[0], batch)

    return df.mapInPandas(run, schema)


def fold_by_key(
    df: DataFrame, keys: Sequence[str], start: Callable[[pd.DataFrame], bytes], merge: Callable[[list[bytes]], bytes], state: str = "state"
) -> DataFrame:
    """A user-defined aggregate: ``keys`` and the binary ``state`` of each group.

    ``start`` makes the state of some rows, ``merge`` joins states; the result must not depend on how rows were parted.
    Each task folds its own rows first, so a key with most of the rows sends one state per task. Null keys form a group.
    """
    keys = list(keys)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, _Merger] = {}

        def table() -> pd.DataFrame:
            rows = [(*key, states.result()) for key, states in held.items()]
            held.clear()
            return pd.DataFrame(rows, columns=[*keys, state], dtype=object)

        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False, sort=False):
                held.setdefault(tuple(None if pd.isna(k) else k for k in key), _Merger(merge)).add(start(rows))
            if len(held) >= HELD_KEYS:
                yield table()
        if held:
            yield table()

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keys)
    return merge_by_key(df.mapInPandas(fold, f"{schema}, `{state}` binary"), keys, merge, state)


def merge_by_key(states: DataFrame, keys: Sequence[str], merge: Callable[[list[bytes]], bytes], state: str = "state") -> DataFrame:
    """Join the states of equal keys. They are read in key order, ``MERGED`` at a time, never a whole group at once."""
    keys = list(keys)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        done = []
        for key, group in groupby(rows, lambda r: tuple(None if pd.isna(k) else k for k in r[:-1])):
            states = _Merger(merge)
            for row in group:
                states.add(row[-1])
            done.append((*key, states.result()))
            if len(done) >= HELD_KEYS:
                yield pd.DataFrame(done, columns=[*keys, state], dtype=object)
                done = []
        if done:
            yield pd.DataFrame(done, columns=[*keys, state], dtype=object)

    states = states.select(*keys, state)
    return states.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merged, states.schema)
