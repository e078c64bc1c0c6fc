"""Groups of rows that lie next to each other in a task's Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that cut no group, and the bounds of their groups.

    The rows must be sorted by ``key``, a column without nulls that numpy can
    compare.  Group i of a table is rows ``bounds[i]`` to ``bounds[i + 1]``.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield _bounded(waiting, key)
            waiting = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield _bounded([*waiting, batch.slice(0, last)], key)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _bounded(waiting, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    keys = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
