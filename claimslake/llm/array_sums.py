"""Sums of large arrays over all tasks, without handing every task's array to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Numbers that travel in one row.
BLOCK = 4096


def sum_arrays(rows: DataFrame, arrays: Callable[[Iterable[pa.RecordBatch]], dict[int, np.ndarray]],
               kind: type = np.float64) -> dict[int, np.ndarray]:
    """Per key, the sum over all tasks of the one-dimensional array that ``arrays`` makes of a
    task's batches. Tasks send their arrays in blocks, which are added up on the executors."""
    schema = "key int, block int, numbers binary"

    def batch(blocks):
        keys, places, numbers = zip(*((*at, part.astype(kind).tobytes()) for at, part in blocks))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int32()), pa.array(places, pa.int32()), pa.array(numbers, pa.binary())],
            ["key", "block", "numbers"])

    def split(batches):
        for key, total in arrays(batches).items():
            yield batch([((key, start // BLOCK), total[start:start + BLOCK])
                         for start in range(0, len(total), BLOCK)])

    def add(batches):
        sums = {}
        for part in batches:
            for key, block, numbers in zip(*(column.to_pylist() for column in part.columns)):
                numbers = np.frombuffer(numbers, kind)
                sums[key, block] = sums[key, block] + numbers if (key, block) in sums else numbers
        if sums:
            yield batch(sums.items())

    summed = (rows.mapInArrow(split, schema).repartition("key", "block").mapInArrow(add, schema)
              .toArrow().sort_by([("key", "ascending"), ("block", "ascending")]).to_pydict())
    found = {}
    for key, numbers in zip(summed["key"], summed["numbers"]):
        found.setdefault(key, []).append(np.frombuffer(numbers, kind))
    return {key: np.concatenate(parts) for key, parts in found.items()}
