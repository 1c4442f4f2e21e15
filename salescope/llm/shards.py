"""Vectors in shards: bounded blocks of rows, each packed into one row, and queries that visit every shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_TASKS = 10_000


def usable(vectors: DataFrame, id_col: str, vector_col: str, length: int | None = None) -> tuple[DataFrame, int, int]:
    """Rows (``id``, ``vector``) that can be compared, their number and the vectors' length.

    Vectors that are null or zero, hold a null or a number that is not finite,
    or differ from ``length``, by default that of most vectors, are left out.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter("id is not null and vector is not null and exists(vector, x -> x != 0) and "
                       "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    if length is None:
        length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows = rows.filter(F.size("vector") == length)
    return rows, rows.count(), length


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, length)


def in_blocks(rows: DataFrame, key: str, blocks: int) -> DataFrame:
    """``rows`` with a block number ``key``; blocks are about equally large."""
    return rows.withColumn(key, F.pmod(F.xxhash64("id", F.lit(key)), F.lit(blocks)).cast("int"))


def meetings(shards: DataFrame, queries: DataFrame, n_shards: int, n_blocks: int) -> DataFrame:
    """One row for every packed shard (key ``shard``) and packed block of queries (key ``block``)."""
    left = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    right = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    return left.join(right, ["shard", "block"]).repartition(min(n_shards * n_blocks, MAX_TASKS), "shard", "block")


def first_ids(ids: np.ndarray, group: np.ndarray, groups: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` smallest distinct ids of each group, one group after the other, and where each group starts."""
    order = np.lexsort((ids, group))
    ids, group = ids[order], group[order]
    new = np.r_[True, (ids[1:] != ids[:-1]) | (group[1:] != group[:-1])][:len(ids)]
    ids, group = ids[new], group[new]
    rank = np.arange(len(ids)) - np.searchsorted(group, group)
    ids, group = ids[rank < most], group[rank < most]
    return ids, np.searchsorted(group, np.arange(groups + 1))


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its end, and the row each belongs to."""
    n = ends - starts
    row = np.repeat(np.arange(len(n)), n)
    return starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n), row


def nearest(found: DataFrame, k: int, best: F.Column) -> DataFrame:
    """The first ``k`` finds of each ``query_id`` over all shards, ranked from 1; ties go to the smaller ``id``."""
    order = Window.partitionBy("query_id").orderBy(best, "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def batches_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that only one packed shard is unpacked at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].as_py() for name in batch.schema.names}
