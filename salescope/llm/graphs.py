"""Approximate nearest neighbours by inner product: a hierarchical small-world graph per shard.

Every shard holds a bounded number of vectors. Its graph has levels: all vectors
on the lowest, an ever smaller random part on each higher one. On a level a
vector is joined with near vectors that lie in different directions, and the
neighbours are kept as flat arrays. A search walks down from the top level to a
good start and then widens on the lowest level, for all queries of a block at
once. The results of all shards are merged.

For vectors of different lengths the graph is built on points with one more
coordinate, which makes all lengths equal and keeps the order of inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm import shards
from salescope.llm.tables import saved

SHARD_ROWS = 8192
QUERY_ROWS = 512
LINKS = 24  # neighbours chosen per vector; the lowest level keeps as many more that chose it
BEAM = 192
LEVEL_RATIO = 16


def _diverse(own: np.ndarray, points: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of the candidates ``near`` to each point (best first), up to ``LINKS`` that are closer to it than to any chosen before."""
    between = points[near] @ points[near].transpose(0, 2, 1)
    worth = np.einsum("nd,ncd->nc", own, points[near])
    taken = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        clash = (between[:, c] > worth[:, c, None]) & taken
        taken[:, c] = ~clash.any(1) & (taken.sum(1) < LINKS)
    order = np.argsort(~taken, 1, kind="stable")[:, :LINKS]
    chosen = np.full((len(own), LINKS), -1)
    chosen[:, :order.shape[1]] = np.where(np.take_along_axis(taken, order, 1), np.take_along_axis(near, order, 1), -1)
    return chosen


def build(points: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of every level, the lowest first; level i joins the first ``len(array)`` points. -1 is no neighbour."""
    levels, n = [], len(points)
    while True:
        wide = min(3 * LINKS, n - 1)
        chosen = []
        for start in range(0, n if wide > 0 else 0, 512):
            like = points[start:min(start + 512, n)] @ points[:n].T
            like[np.arange(len(like)), np.arange(start, start + len(like))] = -np.inf
            near = np.argpartition(-like, wide - 1, 1)[:, :wide]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(like, near, 1), 1), 1)
            chosen.append(_diverse(points[start:start + len(near)], points, near))
        links = np.concatenate(chosen) if chosen else np.full((n, LINKS), -1)
        # also join each vector with some that chose it
        source, target = np.repeat(np.arange(n), links.shape[1]), links.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((n, LINKS), -1)
        back[target[rank < LINKS], rank[rank < LINKS]] = source[rank < LINKS]
        levels.append(np.concatenate([links, back], 1).astype(np.int32))
        if n <= LEVEL_RATIO:
            return levels
        n //= LEVEL_RATIO


def search(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """Places of about the ``beam`` best points for each query; -1 where fewer were reached."""
    best = np.zeros((len(queries), 1), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        best = _widen(points, levels[depth], queries, best, beam if depth == 0 else 4)
    return best


def _widen(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    n, every = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for no neighbour
    seen[every, start] = seen[:, -1:] = True
    places = np.full((n, beam), -1)
    places[:, :start.shape[1]] = start[:, :beam]
    worth = np.where(places >= 0, np.einsum("nd,ncd->nc", queries, points[places]), -np.inf)
    done = places < 0
    while not done.all():
        next_ = np.argsort(np.where(done, np.inf, -worth), 1)[:, :4]  # the best few that were not followed yet
        fresh = ~np.take_along_axis(done, next_, 1)
        np.put_along_axis(done, next_, True, 1)
        found = np.where(fresh[:, :, None], links[np.take_along_axis(places, next_, 1)], -1).reshape(n, -1)
        found = np.sort(found, 1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found = np.where(seen[every, found], -1, found)
        seen[every, found] = True
        value = np.where(found >= 0, np.einsum("nd,ncd->nc", queries, points[found]), -np.inf)
        places, worth = np.concatenate([places, found], 1), np.concatenate([worth, value], 1)
        done = np.concatenate([done, found < 0], 1)
        keep = np.argpartition(-worth, beam - 1, 1)[:, :beam]
        places, worth, done = (np.take_along_axis(x, keep, 1) for x in (places, worth, done))
    return places


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", beam: int = BEAM) -> DataFrame:
    """About the ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the inner
    product in double precision. A query does not find its own id; ties go to the
    smaller id. Vectors that are null or zero or hold a null or a number that is
    not finite take no part. A shard holds ``SHARD_ROWS`` vectors on average, and
    equal vectors are one point of its graph.
    """
    rows, n, length = shards.usable(vectors, id_col, vector_col)
    asked, n_asked, _ = shards.usable(queries, id_col, vector_col, length)
    n_shards, n_blocks = n // SHARD_ROWS + 1, n_asked // QUERY_ROWS + 1

    def graph(table: pa.Table) -> pa.Table:
        data = shards.matrix(table["vector"], length)
        unique, group = np.unique(data, axis=0, return_inverse=True)
        mixed = np.random.default_rng(len(unique)).permutation(len(unique))
        unique, group = unique[mixed], np.argsort(mixed)[group.ravel()]
        ids, starts = shards.first_ids(table["id"].to_numpy(), group, len(unique), k + 1)
        square = (unique ** 2).sum(1)
        points = np.c_[unique, np.sqrt(np.maximum(square.max() - square, 0))].astype(np.float32)
        levels = build(points / np.sqrt(square.max()).astype(np.float32))
        return pa.table({"key": table["key"][:1], "vectors": [unique.tobytes()], "ids": [ids.tobytes()], "starts": [starts.tobytes()],
                         "links": [[x.tobytes() for x in levels]]})

    def block(table: pa.Table) -> pa.Table:
        return pa.table({"key": table["key"][:1], "ids": [table["id"].to_numpy().tobytes()],
                         "vectors": [shards.matrix(table["vector"], length).tobytes()]})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in shards.batches_of_rows(batches):
            data = np.frombuffer(row["vectors"]).reshape(-1, length)
            wanted = np.frombuffer(row["block_vectors"]).reshape(-1, length)
            ids, starts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["starts"], np.int64)
            levels = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in row["links"]]
            near = search(data.astype(np.float32), levels, wanted.astype(np.float32), max(beam, k + 1))
            query, column = np.nonzero(near >= 0)
            point = near[query, column]
            score = np.einsum("nd,nd->n", wanted[query], data[point])
            places, at = shards.spread(starts[point], starts[point + 1])
            asked_ids, found = np.frombuffer(row["block_ids"], np.int64)[query[at]], ids[places]
            score, other = score[at], asked_ids != found
            asked_ids, found, score = asked_ids[other], found[other], score[other]
            order = np.lexsort((found, -score, asked_ids))
            asked_ids = asked_ids[order]
            best = np.arange(len(order)) - np.searchsorted(asked_ids, asked_ids) < k
            yield pa.RecordBatch.from_arrays([pa.array(asked_ids[best]), pa.array(found[order[best]]), pa.array(score[order[best]])],
                                             names=["query_id", "id", "score"])

    graphs = saved(shards.in_blocks(rows, "key", n_shards).groupBy("key").applyInArrow(
        graph, "key int, vectors binary, ids binary, starts binary, links array<binary>").withColumnRenamed("key", "shard"), "graphs")
    blocks = shards.in_blocks(asked.dropDuplicates(["id"]), "key", n_blocks).groupBy("key").applyInArrow(
        block, "key int, ids binary, vectors binary").toDF("block", "block_ids", "block_vectors")
    found = shards.meetings(graphs, saved(blocks, "queries"), n_shards, n_blocks).mapInArrow(find, "query_id long, id long, score double")
    return shards.nearest(found, k, F.desc("score")).select("query_id", "rank", F.col("id").alias(id_col), "score")
