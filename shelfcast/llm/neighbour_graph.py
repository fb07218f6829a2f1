"""Approximate nearest neighbours: a graph for each shard of the rows, searched from near to nearer.

Every row is a node with links to some of its neighbours.  A new node is searched
for like a query, and of the nodes met on the way it keeps the nearest ones that
lie in different directions: a candidate goes if a link already kept leads close
to it.  Links are made both ways and thinned out by the same rule.  A query keeps
a beam of the nearest nodes found so far and follows their links until none of
them leads on.

The graphs are an ordinary table, one row for each vector, which is written once.
Every shard answers every query, and the answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, stored
from shelfcast.llm.vectors import best, block_count, dealt, finite, least_of_each, matrix

NEAREST = 20
#: Links of a node.
DEGREE = 32
#: A candidate stays unless a kept link is nearer to it than the node is by more than this factor, squared.
RELAXED = 1.2 ** 2
#: Nodes a search keeps while the graph is built, and when queries are answered.
BUILD_BEAM, QUERY_BEAM = 64, 96
#: Nodes of a beam whose links are followed at a time, and searches that run together.
STRIDE, TOGETHER = 4, 256
#: Nodes where every search starts.
STARTS = 32
#: Rows of a shard, and queries of a group.
LEAST_ROWS, MOST_ROWS, MOST_QUERIES = 1 << 10, 1 << 16, 1 << 14


def by_distance(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate, so that the largest inner product with a query is the shortest distance to it."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.c_[vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))].astype(np.float32)


class Graph:
    """Nodes with their links; a missing link is the number of nodes."""

    def __init__(self, nodes: np.ndarray, links: np.ndarray | None = None):
        self.nodes, self.size = nodes, len(nodes)
        self.squares = np.einsum("ij,ij->i", nodes, nodes)
        self.links = np.full((self.size, DEGREE), self.size, np.int32) if links is None else links

    def search(self, queries: np.ndarray, width: int, starts: int = STARTS) -> np.ndarray:
        """The nearest nodes that each search meets, nearest first, filled up with the number of nodes."""
        found = [self._search(queries[i:i + TOGETHER], width, min(starts, self.size)) for i in range(0, len(queries), TOGETHER)]
        return np.concatenate(found) if found else np.zeros((0, width), np.int64)

    def _search(self, queries: np.ndarray, width: int, starts: int) -> np.ndarray:
        width = max(width, starts)
        beam = np.full((len(queries), width), self.size)
        away = np.full((len(queries), width), np.inf, np.float32)
        seen = np.zeros((len(queries), self.size + 1), bool)
        seen[:, -1] = seen[:, :starts] = True
        beam[:, :starts] = np.arange(starts)
        away[:, :starts] = self.squares[:starts] - 2 * queries @ self.nodes[:starts].T
        open_ = beam < self.size
        active = np.arange(len(queries))
        while len(active):
            # The nearest nodes not yet followed: those that come first in the beam.
            nearest = np.argsort(np.where(open_[active], away[active], np.inf), axis=1)[:, :STRIDE]
            at = active[:, None]
            nodes = np.where(open_[at, nearest], beam[at, nearest], self.size)
            open_[at, nearest] = False
            reached = np.full((len(active), STRIDE, DEGREE), self.size)
            known = nodes < self.size
            reached[known] = self.links[nodes[known]]
            reached = np.sort(reached.reshape(len(active), -1), axis=1)
            new = ~seen[at, reached]
            new[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            row, column = np.nonzero(new)
            ids = reached[row, column]
            seen[active[row], ids] = True
            distances = np.full(reached.shape, np.inf, np.float32)
            distances[row, column] = self.squares[ids] - 2 * np.einsum("ij,ij->i", self.nodes[ids], queries[active[row]])
            every = np.concatenate([away[active], distances], axis=1)
            keep = np.argpartition(every, width - 1, axis=1)[:, :width]
            away[active] = np.take_along_axis(every, keep, 1)
            beam[active] = np.take_along_axis(np.concatenate([beam[active], reached], axis=1), keep, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], new], axis=1), keep, 1)
            active = active[open_[active].any(axis=1)]
        order = np.argsort(away, axis=1)
        return np.where(np.isfinite(np.take_along_axis(away, order, 1)), np.take_along_axis(beam, order, 1), self.size)

    def thinned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Links for some nodes: the nearest candidates that no link kept before leads to."""
        result = np.full((len(nodes), DEGREE), self.size, np.int32)
        for start in range(0, len(nodes), TOGETHER):
            part = slice(start, start + TOGETHER)
            ids = np.sort(candidates[part], axis=1)
            missing = (ids == self.size) | (ids == nodes[part, None])
            missing[:, 1:] |= ids[:, 1:] == ids[:, :-1]
            vectors = self.nodes[np.minimum(ids, self.size - 1)]
            away = np.where(missing, np.inf, ((vectors - self.nodes[nodes[part], None]) ** 2).sum(axis=2))
            squares = np.einsum("ijk,ijk->ij", vectors, vectors)
            between = squares[:, :, None] + squares[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
            rows = np.arange(len(ids))
            for link in range(DEGREE):
                nearest = away.argmin(axis=1)
                left = np.isfinite(away[rows, nearest])
                if not left.any():
                    break
                result[part][left, link] = ids[rows, nearest][left]
                away[RELAXED * between[rows, nearest] <= away] = np.inf
                away[rows, nearest] = np.inf
        return result

    def link(self, nodes: np.ndarray) -> None:
        """Search for some nodes and link them with what is found, both ways."""
        found = self.search(self.nodes[nodes], BUILD_BEAM)
        self.links[nodes] = self.thinned(nodes, np.c_[found, self.links[nodes]])
        source, target = np.repeat(nodes, DEGREE), self.links[nodes].ravel()
        source, target = source[target < self.size], target[target < self.size]
        near = best(target, -((self.nodes[source] - self.nodes[target]) ** 2).sum(axis=1), source, DEGREE)
        source, target = source[near], target[near]
        back, first = np.unique(target, return_index=True)
        incoming = np.full((len(back), DEGREE), self.size)
        row = np.searchsorted(back, target)
        incoming[row, np.arange(len(target)) - first[row]] = source
        self.links[back] = self.thinned(back, np.c_[self.links[back], incoming])


def linked(nodes: np.ndarray) -> Graph:
    """Build a graph in two passes: each node is linked with those before it, then with all."""
    graph = Graph(nodes)
    first = np.arange(min(DEGREE + 1, len(nodes)))
    graph.links[first] = graph.thinned(first, np.tile(first, (len(first), 1)))
    done = len(first)
    while done < len(nodes):
        more = np.arange(done, min(2 * done, len(nodes)))
        graph.link(more)
        done += len(more)
    for part in np.array_split(np.arange(len(nodes)), 4):
        graph.link(part)
    return graph


def _linked_rows(rows: pa.Table) -> pa.Table:
    """The rows of a shard as nodes of its graph; rows with equal vectors share a node, and the first has its links."""
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"])
    keep = least_of_each(ids, vectors)
    keep = keep[np.argsort(ids[keep])]
    vectors = vectors[keep]
    _, first, node = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
    number = np.random.default_rng(len(first)).permutation(len(first))  # the first nodes should lie anywhere
    node = number[node]
    first = first[np.argsort(number)]
    graph = linked(by_distance(vectors)[first])
    links = np.full(len(keep), None, object)
    links[first] = [x[x < graph.size] for x in graph.links]
    return pa.table({"shard": rows["shard"].take(pa.array(keep)), "vec_id": ids[keep], "vector": rows["vector"].take(pa.array(keep)),
                     "node": node, "links": pa.array(links, pa.list_(pa.int32()))})


def graph_index(rows: DataFrame) -> DataFrame:
    """A table with the graphs of all shards: shard, vec_id, vector, node and links.

    ``rows`` needs vec_id and vector; other columns are ignored.  Rows without
    vec_id, and vectors that are null, zero or hold anything but finite numbers,
    are left out.  Of rows with equal vec_id only the least vector counts.  Shorter
    vectors are filled up with zeros.
    """
    valid = rows.where(F.col("vec_id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = block_count(valid.count(), partitions, LEAST_ROWS, MOST_ROWS)
    return stored(dealt(valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")),
                        "shard", shards, "copy", 1).drop("copy").groupBy("shard")
                  .applyInArrow(_linked_rows, "shard int, vec_id long, vector array<double>, node long, links array<int>"), "graphs")


def _answers(nearest: int, beam: int):
    def found(queries: pa.Table, index: pa.Table) -> pa.Table:
        width = max(matrix(t["vector"]).shape[1] for t in (queries, index))
        query_ids, asked = queries["vec_id"].to_numpy(), matrix(queries["vector"], width)
        keep = least_of_each(query_ids, asked)
        query_ids, asked = query_ids[keep], asked[keep]
        index = index.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        ids, vectors, node = index["vec_id"].to_numpy(), matrix(index["vector"], width), index["node"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        copies = np.diff(np.r_[first, len(ids)])
        lists = index["links"].combine_chunks()
        lists = lists.filter(lists.is_valid())  # one for each node, in order
        sizes = np.diff(lists.offsets.to_numpy())
        links = np.full((len(first), DEGREE), len(first), np.int32)
        links[np.arange(DEGREE) < sizes[:, None]] = lists.flatten().to_numpy()
        graph = Graph(by_distance(vectors)[first], links)
        parts = []
        for start in range(0, len(asked), TOGETHER):
            some = asked[start:start + TOGETHER]
            met = graph.search(np.c_[some, np.zeros(len(some))].astype(np.float32), max(beam, nearest + 1))
            q, place = np.nonzero(met < graph.size)
            met = met[q, place]
            scores = (some[q] * vectors[first[met]]).sum(axis=1)
            near = best(q, scores, ids[first[met]], nearest + 1)
            q, met, scores = q[near], met[near], scores[near]
            # Of rows with equal vectors those with the smallest ids can be among the nearest.
            times = np.minimum(copies[met], nearest + 1)
            row = np.repeat(first[met] - np.cumsum(times) + times, times) + np.arange(times.sum())
            q, scores = np.repeat(q, times), np.repeat(scores, times)
            other = ids[row] != query_ids[start + q]
            q, row, scores = q[other], row[other], scores[other]
            near = best(q, scores, ids[row], nearest)
            parts.append((query_ids[start + q[near]], ids[row[near]], scores[near]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))
    return found


def nearest_neighbours(index: DataFrame, queries: DataFrame, nearest: int = NEAREST, beam: int = QUERY_BEAM) -> DataFrame:
    """For each query the rows of the index with the largest inner products that the searches found.

    ``queries`` needs vec_id and vector and leaves out the same rows as
    ``graph_index``.  A row is no neighbour of a query with its own vec_id.  A
    wider ``beam`` finds more of the true neighbours and takes longer.

    Returns query_id, rank (from 1; equal scores by vec_id), vec_id and score, the
    inner product in double precision.  An empty index gives no rows.
    """
    valid = (queries.where(F.col("vec_id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0))
             .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    groups = block_count(valid.count(), 1, 1, MOST_QUERIES)
    place = ["shard", "group"]
    everywhere = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = (dealt(valid, "group", groups, "shard", shards).groupBy(place).cogroup(everywhere.groupBy(place))
             .applyInArrow(_answers(nearest, beam), "query_id long, vec_id long, score double"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all embeddings."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(graph_index(rows), rows.where(F.col("vec_id") % 20 == 0))
