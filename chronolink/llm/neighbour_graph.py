"""Approximate nearest neighbours by inner product on robust-pruned directed graphs.

Distinct vectors are dealt to shards of bounded size, and each shard gets a graph of its
own.  To insert vectors, greedy searches on the graph so far propose neighbours, and relaxed
distance pruning keeps those that lie in different directions.  A query runs a beam search
on every shard, and the best of all shards are scored on the original vectors.

Equal vectors are one node that knows the smallest ids among its copies, as many as an
answer can hold, so large groups of copies neither distort the graph nor get lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolink.llm.frames import frozen

#: Nodes in a shard and queries in a block, on average: they bound what a task holds.
SHARD_NODES, BLOCK_QUERIES = 8192, 4096
#: Edges of a node, beam widths when building and searching, and the factor by which a detour may be longer.
DEGREE, BUILD_BEAM, BEAM, RELAXED = 32, 64, 160, 1.2
#: Nodes whose edges are followed at once in one step of a search, and searches that run side by side.
STEP, BATCH = 4, 512


def _squares(points: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``at`` to its own row of points."""
    near = points[ids]
    return np.maximum(0, np.einsum("bcd,bcd->bc", near, near) + np.einsum("bd,bd->b", at, at)[:, None]
                      - 2 * np.matmul(near, at[:, :, None])[:, :, 0])


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the nearest nodes found (-1 pads), their squared distances, and all nodes followed."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    ids[:, :len(starts)] = starts
    far[:, :len(starts)] = _squares(points, np.broadcast_to(starts, (n, len(starts))), queries)
    order = np.argsort(far, axis=1)
    ids, far = ids[rows, order], far[rows, order]
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, starts] = seen[:, -1] = True
    followed = np.isinf(far)
    path = []
    while not followed.all():
        pick = np.argsort(followed, axis=1, kind="stable")[:, :STEP]
        chosen = np.where(followed[rows, pick], -1, ids[rows, pick])
        followed[rows, pick] = True
        path.append(chosen)
        new = np.where(chosen[:, :, None] >= 0, edges[chosen], -1).reshape(n, -1)
        new = np.sort(np.where(seen[rows, new], -1, new), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        seen[rows, new] = True
        width = int((new >= 0).sum(axis=1).max(initial=0))
        if not width:
            continue
        new = np.sort(new, axis=1)[:, -width:]
        gaps = np.where(new >= 0, _squares(points, new, queries), np.inf)
        ids, far = np.concatenate([ids, new], axis=1), np.concatenate([far, gaps], axis=1)
        followed = np.concatenate([followed, np.isinf(gaps)], axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, followed = ids[rows, order], far[rows, order], followed[rows, order]
    return ids, far, np.concatenate(path, axis=1) if path else np.full((n, 0), -1)


def prune(points: np.ndarray, nodes: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each node: the nearest option, then the nearest that no
    neighbour chosen before is much closer to, and so on.  -1 pads both options and result."""
    out = np.full((len(nodes), DEGREE), -1)
    for first in range(0, len(nodes), 128):
        own, ids = nodes[first:first + 128], options[first:first + 128]
        rows = np.arange(len(own))
        far = np.where((ids >= 0) & (ids != own[:, None]), _squares(points, ids, points[own]), np.inf)
        near = points[ids]
        lengths = np.einsum("bcd,bcd->bc", near, near)
        between = lengths[:, :, None] + lengths[:, None, :] - 2 * np.matmul(near, near.transpose(0, 2, 1))
        for k in range(DEGREE):
            best = far.argmin(axis=1)
            open_ = np.isfinite(far[rows, best])
            if not open_.any():
                break
            out[first + rows[open_], k] = ids[rows[open_], best[open_]]
            far[(RELAXED**2 * between[rows, best] <= far) & open_[:, None]] = np.inf
            far[rows, best] = np.inf
    return out


def _entries(n: int) -> np.ndarray:
    """Where searches start: nodes spread over the order of insertion; all of them in a small graph."""
    return np.arange(n) if n <= BUILD_BEAM else np.linspace(0, n - 1, BUILD_BEAM // 2).astype(int)


def build_graph(points: np.ndarray) -> np.ndarray:
    """Edges of a graph over the points, inserted in batches that grow with the graph."""
    n = len(points)
    edges = np.full((n, DEGREE), -1)
    done = min(n, 2 * BUILD_BEAM)
    first = np.arange(done)
    edges[:done] = prune(points, first, np.broadcast_to(first, (done, done)))
    while done < n:
        batch = np.arange(done, min(n, done + min(done, BATCH)))
        _, _, path = beam_search(points[:done], edges[:done], _entries(done), points[batch], BUILD_BEAM)
        edges[batch] = prune(points, batch, path)
        source, target = np.repeat(batch, DEGREE), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        gaps = np.einsum("ed,ed->e", points[source] - points[target], points[source] - points[target])
        order = np.lexsort((gaps, target))
        source, target = source[order], target[order]
        nodes, begins, many = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(begins, many)
        back = np.full((len(nodes), 2 * DEGREE), -1)
        kept = place < 2 * DEGREE
        back[np.repeat(np.arange(len(nodes)), many)[kept], place[kept]] = source[kept]
        edges[nodes] = prune(points, nodes, np.concatenate([edges[nodes], back], axis=1))
        done = batch[-1] + 1
    return edges


def _raised(vectors: np.ndarray) -> np.ndarray:
    """One more dimension gives all vectors the same length, so that the nearest has the largest inner product."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, squares.max(initial=0) - squares))]).astype(np.float32)


def _index(table: pa.Table) -> pa.Table:
    vectors = np.stack(table["vector"].to_numpy())
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    vectors, ids = vectors[order], table["ids"].take(pa.array(order))
    edges = build_graph(_raised(vectors)).astype(np.int32)
    return pa.table({"width": table["width"][:1], "shard": table["shard"][:1], "vectors": [vectors.tobytes()], "edges": [edges.tobytes()],
                     "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64())))})


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        graph = table.filter(pc.is_valid(table["edges"])).slice(0, 1)
        asked = table.filter(pc.is_null(table["edges"]))
        out = {"query_id": [], "vec_id": [], "score": []}
        if graph.num_rows and asked.num_rows:
            width = graph["width"][0].as_py()
            vectors = np.frombuffer(graph["vectors"][0].as_py()).reshape(-1, width)
            edges = np.frombuffer(graph["edges"][0].as_py(), np.int32).reshape(-1, DEGREE)
            ids = graph["ids"][0].as_py()
            points, own = _raised(vectors), asked["query_id"].to_numpy()
            queries = np.stack(asked["vector"].to_numpy())
            starts = np.arange(len(points)) if len(points) <= BEAM else _entries(len(points))
            for first in range(0, len(queries), BATCH):
                part = queries[first:first + BATCH]
                found = beam_search(points, edges, starts, np.column_stack([part, np.zeros(len(part))]).astype(np.float32), BEAM)[0]
                scores = np.where(found >= 0, np.einsum("bcd,bd->bc", vectors[found], part), -np.inf)
                # The query's own node may hold nothing else; all nodes that tie with the last one count.
                last = np.sort(-scores, axis=1)[:, min(k, scores.shape[1] - 1)]
                for row in range(len(part)):
                    query = own[first + row]
                    best = np.flatnonzero((found[row] >= 0) & (-scores[row] <= last[row]))
                    named = sorted((-scores[row, c], i) for c in best for i in ids[found[row, c]] if i != query)[:k]
                    out["query_id"] += [query] * len(named)
                    out["vec_id"] += [i for _, i in named]
                    out["score"] += [-s for s, _ in named]
        return pa.table({c: pa.array(v, pa.float64() if c == "score" else pa.int64()) for c, v in out.items()})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, itself excepted.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.  Rows with a null id, and
    vectors that are null, zero, or hold null or non-finite components, take no part.  Vectors are compared with
    those of the same width only.  Repeated rows count once.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.col("id").isNotNull() & ~F.coalesce(
        F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True)) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")).filter(usable)
    smallest = Window.partitionBy("vector").orderBy("id")
    nodes = frozen(
        rows.select("id", "vector").withColumn("place", F.dense_rank().over(smallest)).filter(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")).withColumn("width", F.size("vector")))
    shards = 1 + nodes.count() // SHARD_NODES
    asked = rows.filter("asks").select(F.col("id").alias("query_id"), "vector", F.size("vector").alias("width")).distinct()
    blocks = 1 + asked.count() // BLOCK_QUERIES

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    graphs = frozen(nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).groupBy("width", "shard").applyInArrow(
        _index, "width int, shard int, vectors binary, edges binary, ids array<array<long>>"))
    meeting = graphs.withColumn("block", all_of(blocks)).unionByName(
        asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", all_of(shards)),
        allowMissingColumns=True)
    found = meeting.groupBy("width", "shard", "block").applyInArrow(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
