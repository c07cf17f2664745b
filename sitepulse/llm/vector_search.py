"""Exact search for the highest inner products with M-trees.

Rows are dealt over shards and each task bulk-loads one M-tree: pages of a
bounded number of entries, each node with a covering radius and its distance to
its parent. Blocks of queries visit every shard and search it best-first: a node
or entry is skipped without computing its distance when the stored distances and
the triangle inequality show that it cannot reach the best k.

An inner product is no metric, so every row gets one more coordinate that gives
all rows of a shard the same length; then the nearest rows are those with the
highest products.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.stored import stored

SHARD_ROWS = 20_000
QUERY_ROWS = 512
PAGE = 128
FAN = 16
_SLACK = 1e-6  # relative; rounding must never prune a row that belongs to the result


def build(vectors: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
    """Bulk-load an M-tree over integer vectors.

    `rows` and `ids` hold the entries in page order and `to_parent` each entry's
    distance to its page's pivot. Per node: pivot, radius, up (distance to the
    parent's pivot), first and last (child nodes, or entries if `leaf`).
    """
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    points = np.column_stack([vectors.astype(np.float64), np.sqrt(squares.max() - squares)])
    order, distances = np.arange(len(points)), np.zeros(len(points))
    nodes: list[list] = []
    waiting = [(0, len(points), None, 0)]  # entries, parent's pivot, node number
    nodes.append([])
    rng = np.random.default_rng(len(points))
    while waiting:
        first, last, above, at = waiting.pop()
        mine = order[first:last]
        pivot = points[mine].mean(axis=0)
        away = np.sqrt(((points[mine] - pivot) ** 2).sum(axis=1))
        up = 0.0 if above is None else float(np.sqrt(((pivot - above) ** 2).sum()))
        if last - first <= PAGE:
            by_distance = np.argsort(away, kind="stable")
            order[first:last], distances[first:last] = mine[by_distance], away[by_distance]
            nodes[at] = [pivot, away.max(), up, first, last, True]
            continue
        centres = points[rng.choice(mine, FAN, replace=False)]
        near = ((centres**2).sum(axis=1) - 2 * points[mine] @ centres.T).argmin(axis=1)
        by_centre = np.argsort(near, kind="stable")
        sizes = np.bincount(near, minlength=FAN)
        if sizes.max() > 0.9 * len(mine):  # equal or nearly equal rows are cut into even parts
            sizes = np.diff(np.linspace(0, len(mine), FAN + 1).astype(int))
        order[first:last] = mine[by_centre]
        ends = first + np.cumsum(sizes)
        parts = [(a, b) for a, b in zip(np.concatenate([[first], ends[:-1]]), ends, strict=True) if b > a]
        nodes[at] = [pivot, away.max(), up, len(nodes), len(nodes) + len(parts), False]
        for a, b in parts:
            waiting.append((int(a), int(b), pivot, len(nodes)))
            nodes.append([])
    columns = list(zip(*nodes, strict=True))
    names = ("pivot", "radius", "up", "first", "last", "leaf")
    tree = {n: np.array(c) for n, c in zip(names, columns, strict=True)}
    return tree | {"rows": vectors[order].astype(np.float64), "ids": ids[order], "to_parent": distances, "square": np.array(squares.max())}


def search(tree: dict[str, np.ndarray], query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of a tree without `own_id`: higher scores first, ties to the smaller id."""
    q = query.astype(np.float64)
    base = q @ q + float(tree["square"])
    point = np.append(q, 0.0)
    slack = _SLACK * np.sqrt(base + 1)
    # Doubles add up integers exactly below 2^53; beyond that, scores are integers throughout.
    kind = np.float64 if np.sqrt(float(tree["square"])) * np.sqrt(q @ q) < 2.0**53 else np.int64
    scores, ids, factors = np.zeros(0, kind), np.zeros(0, np.int64), query.astype(kind)
    reach = np.inf  # distance of the k-th best so far

    def distance(node: int) -> float:
        return float(np.sqrt(((tree["pivot"][node] - point) ** 2).sum()))

    agenda = [(0.0, 0, distance(0))]
    while agenda:
        bound, node, away = heapq.heappop(agenda)
        if bound > reach:
            break
        first, last = int(tree["first"][node]), int(tree["last"][node])
        if tree["leaf"][node]:
            possible = first + np.flatnonzero(np.abs(tree["to_parent"][first:last] - away) <= reach)
            found = tree["rows"][possible].astype(kind, copy=False) @ factors
            named = tree["ids"][possible]
            other = named != own_id
            scores, ids = np.append(scores, found[other]), np.append(ids, named[other])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
            if len(ids) == k:
                reach = np.sqrt(max(0.0, base - 2 * float(scores.min()))) + slack
        else:
            bounds = np.abs(tree["up"][first:last] - away) - tree["radius"][first:last]
            for child in first + np.flatnonzero(bounds <= reach):
                there = distance(child)
                lower = max(0.0, there - float(tree["radius"][child]))
                if lower <= reach:
                    heapq.heappush(agenda, (lower, int(child), there))
    best = np.lexsort((ids, -scores))
    return [(int(scores[i]), int(ids[i])) for i in best]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(rows.flatten()).reshape(len(rows), -1)


def _tree(table: pa.Table) -> pa.Table:
    packed = io.BytesIO()
    np.savez(packed, **build(_matrix(table["vector"]), np.asarray(table["vec_id"])))
    return pa.table({"shard": table["shard"].slice(0, 1), "tree": pa.array([packed.getvalue()], pa.binary())})


def _block(table: pa.Table) -> pa.Table:
    vectors = _matrix(table["vector"]).astype("<i8")
    ids = np.asarray(table["vec_id"]).astype("<i8")
    row = {"block": table["block"].slice(0, 1), "query_ids": pa.array([ids.tobytes()], pa.binary()), "queries": pa.array([vectors.tobytes()], pa.binary())}
    return pa.table(row)


def _searcher(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with np.load(io.BytesIO(row["tree"])) as packed:
                    tree = dict(packed)
                ids = np.frombuffer(row["query_ids"], "<i8")
                found = [(int(i), o, s) for i, q in zip(ids, np.frombuffer(row["queries"], "<i8").reshape(len(ids), -1), strict=True) for s, o in search(tree, q, int(i), k)]
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return rows


def quantised(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the vector as integers floor(scale * x); rows without an id or with a null, missing or non-finite component drop out. Scores must fit a long."""
    wide = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & fit).select(F.col("vec_id").cast("long").alias("vec_id"), wide.alias("vector"))


def top_products(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For every query the k rows with the highest inner product, other than rows of its own id.

    Both inputs have vec_id and vector (integers, all of one length). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A
    query with fewer than k other rows gets them all; repeated rows of one id
    count each; empty inputs give an empty result.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = -(-max(1, rows.count()) // SHARD_ROWS)
    blocks = -(-max(1, queries.count()) // QUERY_ROWS)
    deal = lambda parts: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int")
    trees = stored(rows.withColumn("shard", deal(shards)).groupBy("shard").applyInArrow(_tree, "shard int, tree binary"))
    asked = queries.withColumn("block", deal(blocks)).groupBy("block").applyInArrow(_block, "block int, query_ids binary, queries binary")
    visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(trees, "shard").repartition(n, "shard", "block")
    found = visits.mapInArrow(_searcher(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
