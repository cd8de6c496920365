"""Nearest neighbours by posting lists: vectors grouped around centroids.

The centroids are fitted on a bounded sample by halving groups into equal parts, so their lists
are balanced. A vector near the border of several lists is stored in each of them. Centroids
are found through a small graph that links each to its nearest ones: a search walks from a few
entry points towards the query. A query reads every list whose centroid is almost as near as
the nearest one, and compares its vectors exactly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainlens.llm.tables import store

SAMPLE = 32_768
"""Vectors that the centroids are fitted on, about; drawn at random with a fixed seed."""
MOST_LISTS = 4_096
"""There are half as many lists as the square root of the vectors, up to this many."""
COPIES, BORDER = 2, 1.1
"""A vector is stored in its nearest list, and in the next if that is at most BORDER times as far."""
REACH = 1.15
"""A query reads the lists whose centroid is at most this many times as far as the nearest."""
BLOCK, CHUNK = 50_000, 1 << 24
"""Vectors, and as many queries, that a task receives together; distances it holds at a time."""


def squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices, up to rounding."""
    return np.maximum((left ** 2).sum(1)[:, None] + (right ** 2).sum(1) - 2 * left @ right.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` groups, made by splitting the largest group into equal halves."""
    groups = [sample]
    while len(groups) < min(lists, len(sample)):
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        near = group[0]
        far = group[np.argmax(((group - near) ** 2).sum(1))]
        for _ in range(8):
            order = np.argsort(group @ (far - near), kind="stable")
            halves = group[order[:len(group) // 2]], group[order[len(group) // 2:]]
            near, far = halves[0].mean(0), halves[1].mean(0)
        groups += halves
    return np.array([g.mean(0) for g in groups])


class CentroidGraph:
    """Centroids, each linked to its nearest ones, searched from spread entry points."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        distances = squares(centroids, centroids)
        self.links = np.argsort(distances, axis=1, kind="stable")[:, :links + 1]
        entries = [0]
        nearest = distances[0].copy()
        while len(entries) < min(len(centroids), 2 * int(len(centroids) ** 0.5) + 1):
            entries.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances[entries[-1]])
        self.entries = np.unique(entries)

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each vector, nearest first, and their distances.

        All vectors walk at once. Each keeps its best centroids so far and moves on through the
        links of those not yet followed, until none is left."""
        width = min(width, len(self.centroids))
        known = np.full((len(vectors), len(self.centroids)), np.inf)
        followed = np.zeros(known.shape, bool)
        known[:, self.entries] = squares(vectors, self.centroids[self.entries])
        active = np.arange(len(vectors))
        while len(active):
            best = np.argpartition(known[active], width - 1, axis=1)[:, :width]
            fresh = ~followed[active[:, None], best] & np.isfinite(known[active[:, None], best])
            rows, places = np.nonzero(fresh)
            found = best[rows, places]
            followed[active[rows], found] = True
            rows = np.repeat(active[rows], self.links.shape[1])
            linked = self.links[found].ravel()
            new = np.isinf(known[rows, linked])
            pairs = np.unique(rows[new] * len(self.centroids) + linked[new])
            rows, linked = np.divmod(pairs, len(self.centroids))
            known[rows, linked] = ((vectors[rows] - self.centroids[linked]) ** 2).sum(1)
            active = np.unique(rows)
        order = np.argsort(known, axis=1, kind="stable")[:, :width]
        return order, np.sqrt(np.take_along_axis(known, order, 1))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Null vectors, those of zeros only, and those that hold a null, a NaN or an infinity take no
    part."""
    def sound(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return vectors.select("vec_id", "embedding").where(
        F.forall("embedding", sound) & F.exists("embedding", lambda x: x != 0))


class PostingLists:
    """Centroids fitted on a sample, and how many blocks each list needs."""

    def __init__(self, vectors: DataFrame, rows: int, query_rows: int):
        drawn = vectors.sample(min(1.0, SAMPLE / rows), seed=7).toArrow()
        sample = _matrix(drawn["embedding"]) if len(drawn) else _matrix(vectors.limit(1).toArrow()["embedding"])
        distinct = np.unique(sample, axis=0)
        np.random.default_rng(7).shuffle(distinct)
        lists = min(MOST_LISTS, int(rows ** 0.5 / 2) + 1)
        self.graph = CentroidGraph(balanced_centroids(distinct, lists))
        self.radius = float(np.median(self.graph.nearest(distinct[:2_000], 1)[1]))
        self.rows = self._blocks(sample, rows, COPIES, BORDER)
        self.query_rows = self._blocks(sample[:2_000], query_rows, self.width, REACH)

    @property
    def width(self) -> int:
        """How many lists a query can reach."""
        return max(64, len(self.graph.centroids) // 2)

    def _blocks(self, sample: np.ndarray, rows: int, width: int, ratio: float) -> np.ndarray:
        """Blocks per list for ``rows`` vectors that are spread like the sample."""
        sizes = np.zeros(len(self.graph.centroids))
        for _, lists in self.of(sample, width, ratio):
            np.add.at(sizes, lists, rows / len(sample))
        return np.maximum(np.ceil(sizes / BLOCK), 1).astype(int)

    def of(self, vectors: np.ndarray, width: int, ratio: float | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the vectors and their lists, in pairs, some vectors at a time.

        A vector on top of a centroid counts as far from it as vectors are on average. With a
        ratio of None all lists count as near."""
        for start in range(0, len(vectors), 1_000):
            lists, distances = self.graph.nearest(vectors[start:start + 1_000], width)
            reach = np.inf if ratio is None else np.maximum(distances[:, :1], self.radius) * ratio
            near, nth = np.nonzero(distances <= reach)
            yield near + start, lists[near, nth]


def _dealt(rows: DataFrame, lists: PostingLists, width: int, ratio: float | None, queries: bool) -> DataFrame:
    """Rows with the list and the block of vectors and of queries where they are compared.

    A vector belongs to one block of its list and meets all blocks of queries there, and the
    other way round, so that a crowded list is shared by many tasks."""
    own, other = (lists.query_rows, lists.rows) if queries else (lists.rows, lists.query_rows)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, found in lists.of(_matrix(batch.column(1)), width, ratio):
                mine = (places * 2_654_435_761 >> 7) % own[found]
                times = other[found]
                theirs = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
                pair = [np.repeat(mine, times), theirs]
                taken = batch.take(pa.array(np.repeat(places, times)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (np.repeat(found, times), *(pair[::-1] if queries else pair))]
                    + taken.columns, ["list", "block", "query_block", "vec_id", "embedding"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(deal, f"list int, block int, query_block int, {kinds}")


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, ids and exact distances of each query's ``k`` nearest vectors, ties to small ids."""
    order = np.argsort(ids, kind="stable")
    _, same = np.unique(vectors[order], axis=0, return_inverse=True)
    same = same.ravel()
    by_vector = np.argsort(same, kind="stable")
    starts = np.searchsorted(same[by_vector], same[by_vector])
    # no query needs more than k + 1 copies of one vector, those with the smallest ids
    order = order[np.sort(by_vector[np.arange(len(same)) - starts <= k])]
    ids, vectors = ids[order], vectors[order]
    slack = 1e-9 * ((vectors ** 2).sum(1).max() + 1)
    step = max(1, CHUNK // len(ids))
    for start in range(0, len(queries), step):
        some, own = queries[start:start + step], query_ids[start:start + step]
        rough = squares(some, vectors)
        rough[own[:, None] == ids] = np.inf
        last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        rows, found = np.nonzero((rough <= last[:, None] + slack * (1 + last[:, None])) & np.isfinite(rough))
        exact = np.sqrt(((some[rows] - vectors[found]) ** 2).sum(1))
        best = np.lexsort((ids[found], exact, rows))
        rows, found, exact = rows[best], found[best], exact[best]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        yield own[rows[first]], ids[found[first]], exact[first]


def _search(vectors: DataFrame, queries: DataFrame, lists: PostingLists, k: int, width: int,
            ratio: float | None) -> DataFrame:
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            parts = list(nearest_in_block(left["vec_id"].to_numpy(), _matrix(left["embedding"]),
                                          right["vec_id"].to_numpy(), _matrix(right["embedding"]), k))
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.array([], t) for t in (int, int, float)]
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["list", "block", "query_block"]
    found = (_dealt(vectors, lists, COPIES, BORDER, queries=False).groupBy(*keys)
             .cogroup(_dealt(queries, lists, width, ratio, queries=True).groupBy(*keys))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of numbers); other columns are
    ignored. ``score`` is the Euclidean distance of the vectors as given. A query never finds
    its own id. Ties go to the smaller id, and an id that repeats counts once, at its nearest.
    :func:`usable` says which vectors take no part, nor do those whose length is not the most
    common one. The result is approximate: a neighbour is
    missed if none of its lists is read. A query whose lists hold fewer than ``k`` others is
    searched again over all lists. Without vectors or queries the result is empty."""
    length = F.size("embedding")
    common = (usable(vectors).groupBy(length.alias("length")).agg(F.count("*").alias("rows"))
              .orderBy(F.desc("rows"), F.desc("length")).first())
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (usable(df).where(length == common["length"]) for df in (vectors, queries))
    rows = common["rows"]
    lists = PostingLists(vectors, rows, queries.count())
    found = store(_search(vectors, queries, lists, k, lists.width, REACH), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = store(queries.join(full, "vec_id", "left_anti"), "short")
    if short.isEmpty():
        return found
    again = _search(vectors, short, lists, k, len(lists.graph.centroids), None)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(again)
