"""Approximate search for the vectors with the largest inner products.

Vectors are kept in posting lists of similar size, one around each centroid.  A
vector near a boundary stands in several lists, so that a query needs few of them.
Centroids are linked to their neighbours in a graph small enough for every worker's
memory; a search walks it towards the query and takes the lists whose centroids are not much farther
away than the nearest.  The vectors in them are compared exactly.
Neighbouring lists stand on one shelf, and a query brings one set of results from each shelf that it visits.

Distances stand for inner products: with one more component, all vectors get the length of
the longest, and the nearest vector is the one with the largest product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.operators.storage import checkpointed
from funnelkit.sources.tables import source_scan

#: Centroids are fitted to about this many vectors, and there are no more than this.
SAMPLE, MOST_LISTS = 65_536, 8192
#: Vectors aimed at for a list.
LIST = 256
#: A vector stands in up to so many lists whose centroids are at most so many times as far as the nearest.
REPLICAS, BOUNDARY = 4, 1.15
#: Share of a query's neighbours whose lists must be within its reach, in the sample.
RECALL = 0.97
#: Neighbours of a centroid in the graph, centroids that a search goes on from at a time, and those kept when placing vectors.
DEGREE, STEP, BEAM = 16, 8, 16
#: Vectors on a shelf, which holds neighbouring lists or part of a long one, and queries that visit it at a time.
VECTORS, QUERIES = 8192, 4096


def balanced_centroids(points: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """About ``lists`` centroids with similar numbers of points, by dividing the points again and again.

    Each division is a k-means whose distances grow with the size that a cluster had in the round before.
    """
    rng, target = np.random.default_rng(seed), max(len(points) / lists, 1)
    found, waiting = [], [points]
    while waiting:
        own = waiting.pop()
        parts = min(16, round(len(own) / target))
        if parts < 2:
            found.append(own.mean(axis=0))
            continue
        centres, load = own[rng.choice(len(own), parts, replace=False)], np.zeros(parts)
        for _ in range(12):
            far = ((own ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * own @ centres.T).clip(0)
            label = (far + far.mean() * load).argmin(axis=1)
            sizes = np.bincount(label, minlength=parts)
            load += 0.3 * (sizes * parts / len(own) - 1)
            filled = sizes > 0
            sums = np.stack([np.bincount(label, x, parts) for x in own.T], axis=1)
            centres = np.where(filled[:, None], sums / np.maximum(sizes, 1)[:, None], centres)
        if sizes.max() > len(own) * 0.9:  # all but equal points: any division serves
            label = np.arange(len(own)) % parts
        waiting += [own[label == i] for i in range(parts) if (label == i).any()]
    return np.array(found)


class CentroidGraph:
    """Centroids, each linked to its nearest neighbours and to those that name it."""

    def __init__(self, centroids: np.ndarray, degree: int = DEGREE):
        self.centroids, self.squares = centroids, (centroids ** 2).sum(1)
        n, degree = len(centroids), min(degree, max(len(centroids) - 1, 1))
        near = np.concatenate([np.argsort(self.distances(centroids[at:at + 1024]), axis=1)[:, :degree + 1] for at in range(0, n, 1024)])
        near = np.where(near == np.arange(n)[:, None], near[:, -1:], near)[:, :degree]
        # Links back, so that centroids which no other one names can be reached.
        back, used = near.copy(), np.zeros(n, np.int64)
        for i, j in zip(np.repeat(np.arange(n), degree).tolist(), near.ravel().tolist()):
            if used[j] < degree:
                back[j, used[j]] = i
                used[j] += 1
        self.links = np.concatenate((near, back), axis=1)
        self.entries = np.unique(np.linspace(0, n - 1, max(int(n ** 0.5), 16)).astype(np.int64))

    def distances(self, points: np.ndarray) -> np.ndarray:
        """From each point to every centroid."""
        return np.sqrt(((points ** 2).sum(1)[:, None] + self.squares - 2 * points @ self.centroids.T).clip(0))

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``beam`` nearest centroids of each point, nearest first, and their distances (infinite behind the last)."""
        beam = min(beam, len(self.centroids))
        found = [self._walk(points[at:at + 512], beam) for at in range(0, len(points), 512)] or [(np.zeros((0, 1), np.int64), np.zeros((0, 1)))]
        return tuple(map(np.concatenate, zip(*found)))

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(points)
        rows = np.arange(n)[:, None]
        ids, far = np.zeros((n, beam), np.int64), np.full((n, beam), np.inf)
        done, claim = np.zeros((n, beam), bool), np.full((n, len(self.centroids)), -1)
        more = np.broadcast_to(self.entries, (n, len(self.entries)))
        while more.size:
            # Each centroid is measured once for a point: at the first place that names it.
            place = np.broadcast_to(np.arange(more.shape[1]), more.shape)
            fresh = claim[rows, more] < 0
            claim[rows, more] = np.where(fresh, place, claim[rows, more])
            fresh &= claim[rows, more] == place
            claim[rows, more] = np.iinfo(np.int64).max
            i, j = np.nonzero(fresh)
            reach = np.full(more.shape, np.inf)
            reach[i, j] = ((points[i] - self.centroids[more[i, j]]) ** 2).sum(1)
            ids, far = np.concatenate((ids, more), axis=1), np.concatenate((far, reach), axis=1)
            done = np.concatenate((done, np.zeros(more.shape, bool)), axis=1)
            best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            ids, far, done = (x[rows, best] for x in (ids, far, done))
            ahead = np.where(done, np.inf, far)
            step = np.argpartition(ahead, min(STEP, beam) - 1, axis=1)[:, :STEP]
            going = np.isfinite(ahead[rows, step])
            if not going.any():
                break
            done[rows, step] = True
            more = np.where(going[:, :, None], self.links[ids[rows, step]], self.entries[0]).reshape(n, -1)
        order = np.argsort(far, axis=1, kind="stable")
        return ids[rows, order], np.sqrt(far[rows, order])


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which add nothing to a product."""
    lengths = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def _stretched(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with a component that gives all of them the same length."""
    return np.column_stack((vectors, np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(1), 0))))


def _towards(vectors: np.ndarray, length: float) -> np.ndarray:
    """Queries as points among stretched vectors: their own length doesn't matter."""
    return np.column_stack((vectors * (length / np.linalg.norm(vectors, axis=1))[:, None], np.zeros(len(vectors))))


def _ragged(chosen: np.ndarray, ids: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(chosen.sum(axis=1)))).astype(np.int32), pa.array(ids[chosen].astype(np.int32)))


def boundary_lists(points: np.ndarray, graph: CentroidGraph) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroids of each point, and which of their lists it stands in.

    A list is left out if its centroid is nearer to that of a list taken before than to the point: such lists would be searched together.
    """
    ids, far = graph.search(points, BEAM)
    ids, far = ids[:, :2 * REPLICAS], far[:, :2 * REPLICAS]
    chosen = far <= BOUNDARY * far[:, :1]
    chosen[:, 0] = True
    for i in range(1, ids.shape[1]):
        for j in range(i):
            both = np.flatnonzero(chosen[:, i] & chosen[:, j])
            apart = np.linalg.norm(graph.centroids[ids[both, i]] - graph.centroids[ids[both, j]], axis=1)
            chosen[both, i] = apart > far[both, i]
        chosen[:, i] &= chosen[:, :i].sum(axis=1) < REPLICAS
    return ids, chosen


def fit_reach(sample: np.ndarray, graph: CentroidGraph, length: float, k: int) -> tuple[float, int]:
    """How many times as far as the nearest a centroid may be for a query to take its list, and the most lists that this gives.

    Neighbours in the sample are farther away than those in the whole table, so the whole table's are found at least as well.
    """
    if len(graph.centroids) < 2:
        return 1.0, 1
    asked = sample[:: max(len(sample) // 256, 1)]
    products = asked @ sample.T
    near = np.argpartition(-products, min(k, len(sample) - 1), axis=1)[:, :k + 1]
    far = graph.distances(_towards(asked, length))
    far /= np.maximum(far.min(axis=1, keepdims=True), 1e-12)
    ids, chosen = boundary_lists(_stretched(sample[near.ravel()], length), graph)
    needed = np.where(chosen, far[np.repeat(np.arange(len(asked)), near.shape[1])[:, None], ids], np.inf).min(axis=1)
    reach = float(np.quantile(needed, RECALL))
    return reach, int((far <= reach).sum(axis=1).max())


def lists_of_vectors(vec: Column | str, graph: CentroidGraph, width: int, length: float) -> Column:
    """The lists that each vector stands in, its nearest centroid's first."""
    @F.arrow_udf("array<int>")
    def place(column: pa.Array) -> pa.Array:
        ids, chosen = boundary_lists(_stretched(_matrix(column, width), length), graph)
        return _ragged(chosen, ids)
    return place(vec)


def shelve(sizes: np.ndarray) -> np.ndarray:
    """The shelf of each list: lists that follow each other share one while there is room."""
    shelves, used, number = [], 0, 0
    for size in sizes.tolist():
        if used and used + size > VECTORS:
            used, number = 0, number + 1
        shelves.append(number)
        used += size
    return np.array(shelves)


def visits_of_queries(vec: Column | str, graph: CentroidGraph, width: int, length: float, reach: float, beam: int,
                      sizes: np.ndarray, shelves: np.ndarray, k: int) -> Column:
    """The lists to search for each query, by shelf: those within reach, and more until they hold k + 1 different vectors."""
    @F.arrow_udf("array<struct<shelf:int,lists:array<int>>>")
    def choose(column: pa.Array) -> pa.Array:
        ids, far = graph.search(_towards(_matrix(column, width), length), max(beam, BEAM))
        held = np.where(np.isfinite(far), sizes[ids], 0)
        before = np.cumsum(held, axis=1) - held
        chosen = np.isfinite(far) & ((far <= reach * far[:, :1]) | (before <= k))
        wanted = np.zeros((len(ids), len(sizes)), bool)
        row, place = np.nonzero(chosen)
        wanted[row, ids[row, place]] = True
        wanted[(held * chosen).sum(axis=1) <= k] = True  # too little around the query: all lists
        query, own = np.nonzero(wanted)  # shelves hold lists in order, so each visit's lists stand together
        first = np.flatnonzero(np.append(True, (query[1:] != query[:-1]) | (shelves[own[1:]] != shelves[own[:-1]])) if len(own) else [])
        lists = pa.ListArray.from_arrays(np.append(first, len(own)).astype(np.int32), pa.array(own.astype(np.int32)))
        visits = pa.StructArray.from_arrays([pa.array(shelves[own[first]].astype(np.int32)), lists], ["shelf", "lists"])
        each = np.bincount(query[first], minlength=len(ids))
        return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(each))).astype(np.int32), visits)
    return choose(vec)


def _k_best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best results, a vector that several lists hold counted once."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (vec_id[1:] != vec_id[:-1]))[:len(query)]
    query, vec_id, score = query[new], vec_id[new], score[new]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], vec_id[best], score[best]


def _compare(k: int, width: int):
    def results(q: np.ndarray, query_ids: np.ndarray, c: np.ndarray, starts: np.ndarray, many: np.ndarray, members: np.ndarray):
        scores = q @ c.T
        least = np.partition(scores, -k - 1, axis=1)[:, -k - 1:-k] if len(c) > k + 1 else scores.min(axis=1, keepdims=True)
        # The last digits depend on how a product is computed, so those that count are computed anew, all alike.
        i, j = np.nonzero(scores >= least - 1e-9 * np.abs(least))
        own, score = np.repeat(i, many[j]), np.repeat((q[i] * c[j]).sum(axis=1), many[j])
        vec_id = members[np.repeat(starts[j] - np.cumsum(many[j]) + many[j], many[j]) + np.arange(many[j].sum())]
        other = vec_id != query_ids[own]
        return own[other], vec_id[other], score[other]

    def compare(visits: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(visits) and len(vectors):
            q, c = _matrix(visits["of_vec"].combine_chunks(), width), _matrix(vectors["vec"].combine_chunks(), width)
            query_ids, lists, ids = visits["query_id"].to_numpy(), visits["lists"].combine_chunks(), vectors["ids"].combine_chunks()
            starts, many, members = np.asarray(ids.offsets)[:-1].astype(np.int64), np.diff(np.asarray(ids.offsets)), np.asarray(ids.flatten())
            asks, asked = np.repeat(np.arange(len(q)), np.diff(np.asarray(lists.offsets))), np.asarray(lists.flatten())
            holds = vectors["list"].to_numpy()
            for one in np.intersect1d(asked, holds):
                own, queries = np.flatnonzero(holds == one), asks[asked == one]
                for at in range(0, len(queries), 256):
                    some = queries[at:at + 256]
                    i, vec_id, score = results(q[some], query_ids[some], c[own], starts[own], many[own], members)
                    found.append(_k_best(some[i], vec_id, score, k))
        query, vec_id, score = _k_best(*map(np.concatenate, zip(*found)), k)
        return pa.table({"query_id": visits["query_id"].to_numpy()[query], "vec_id": vec_id, "score": score})
    return compare


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vec) of the rows whose vector can be compared: not null or zero, and all components finite; repeated rows once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (table.where("vec_id is not null and embedding is not null")
            .where(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.col("embedding").alias("vec")))


def near_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k largest inner products of each query with other vectors.

    Both tables hold (vec_id, vec) as ``usable_vectors`` gives them.  A query finds k vectors, or all if there are fewer;
    ties go to the smaller vec_id.  Every vector is in the index; only the centroids come from a sample.

    Equal vectors tie with each other, so the k + 1 smallest ids of each stand for all its copies, however many there are.
    """
    size = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    n, length, width = vectors.agg(F.count("*"), F.max(size), F.max(F.size("vec"))).first()
    if not n:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(min(1, SAMPLE / n) * (1 << 20))
    sample = _matrix(vectors.where(share).select("vec").toArrow()["vec"].combine_chunks(), width) if n > LIST else np.zeros((0, width))
    sample = np.unique(sample, axis=0)
    points = _stretched(sample, length)
    lists = min(-(-n // LIST), MOST_LISTS, max(len(points) // 8, 1))
    graph = CentroidGraph(balanced_centroids(points, lists) if len(points) else np.zeros((1, width + 1)))
    reach, beam = fit_reach(sample, graph, length, k)
    age = F.row_number().over(Window.partitionBy("vec").orderBy("vec_id"))
    different = (vectors.withColumn("age", age).where(F.col("age") <= k + 1)
                 .groupBy("vec").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    held = checkpointed(different.select("vec", "ids", lists_of_vectors("vec", graph, width, length).alias("lists")))
    members = held.select("vec", "ids", F.posexplode("lists").alias("place", "list"))
    # Never more rows than there are lists.
    counts = members.groupBy("list").agg(F.count("*").alias("n"), F.count_if(F.col("place") == 0).alias("own")).collect()
    sizes, own = np.zeros((2, len(graph.centroids)), np.int64)
    for row in counts:
        sizes[row["list"]], own[row["list"]] = row["n"], row["own"]
    shelves = shelve(sizes)
    visits = visits_of_queries("vec", graph, width, length, reach, beam, own, shelves, k)
    asked = checkpointed(queries.select(F.col("vec_id").alias("query_id"), "vec", F.explode(visits).alias("visit"))
                         .select("query_id", "vec", "visit.*"))
    guests = {row["shelf"]: row["count"] for row in asked.groupBy("shelf").count().collect()}
    filled = np.bincount(shelves, sizes)
    # A shelf with one long list, or with many visits, is compared in several groups.
    parts = queries.sparkSession.createDataFrame(
        [(i, s, int(-(-filled[s] // VECTORS)), -(-guests[s] // QUERIES)) for i, s in enumerate(shelves.tolist()) if s in guests and filled[s]],
        "list int, shelf int, vector_parts int, query_parts int")

    def dealt(rows: DataFrame, places: DataFrame, on: str, key: str, own_parts: str, other_parts: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), F.col(f"{own_parts}_parts")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other_parts}_parts") - 1))
        return rows.join(F.broadcast(places), on).withColumn(own_parts, mine).withColumn(other_parts, every)
    keys = ("shelf", "vector", "query")
    left = dealt(asked, parts.drop("list").distinct(), "shelf", "query_id", "query", "vector")
    left = left.select(*[F.col(c).alias(f"of_{c}") for c in keys], "query_id", F.col("vec").alias("of_vec"), "lists")
    right = dealt(members, parts, "list", "ids", "vector", "query").select(*keys, "list", "vec", "ids")
    found = (left.groupBy(*[f"of_{c}" for c in keys]).cogroup(right.groupBy(*keys))
             .applyInArrow(_compare(k, width), "query_id long, vec_id long, score double"))
    # Shelves share vectors at boundaries of their lists; each gives k results at most.
    ranked = found.groupBy("query_id").agg(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("found"))
    return (ranked.select("query_id", F.posexplode(F.slice("found", 1, k)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score")))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 20 nearest vectors of each vector whose id is divisible by 20."""
    vectors = usable_vectors(source_scan(spark, tables_dir, "embeddings"))
    return near_vectors(vectors.where("vec_id % 20 = 0"), vectors, 20)
