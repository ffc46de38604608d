"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Centroids are trained on a bounded sample of the vectors, with a penalty that keeps their lists near
equal. A vector is listed under its nearest centroid and, when it lies near a boundary, under up to
``REPLICAS`` centroids. A query searches the lists whose centroids are at most ``ratio`` times as far
as its nearest; the ratio is fitted on the sample so that ``TARGET`` of the true neighbours there
are reached. Centroids are found by walking a neighbourhood graph held in memory.

Inner product becomes distance by giving every vector one more component that fills it up to the
largest norm, and scaling queries to that norm.

Equal vectors are merged before indexing and keep their smallest ids, so a vector with very many
copies costs one entry. Lists and query sets above ``BLOCK`` entries are searched in blocks. Vectors
that are null, empty or zero, hold null or non-finite components, have no id, or differ in length
from most take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import quarry
from quarry.llm.workers import map_batches
from quarry.session import ensure_checkpoint_dir, ship_package

SAMPLE_ROWS = 20_000
LIST_SIZE = 200
REPLICAS, BOUNDARY = 4, 1.1
LINKS, BEAM = 16, 128
TARGET = 0.97
BLOCK = 20_000


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with links to their neighbours, and the ratio that selects lists for a query."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    ratio: float = 1.0

    @classmethod
    def link(cls, centroids: np.ndarray) -> CentroidGraph:
        """Link each centroid to its nearest others and to a few far ones, which keep the graph in one piece."""
        n = len(centroids)
        near = np.empty((n, min(LINKS, n)), np.int64)
        for at in range(0, n, 1024):
            near[at:at + 1024] = np.argsort(_distances(centroids[at:at + 1024], centroids), axis=1)[:, :near.shape[1]]
        far = np.random.default_rng(1).integers(n, size=(n, 2))
        ring = (np.arange(n) + 1)[:, None] % n
        return cls(centroids, np.concatenate([near, far, ring], axis=1), np.unique(np.linspace(0, n - 1, int(np.ceil(np.sqrt(n)))).astype(int)))

    def nearest(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of up to ``beam`` near centroids of each vector, nearest first.

        Every round looks at the neighbours of the best centroids so far, until none is new.
        """
        beam = min(beam, len(self.centroids))
        rows = np.arange(len(vectors))[:, None]
        found = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        far = np.zeros((len(vectors), 0))
        kept = np.zeros((len(vectors), 0), np.int64)
        while True:
            fresh = ~seen[rows, found]
            seen[rows, found] = True
            if not fresh.any():
                return kept, far
            # a centroid that turns up twice at once stays once
            order = np.argsort(found, axis=1, kind="stable")
            again = np.zeros_like(fresh)
            np.put_along_axis(again, order[:, 1:], np.diff(np.take_along_axis(found, order, 1), axis=1) == 0, 1)
            new = np.where(fresh & ~again, _pair_distances(vectors, self.centroids, found), np.inf)
            every, place = np.concatenate([far, new], axis=1), np.concatenate([kept, found], axis=1)
            best = np.argsort(every, axis=1, kind="stable")[:, :beam]
            far, kept = np.take_along_axis(every, best, 1), np.take_along_axis(place, best, 1)
            found = self.links[kept[:, :max(LINKS, beam // 2)]].reshape(len(vectors), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _pair_distances(vectors: np.ndarray, centroids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    if numbers.shape[1] * 4 >= len(centroids):
        return np.take_along_axis(_distances(vectors, centroids), numbers, 1)
    return np.sqrt(((centroids[numbers] - vectors[:, None, :]) ** 2).sum(-1))


def _balanced_centroids(sample: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """k-means in which a centroid's distances grow with the size of its list."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.choice(len(sample), n, replace=False)].copy()
    penalty = np.zeros(n)
    for _ in range(rounds):
        owner = np.concatenate([np.argmin(_distances(part, centroids) ** 2 + penalty, axis=1) for part in np.array_split(sample, len(sample) // 2048 + 1)])
        size = np.bincount(owner, minlength=n)
        total = np.zeros_like(centroids)
        np.add.at(total, owner, sample)
        centroids[size > 0] = total[size > 0] / size[size > 0, None]
        spread = ((sample - centroids[owner]) ** 2).sum(1).mean()
        penalty += 0.1 * spread * (size / size.mean() - 1)
    return centroids


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Stored vectors with the component that fills them up to ``norm``."""
    return np.concatenate([vectors, np.sqrt(np.maximum(norm ** 2 - (vectors ** 2).sum(1), 0))[:, None]], axis=1)


def _scaled(queries: np.ndarray, norm: float) -> np.ndarray:
    """Queries of length ``norm`` without anything in the added component."""
    scaled = queries * (norm / np.linalg.norm(queries, axis=1))[:, None]
    return np.concatenate([scaled, np.zeros((len(queries), 1))], axis=1)


def _listed(graph: CentroidGraph, vectors: np.ndarray) -> np.ndarray:
    """Up to ``REPLICAS`` lists for each stored vector, -1 where it has fewer."""
    near, far = graph.nearest(vectors, LINKS)
    near, far = near[:, :REPLICAS], far[:, :REPLICAS]
    return np.where(far <= BOUNDARY * far[:, :1] + 1e-12, near, -1)


def fit_graph(sample: np.ndarray, rows: int, norm: float, neighbours: int) -> CentroidGraph:
    """Centroids for an index of ``rows`` vectors, and the query ratio, from a sample of them."""
    lifted = _lifted(sample, norm)
    n = int(np.clip(rows // LIST_SIZE, 1, max(1, len(sample) // 8)))
    graph = CentroidGraph.link(_balanced_centroids(lifted, n))
    tests = sample[np.linspace(0, len(sample) - 1, min(200, len(sample))).astype(int)]
    true = np.argsort(-(tests @ sample.T), axis=1)[:, :neighbours + 1]
    lists = np.concatenate([_listed(graph, part) for part in np.array_split(lifted, len(lifted) // 2048 + 1)])
    far = _distances(_scaled(tests, norm), graph.centroids)
    reached = np.where(lists[true] >= 0, far[np.arange(len(tests))[:, None, None], lists[true]], np.inf).min(-1)
    ratio = np.quantile(reached / np.maximum(far.min(1), 1e-12)[:, None], TARGET)
    return CentroidGraph(graph.centroids, graph.links, graph.entries, float(max(ratio, 1.0)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _router(graph: CentroidGraph, norm: float, is_query: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the lists that each vector belongs to, or that each query searches."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                vectors = _matrix(batch.column("embedding"))
                if is_query:
                    near, far = graph.nearest(_scaled(vectors, norm), BEAM)
                    lists = np.where(far <= graph.ratio * far[:, :1] + 1e-12, near, -1)
                else:
                    lists = _listed(graph, _lifted(vectors, norm))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row[row >= 0].tolist() for row in lists], pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "lists"])

    return step


def _search_block(neighbours: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, stored: pa.Table) -> pa.Table:
        schema = pa.schema([("query", pa.int64()), ("found", pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())])))])
        if not queries.num_rows or not stored.num_rows:
            return schema.empty_table()
        vectors, ids, found = _matrix(stored["embedding"]), stored["ids"].to_pylist(), []
        first = np.array([i[0] for i in ids])
        for part in np.array_split(_matrix(queries["embedding"]), queries.num_rows // 256 + 1):
            product = part @ vectors.T
            n = min(neighbours + 1, len(vectors))
            least = np.partition(product, len(vectors) - n, axis=1)[:, len(vectors) - n] - 1e-9 * np.abs(product).max(initial=1e-300)
            for query, row, low in zip(part, product, least):
                chosen = np.flatnonzero(row >= low)
                # summed row by row, so that a vector scores the same in every list
                exact = (vectors[chosen] * query).sum(axis=1)
                order = np.lexsort((first[chosen], -exact))[:n]
                pairs = sorted((-float(exact[i]), vec_id) for i in order for vec_id in ids[chosen[i]])
                found.append([{"far": far, "vec_id": vec_id} for far, vec_id in pairs[:neighbours + 1]])
        return pa.table([queries["query"], pa.array(found, schema.field("found").type)], schema=schema)

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product) of the nearest vectors found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows where ``is_query`` holds are the queries,
    searched among all rows but their own. Equal scores go by ``vec_id``.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark, quarry)
    rows = vectors.where("vec_id is not null").where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("embedding") == (size.size if size else 0))
    # Of equal vectors, only as many ids as a query can return.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    stored = (rows.select("embedding", "vec_id").withColumn("n", first).where(F.col("n") <= neighbours + 1)
              .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("key", F.xxhash64("embedding")).checkpoint())
    asked = rows.where("is_query").select("vec_id", F.xxhash64("embedding").alias("query"))
    queries = stored.join(asked.select(F.col("query").alias("key")).distinct(), "key", "left_semi").select(F.col("key").alias("query"), "embedding")
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    totals = stored.agg(F.count("*").alias("n"), F.max(length).alias("square")).first()
    if not totals.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    norm = float(np.sqrt(totals.square))
    sample = np.array([r.embedding for r in stored.orderBy("key", F.element_at("ids", 1)).select("embedding").limit(sample_rows).collect()], dtype=np.float64)
    graph = fit_graph(sample, totals.n, norm, neighbours)

    kind = dict(vectors.dtypes)["embedding"]
    listed = map_batches(stored.select("embedding", "ids"), _router(graph, norm, False), f"embedding {kind}, ids array<long>, lists array<int>")
    probing = map_batches(queries, _router(graph, norm, True), f"query long, embedding {kind}, lists array<int>")
    listed = listed.select("embedding", "ids", F.explode("lists").alias("list")).checkpoint()
    probing = probing.select("query", "embedding", F.explode("lists").alias("list")).checkpoint()
    found = (_in_blocks(probing, "queries", listed, "entries", "query").groupBy("list", "queries", "entries")
             .cogroup(_in_blocks(listed, "entries", probing, "queries", F.element_at("ids", 1)).groupBy("list", "queries", "entries"))
             .applyInArrow(_search_block(neighbours), "query long, found array<struct<far:double,vec_id:long>>"))
    # A vector is found in each of its lists that the query searches; in order, its finds are neighbours.
    best = found.groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("every"))
    best = best.select("query", F.slice(F.filter("every", lambda f, i: (i == 0) | (f != F.get("every", i - 1))), 1, neighbours + 1).alias("found"))
    others = F.slice(F.filter("found", lambda f: f.vec_id != F.col("query_id")), 1, neighbours)
    return (asked.withColumnRenamed("vec_id", "query_id").join(best, "query")
            .select("query_id", F.posexplode(others).alias("place", "f"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("f.vec_id").alias("vec_id"), (-F.col("f.far")).alias("score")))


def _in_blocks(rows: DataFrame, own: str, partners: DataFrame, others: str, spread: Column | str) -> DataFrame:
    """``rows`` with a block number ``own`` within their list, repeated for each block ``others`` of the partners."""
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    counts = blocks(rows, "_own").join(blocks(partners, "_others"), "list")
    return (rows.join(F.broadcast(counts), "list")
            .withColumn(own, F.pmod(F.xxhash64(spread), F.col("_own")).cast("int"))
            .withColumn(others, F.explode(F.sequence(F.lit(0), F.col("_others") - 1))).drop("_own", "_others"))
