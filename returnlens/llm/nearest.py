"""Nearest neighbours by an inverted index with an adaptive dimension scan.

Vectors are dealt into lists around centroids, and a query scans the lists whose
centroids are nearest. Within a list most candidates are given up early: vectors
are rotated at random, which spreads distance evenly over the dimensions, and
read in blocks of columns. After each block a hypothesis test asks whether the
partial distance can still belong to a candidate nearer than the best ones so
far. Only survivors of all blocks are measured on their original components.

Centroids come from at most ``TRAIN_ROWS`` vectors. How many lists a query probes
follows from a comparison of ``AUDIT_QUERIES`` queries with all vectors: enough to
hold ``RECALL`` of their true neighbours. A query whose lists hold too few vectors
scans further ones until they are enough. Lists and queries meet in tiles of
bounded size, so neither a large list nor many queries fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnlens.llm.tables import cut, load
from returnlens.llm.vectors import comparable, matrix

TRAIN_ROWS, AUDIT_QUERIES, RECALL = 20_000, 100, 0.98
MOST_LISTS = 1024
TILE_ROWS, SCAN_ROWS = 4096, 512
COLUMNS = 16
#: Standard deviations allowed to a partial distance before its candidate is given up.
DOUBT = 2.1
FOUND = "query_id bigint, vec_id bigint, score double"


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def centroids(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centres of ``points`` by k-means."""
    centres = points[np.random.default_rng(0).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        own = _squares(points, centres).argmin(1)
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=1))


def scan(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest ``rows`` of each query, its own id excepted."""
    turned_queries, turned = queries @ rotation, rows @ rotation
    width = rows.shape[1]
    best = pd.DataFrame({"query": np.array([], int), "row": np.array([], int), "score": np.array([], float)})
    reach = np.full(len(queries), np.inf)  # distance of each query's k-th best so far
    for begin in range(0, len(rows), SCAN_ROWS):
        end = min(begin + SCAN_ROWS, len(rows))
        query, row = np.nonzero(query_ids[:, None] != ids[begin:end])
        partial = _squares(turned_queries[:, :COLUMNS], turned[begin:end, :COLUMNS])[query, row]
        row = row + begin
        for seen in range(COLUMNS, width + COLUMNS, COLUMNS):
            share = min(seen / width, 1.0)
            limit = reach[query] ** 2 * share * (1 + (DOUBT / np.sqrt(seen) if share < 1 else 1e-9)) ** 2
            open_ = partial <= limit
            query, row, partial = query[open_], row[open_], partial[open_]
            if share == 1:
                break
            block = slice(seen, seen + COLUMNS)
            for at in range(0, len(query), 1 << 18):
                part = slice(at, at + (1 << 18))
                partial[part] += ((turned_queries[query[part], block] - turned[row[part], block]) ** 2).sum(axis=1)
        score = np.concatenate([_exact(queries[query[a : a + (1 << 18)]], rows[row[a : a + (1 << 18)]]) for a in range(0, len(query), 1 << 18)] or [[]])
        best = pd.concat([best, pd.DataFrame({"query": query, "row": row, "score": score})])
        best = best.assign(id=ids[best["row"].to_numpy(int)]).sort_values(["query", "score", "id"]).drop(columns="id")
        best = best[best.groupby("query").cumcount() < k]
        full = best.groupby("query")["score"].agg(["size", "max"])
        full = full[full["size"] == k]
        reach[full.index.to_numpy(int)] = full["max"]
    return pd.DataFrame(
        {"query_id": query_ids[best["query"].to_numpy(int)], "vec_id": ids[best["row"].to_numpy(int)], "score": best["score"].to_numpy(float)}
    )


def _probes(vectors: DataFrame, queries: DataFrame, centres: np.ndarray, k: int) -> int:
    """Lists a query must scan to meet ``RECALL`` of its true neighbours."""
    # AUDIT_QUERIES rows at most, whatever the table's size.
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(AUDIT_QUERIES).toPandas()
    ids, points = sample["vec_id"].to_numpy(), matrix(sample["embedding"])
    shared = vectors.sparkSession.sparkContext.broadcast((ids, points, centres))

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, points, centres = shared.value
        for frame in frames:
            rows, own = matrix(frame["embedding"]), frame["vec_id"].to_numpy()
            distance = _squares(points, rows)
            distance[ids[:, None] == own] = np.inf
            near = np.argsort(distance, axis=1)[:, :k]
            lists = _squares(rows, centres).argmin(1)
            order = _squares(points, centres).argsort(1).argsort(1)
            yield pd.DataFrame(
                {
                    "query_id": np.repeat(ids, near.shape[1]),
                    "distance": np.take_along_axis(distance, near, 1).ravel(),
                    "turn": np.take_along_axis(order, lists[near], 1).ravel(),
                }
            )

    best = Window.partitionBy("query_id").orderBy("distance")
    turns = (
        vectors.mapInPandas(nearest, "query_id bigint, distance double, turn int")
        .withColumn("place", F.row_number().over(best))
        .where((F.col("place") <= k) & (F.col("distance") < float("inf")))
        .toPandas()["turn"]
    )
    return int(np.quantile(turns, RECALL, method="higher")) + 1 if len(turns) else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``vectors`` for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id,
    score`` (Euclidean distance), ties in favour of the smaller ``vec_id``. Vectors
    that are NULL, zero or hold NULL or non-finite components take no part, nor do
    those of another length than most; a repeated ``vec_id`` counts once. An empty
    table gives no rows, and other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = comparable(vectors.select("vec_id", "embedding", F.lit(0).alias("label")))
    usable = cut(usable.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("size")))
    usual = usable.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.col("size") == usual["size"]).drop("size")
    queries = usable.where(is_query)
    train = matrix(usable.orderBy(F.xxhash64("vec_id")).limit(TRAIN_ROWS).toPandas()["embedding"])
    centres = centroids(train, int(np.clip(usual["count"] ** 0.5 / 2, 1, min(MOST_LISTS, len(train)))))
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((train.shape[1],) * 2))[0]
    probes = _probes(usable, queries, centres, k)
    shared = spark.sparkContext.broadcast((centres, rotation))

    def listed(least: int, held: np.ndarray | None = None):
        """Deal vectors into their ``least`` nearest lists, and more until these hold ``k`` others."""

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                order = _squares(matrix(frame["embedding"]), shared.value[0]).argsort(1)
                wanted = np.arange(order.shape[1]) < least
                if held is not None:
                    before = held[order].cumsum(axis=1) - held[order]
                    wanted = wanted | (before < k + 1)  # the query itself is in one of the lists
                row, place = np.nonzero(np.broadcast_to(wanted, order.shape))
                yield frame.iloc[row].assign(list=order[row, place])

        return run

    columns = "vec_id bigint, embedding array<double>, list int"
    rows = usable.mapInPandas(listed(1), columns)
    sizes = cut(rows.groupBy("list").agg(F.count("*").alias("n")))
    held = np.zeros(len(centres), np.int64)
    for own in sizes.collect():  # MOST_LISTS rows at most
        held[own["list"]] = own["n"]
    asked = queries.mapInPandas(listed(probes, held), columns)

    # One row per list: how many parts its vectors and its queries are dealt into.
    parts = cut(
        sizes.select("list", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("parts"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("query_parts")), "list")
    )
    own = "int(pmod(xxhash64(vec_id), {}))"
    rows = rows.join(parts, "list").withColumn("i", F.expr(own.format("parts"))).withColumn("j", F.explode(F.expr("sequence(0, query_parts - 1)")))
    asked = asked.join(parts, "list").withColumn("j", F.expr(own.format("query_parts"))).withColumn("i", F.explode(F.expr("sequence(0, parts - 1)")))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return scan(matrix(asked["embedding"]), asked["vec_id"].to_numpy(), matrix(own["embedding"]), own["vec_id"].to_numpy(), shared.value[1], k)

    tiles = [df.select("list", "i", "j", "vec_id", "embedding").groupBy("list", "i", "j") for df in (rows, asked)]
    found = tiles[0].cogroup(tiles[1]).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all of them."""
    return nearest_neighbours(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
