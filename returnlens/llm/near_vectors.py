"""Near-duplicate vectors by NN-descent.

Vectors of one label link when their cosine is at least ``threshold``. The links
are read off a neighbour graph that is refined step by step:

1. *Start.* Vectors are sorted by the signs of random projections, several times
   with other projections; each is compared with the rows around it. Sorting
   by range splits a dense region over many tasks.
2. *Descent.* A neighbour's neighbour is likely a neighbour. Each vector brings
   its neighbours together, forward and backward, and pairs better than the
   worst entry of a list enter it.
3. *Audit.* A sample of vectors is compared with all others. While groups in it
   lack links, the graph gets more projections and another descent. If that
   doesn't help, all vectors of a label are compared, in tiles.
4. *Counts.* A list holds few neighbours, and descent may miss some of them. All
   vectors of a component are compared with each other, in tiles of bounded
   size, and only counts leave a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from returnlens.llm.simhash import local_least
from returnlens.llm.tables import cut, load
from returnlens.llm.vectors import comparable, matrix, unit
from returnlens.operators.components import component_labels

THRESHOLD = 0.93
NEIGHBOURS = 10
PROJECTIONS = 8
NEARBY_ROWS = 256
TILE_ROWS = 1024
SAMPLE, RECALL, MOST_ROUNDS = 1000, 0.995, 6
EDGES = "a bigint, b bigint, cosine double"


def _best(similar: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray | float = -1.0) -> pd.DataFrame:
    """The ``k`` greatest entries of each row that exceed the row's ``floor``."""
    k = min(k, similar.shape[1])
    near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    cosine = np.take_along_axis(similar, near, 1)
    row, place = np.nonzero(cosine > np.broadcast_to(np.reshape(floor, (-1, 1)), cosine.shape))
    return pd.DataFrame({"a": ids[row], "b": ids[near[row, place]], "cosine": cosine[row, place]})


def _start(vectors: DataFrame, seed: int, k: int) -> DataFrame:
    """Edges between vectors that random projections place close to each other."""

    def coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, rows in frame.groupby("size"):
                points = unit(matrix(rows["embedding"]))
                planes = np.random.default_rng(seed).standard_normal((PROJECTIONS, 32, points.shape[1]))
                for turn, plane in enumerate(planes):
                    code = (points @ plane.T > 0) @ (1 << np.arange(32)[::-1])
                    yield rows.assign(turn=turn, code=code)

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), NEARBY_ROWS // 2):
                near = frame.iloc[at : at + NEARBY_ROWS]
                for _, rows in near.groupby(["turn", "label", "size"]):
                    if len(rows) > 1:
                        points = unit(matrix(rows["embedding"]))
                        similar = points @ points.T
                        np.fill_diagonal(similar, -2)
                        yield _best(similar, rows["vec_id"].to_numpy(), k)

    columns = "vec_id bigint, embedding array<double>, label string, size int"
    return (
        vectors.mapInPandas(coded, f"{columns}, turn int, code bigint")
        .repartitionByRange("turn", "label", "size", "code", F.xxhash64("vec_id"))
        .sortWithinPartitions("turn", "label", "size", "code")
        .mapInPandas(compared, EDGES)
    )


def _lists(edges: DataFrame, k: int) -> DataFrame:
    """Each vector's ``k`` best edges."""
    best = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (
        edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")
    )


def _descend(vectors: DataFrame, graph: DataFrame, k: int) -> DataFrame:
    """Edges found among the neighbours of each vector."""

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
            open_ = rows["pivot"] == rows["pivot"].iloc[-1]
            held = rows[open_]
            yield from introduced(rows[~open_])
        if held is not None:
            yield from introduced(held)

    def introduced(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if rows.empty:
            return
        points, ids, floor = unit(matrix(rows["embedding"])), rows["vec_id"].to_numpy(), rows["floor"].to_numpy()
        starts = np.flatnonzero(np.diff(rows["pivot"].to_numpy(), prepend=rows["pivot"].iloc[0] - 1))
        found = []
        for a, b in zip(starts, [*starts[1:], len(rows)], strict=True):
            if b - a > 1:
                similar = points[a:b] @ points[a:b].T
                np.fill_diagonal(similar, -2)
                found.append(_best(similar, ids[a:b], 3, floor[a:b]))
        if found:
            yield pd.concat(found, ignore_index=True)

    # Both directions, and of a hub's many followers the nearest.
    around = graph.select(F.col("a").alias("pivot"), F.col("b").alias("vec_id"), "cosine").unionByName(
        graph.select(F.col("b").alias("pivot"), F.col("a").alias("vec_id"), "cosine")
    )
    nearest = Window.partitionBy("pivot").orderBy(F.desc("cosine"), "vec_id")
    around = (
        around.groupBy("pivot", "vec_id").agg(F.max("cosine").alias("cosine"))
        .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= 2 * k).select("pivot", "vec_id")
    )
    floors = graph.groupBy("a").agg(F.when(F.count("*") >= k, F.min("cosine")).otherwise(F.lit(-1.0)).alias("floor"))
    members = vectors.join(floors, vectors["vec_id"] == floors["a"]).select("vec_id", "embedding", "floor")
    return (
        around.join(members, "vec_id")
        .repartition("pivot")
        .sortWithinPartitions("pivot")
        .select("pivot", "vec_id", "embedding", "floor")
        .mapInPandas(meet, EDGES)
    )


def _missed(vectors: DataFrame, labels: DataFrame, threshold: float) -> float:
    """Mean share of links that ``labels`` (``node, label``) lack, over the groups of sampled vectors.

    Each group counts once, so a crowd of copies doesn't outweigh missed pairs.
    """
    # SAMPLE rows at most, whatever the table's size.
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(7))).limit(SAMPLE).toPandas()
    groups = {key: (rows["vec_id"].to_numpy(), unit(matrix(rows["embedding"]))) for key, rows in sample.groupby(["label", "size"])}
    shared = vectors.sparkSession.sparkContext.broadcast(groups)

    def true_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, rows in frame.groupby(["label", "size"]):
                if key in shared.value:
                    ids, points = shared.value[key]
                    own = rows["vec_id"].to_numpy()
                    row, other = np.nonzero(points @ unit(matrix(rows["embedding"])).T >= threshold)
                    pairs = pd.DataFrame({"a": ids[row], "b": own[other]})
                    yield pairs[pairs["a"] != pairs["b"]]

    real = vectors.mapInPandas(true_links, "a bigint, b bigint")
    # A link is found if both ends are in one component, where all pairs are compared for the counts.
    ends = real.join(labels.select(F.col("node").alias("a"), F.col("label").alias("la")), "a", "left").join(
        labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b", "left"
    )
    group = F.coalesce("la", "a")
    found = (group == F.coalesce("lb", "b")).cast("int")
    row = ends.groupBy(group.alias("group")).agg(F.avg(1 - found).alias("missed")).agg(F.avg("missed").alias("missed")).first()
    return row["missed"] or 0.0


def _tiles(members: DataFrame) -> GroupedData:
    """All pairs of blocks of each ``component``."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))
    blocked = members.join(cut(sizes), "component").withColumn("block", F.expr("int(pmod(xxhash64(vec_id), blocks))"))
    return (
        blocked.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "embedding")
        .groupBy("component", "low", "high")
    )


def _all_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect all vectors within ``threshold``, from all comparisons within each label."""

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        points, ids = unit(matrix(rows["embedding"])), rows["vec_id"].to_numpy()
        i, j = np.nonzero(points @ points.T >= threshold)
        least = local_least(len(ids), i, j)
        moved = least != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[least[moved]]})

    alike = vectors.select(F.concat_ws(" ", "size", "label").alias("component"), "vec_id", "embedding")
    return _tiles(alike).applyInPandas(connect, "a bigint, b bigint")


def _tiled_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, n_links`` from all comparisons within each ``component``, tile by tile."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        points, ids, block = unit(matrix(rows["embedding"])), rows["vec_id"].to_numpy(), rows["block"].to_numpy()
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        near = points[block == low] @ points[block == high].T >= threshold
        if low == high:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"vec_id": ids, "n": near.sum(axis=1)})
        return pd.DataFrame(
            {"vec_id": np.concatenate([ids[block == low], ids[block == high]]), "n": np.concatenate([near.sum(axis=1), near.sum(axis=0)])}
        )

    return _tiles(members).applyInPandas(count, "vec_id bigint, n bigint").groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, k: int = NEIGHBOURS) -> DataFrame:
    """Links of each row of ``vectors`` (``vec_id``, ``embedding``, ``label``) within its label.

    Returns ``vec_id, n_links, component_id`` (least ``vec_id`` reachable) and
    ``kept`` (whether that is its own), one row for each ``vec_id``. Vectors that
    are NULL, zero or hold NULL or non-finite components, or have no label, link
    with nothing, nor do vectors of different lengths. An empty table gives no
    rows, and other columns are ignored.
    """
    usable = cut(
        comparable(vectors)
        .where("label IS NOT NULL")
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"), F.size("embedding").alias("size"))
    )
    graph = None
    for turn in range(MOST_ROUNDS):
        fresh = _start(usable, turn, k // 2)
        graph = cut(_lists(fresh if graph is None else graph.unionByName(fresh), k))
        graph = cut(_lists(graph.unionByName(_descend(usable, graph, k)), k))
        links = graph.where(F.col("cosine") >= threshold)
        labels = cut(component_labels(links))
        if _missed(usable, labels, threshold) <= 1 - RECALL:
            break
    else:
        labels = cut(component_labels(cut(_all_links(usable, threshold))))
    # The least vector of a component has no label of its own.
    components = labels.select(F.col("node").alias("vec_id"), F.col("label").alias("component")).unionByName(
        labels.select(F.col("label").alias("vec_id"), F.col("label").alias("component")).distinct()
    )
    counts = _tiled_counts(components.join(usable, "vec_id"), threshold)
    return (
        vectors.select("vec_id").distinct()
        .join(components, "vec_id", "left")
        .join(counts, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return near_duplicate_vectors(load(spark, tables_dir, "embeddings"))
