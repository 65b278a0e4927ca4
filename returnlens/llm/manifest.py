"""A manifest of a dataset: hash trees over its records, with a proof for each record.

Records of one source are the leaves of a tree whose nodes hash up to ``FAN``
children each; the sources' roots are the leaves of one more tree. Its root stands
for the whole dataset, and a record is checked against it with the siblings on its
way up, without reading any other record.

A tree is cut into *blocks*, aligned subtrees of up to ``BLOCK`` leaves. One row
holds a block, its nodes in a van Emde Boas layout: a subtree is split at half its
height, the upper half comes first and each lower half follows as a unit, again
split the same way. Nodes that are used together thus lie together at every scale,
and a node's place is computed from its level and number alone. The roots of the
blocks are the leaves of the next round, until every tree fits into one block.

Records are numbered within their source by a range sort over all tasks
(``operators.numbering``). No source, however large, passes through one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.llm.tables import cut
from returnlens.operators.numbering import row_numbers

FAN = 16
#: Levels of a block above its leaves, and the leaves of a full one.
HEIGHT = 3
BLOCK = FAN**HEIGHT
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEVEL = "struct<left: string, right: string>"


def tree_nodes(levels: int) -> int:
    """Nodes of a full tree with ``levels`` levels."""
    return (FAN**levels - 1) // (FAN - 1)


def address(depth: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes ``number`` (from the left) at ``depth`` in a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if depth < upper:
        return address(depth, number, upper)
    below = FAN ** (depth - upper)
    return (
        tree_nodes(upper)
        + number // below * tree_nodes(levels - upper)
        + address(depth - upper, number % below, levels - upper)
    )


def block_levels(leaves: int, block: int) -> int:
    """Levels of a block with so many leaves, its leaves' one included.

    Blocks after the first belong to a tree that needs their full height. A first
    block that isn't full is the whole tree, which ends where one node is left.
    """
    if block:
        return HEIGHT + 1
    levels = 1
    while FAN ** (levels - 1) < leaves:
        levels += 1
    return levels


def build_block(leaves: np.ndarray, block: int) -> bytes:
    """All nodes over ``leaves`` (one digest a row) in their layout; the root comes first."""
    levels = block_levels(len(leaves), block)
    nodes = np.zeros((tree_nodes(levels), DIGEST), np.uint8)
    count = len(leaves)
    nodes[address(levels - 1, np.arange(count), levels)] = leaves
    for depth in range(levels - 2, -1, -1):
        children = nodes[address(depth + 1, np.arange(count), levels)].tobytes().hex().encode()
        run = 2 * DIGEST * FAN
        parents = [hashlib.sha256(children[at : at + run]).digest() for at in range(0, len(children), run)]
        count = len(parents)
        nodes[address(depth, np.arange(count), levels)] = np.frombuffer(b"".join(parents), np.uint8).reshape(-1, DIGEST)
    return nodes.tobytes()


def block_paths(nodes: bytes, leaves: int, block: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, its siblings to the left and right on every level below the root."""
    levels = block_levels(leaves, block)
    table = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    paths: list[list[tuple[str, str]]] = [[] for _ in range(leaves)]
    count, step, size = leaves, 1, 2 * DIGEST
    for depth in range(levels - 1, 0, -1):
        digests = table[address(depth, np.arange(count), levels)].tobytes().hex()
        sides = []
        for number in range(count):
            first = number // FAN * FAN
            sides.append((digests[first * size : number * size], digests[(number + 1) * size : (first + FAN) * size]))
        for leaf, path in enumerate(paths):
            path.append(sides[leaf // step])
        count, step = -(-count // FAN), step * FAN
    return paths


def record_digest(values: Mapping[str, Column]) -> Column:
    """SHA-256 of a record's fields in order, as bytes: ``-`` for NULL, else length in bytes, ``:``, value."""
    parts = []
    for value in values.values():
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of the trees whose leaves are ``nodes`` (``tree, number, digest`` and others).

    Returns ``tree, block, leaves`` (the leaves' columns, in order) and ``nodes``.
    """
    names = [c for c in nodes.columns if c not in ("tree", "number")]
    # At most BLOCK leaves share a block, however large the tree.
    grouped = nodes.groupBy("tree", F.expr(f"number div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("number", *names))).alias("leaves")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                digests = b"".join(one.column("leaves")[0].values.field("digest").to_pylist())
                leaves = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST)
                built = build_block(leaves, one.column("block")[0].as_py())
                yield pa.record_batch([*one.columns, pa.array([built], pa.binary())], [*one.schema.names, "nodes"])

    return cut(grouped.mapInArrow(run, T.StructType([*grouped.schema, T.StructField("nodes", T.BinaryType())])))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every round, up to the one where each tree is a single block."""
    rounds = [_blocks(nodes)]
    while (rounds[-1].agg(F.max("block")).first()[0] or 0) > 0:
        roots = rounds[-1].select("tree", F.col("block").alias("number"), F.substring("nodes", 1, DIGEST).alias("digest"))
        rounds.append(_blocks(roots))
    return rounds


@dataclass(frozen=True)
class Manifest:
    """Blocks of the sources' trees (``records``) and of the tree over them (``sources``), by round."""

    records: list[DataFrame]
    sources: list[DataFrame]


def build_manifest(docs: DataFrame, present: Mapping[str, Column] | None = None) -> Manifest:
    """The manifest of ``docs``, which has the columns ``FIELDS``.

    Within a source records follow ``doc_id``, NULL first; equal ids follow their
    digests, so that repeated rows are leaves of their own. Records without a source
    form a source. An empty table has no blocks; other columns are ignored.

    ``present`` names columns that hold what is found of a field now, for a later
    check: its digest is kept beside the recorded one.
    """
    recorded = {name: F.col(name) for name in FIELDS}
    digests = docs.select(
        F.col("source").alias("tree"),
        "doc_id",
        record_digest(recorded).alias("digest"),
        record_digest(recorded | dict(present or {})).alias("present"),
    )
    records = _rounds(row_numbers(cut(digests), "tree", ["doc_id", "digest", "present"], "number"))
    roots = records[-1].select(F.col("tree").alias("source"), F.substring("nodes", 1, DIGEST).alias("digest"))
    return Manifest(records, _rounds(row_numbers(roots.withColumn("tree", F.lit(0)), "tree", ["source"], "number")))


def _descend(blocks: DataFrame, above: DataFrame | None, keep: Mapping[str, str]) -> DataFrame:
    """For each leaf of ``blocks``: ``tree, number``, its ``keep`` columns with their types, ``top, root, path``.

    ``above`` holds ``tree, number, top, root, path`` for the blocks; without it they are roots.
    """
    if above is None:
        root = F.lower(F.hex(F.substring("nodes", 1, DIGEST)))
        joined = blocks.select("*", root.alias("top"), root.alias("root"), F.array().cast(f"array<{_LEVEL}>").alias("path"))
    else:
        on = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_number"))
        joined = blocks.join(above.withColumnsRenamed({"tree": "_tree", "number": "_number"}), on)
    names = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                leaves = batch.column("leaves")[row].values
                upper = [(level["left"], level["right"]) for level in batch.column("path")[row].as_py()]
                paths = block_paths(batch.column("nodes")[row].as_py(), len(leaves), batch.column("block")[row].as_py())
                tree, top, root = (pa.scalar(batch.column(c)[row].as_py(), batch.schema.field(c).type) for c in ("tree", "top", "root"))
                for at in range(0, len(leaves), 512):
                    part = leaves.slice(at, 512)
                    levels = [own + upper for own in paths[at : at + 512]]
                    sides = [side for path in levels for side in path]
                    offsets = np.cumsum([0, *map(len, levels)]).astype(np.int32)
                    found = pa.StructArray.from_arrays([pa.array([s[i] for s in sides], pa.string()) for i in (0, 1)], ["left", "right"])
                    same = [pa.repeat(value, len(part)) for value in (tree, top, root)]
                    yield pa.record_batch(
                        [same[0], part.field("number"), *(part.field(n) for n in names), *same[1:], pa.ListArray.from_arrays(offsets, found)],
                        ["tree", "number", *names, "top", "root", "path"],
                    )

    kind = blocks.schema["tree"].dataType.simpleString()
    kept = "".join(f"`{n}` {t}, " for n, t in keep.items())
    chosen = joined.select("tree", "block", "leaves", "nodes", "top", "root", "path")
    return chosen.mapInArrow(run, f"tree {kind}, number bigint, {kept}top string, root string, path array<{_LEVEL}>")


def proofs(manifest: Manifest) -> DataFrame:
    """What proves each record of the manifest.

    Returns ``source, doc_id, leaf, present, subroot, root`` (digests as lower-case
    hexadecimal text) and ``path``: for every level from the record to the dataset's
    root, the digests to its ``left`` and ``right``.
    """
    source = manifest.sources[0].schema["leaves"].dataType.elementType["source"].dataType.simpleString()
    above = None
    for level in reversed(manifest.sources[1:]):
        above = _descend(level, above, {})
    above = _descend(manifest.sources[0], above, {"source": source, "digest": "binary"})
    # The root of a source is a leaf here; its blocks of the last round have the number 0.
    above = above.select(
        F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("number"), F.lower(F.hex("digest")).alias("top"), "root", "path"
    )
    for level in reversed(manifest.records[1:]):
        above = _descend(level, above, {})
    kind = manifest.records[0].schema["leaves"].dataType.elementType["doc_id"].dataType.simpleString()
    found = _descend(manifest.records[0], above, {"doc_id": kind, "digest": "binary", "present": "binary"})
    return found.select(
        F.col("tree").alias("source"),
        "doc_id",
        F.lower(F.hex("digest")).alias("leaf"),
        F.lower(F.hex("present")).alias("present"),
        F.col("top").alias("subroot"),
        "root",
        "path",
    )


def folded(digest: Column, path: Column) -> Column:
    """The root that a record's ``digest`` leads to along its ``path``."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a ``path``, from the record up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def verified(manifest: Manifest) -> DataFrame:
    """``proofs`` with ``folded_root``, from the present content, and whether it is the dataset's root."""
    return proofs(manifest).withColumn("folded_root", folded(F.col("present"), F.col("path"))).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
