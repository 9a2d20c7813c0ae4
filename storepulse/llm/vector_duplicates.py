"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within eps = sqrt(2 - 2c) of each
other. Vectors are turned to their principal axes and sorted by the cells of a
grid of that width on the leading ones, so that near vectors mostly stand near
each other. The sequence is cut into blocks, blocks into intervals of intervals.
Pairs of intervals are joined from the top down, and left as soon as their boxes
are further apart than eps; the blocks that remain are compared whole. Pairs of
blocks go to tasks in square tiles, so a block is sent once for each tile and not for each pair.

Vectors of different lengths are never near; each length is joined on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import components
from storepulse.session import checkpoint_root

AXES, BLOCK, FAN = 8, 2048, 4
# A tile is this power of two of blocks wide and high.
TILE = 3


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a double matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all unit vectors, and their leading principal axes. Each task sends sums
    of products only."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = _matrix(batch.column(0))
            x = np.concatenate([x / np.linalg.norm(x, axis=1, keepdims=True), np.ones((len(x), 1))], 1)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.select("embedding").mapInArrow(apply, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.array([x.value for x in sums.orderBy("place").collect()]).reshape(size + 1, size + 1)
    mean = total[-1, :-1] / total[-1, -1]
    _, axes = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :AXES]


def blocks(nodes: DataFrame, size: int, eps: float) -> DataFrame:
    """The nodes (``node``, ``copies``, ``embedding``) in grid order, cut into blocks: ``block``, the ``low`` and
    ``high`` corner of its box, and its nodes' numbers, copies and vectors as bytes."""
    mean, axes = principal_axes(nodes, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(2))
            centred = x / np.linalg.norm(x, axis=1, keepdims=True) - mean
            at = centred @ axes
            # What lies outside these axes can't differ by less than its lengths do.
            outside = np.sqrt(np.maximum(0, (centred**2).sum(1) - (at**2).sum(1)))
            at = np.concatenate([at, outside[:, None]], 1)
            key = np.concatenate([np.floor(at / eps), at], 1)
            lists = pa.ListArray.from_arrays(np.arange(len(key) + 1, dtype=np.int32) * key.shape[1], key.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["node", "copies", "embedding", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 20, []

        def block(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            node, copies = (rows.column(i).to_numpy().astype("<i8") for i in (0, 1))
            at = _matrix(rows.column(3).combine_chunks())[:, -axes.shape[1] - 1 :]
            content = _matrix(rows.column(2).combine_chunks()).astype("<f4")
            return pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (number, at.min(0).tolist(), at.max(0).tolist(), node.tobytes(), copies.tobytes(), content.tobytes())],
                ["block", "low", "high", "nodes", "copies", "vectors"],
            )

        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            while rows.num_rows >= BLOCK:
                yield block(rows.slice(0, BLOCK))
                number, rows = number + 1, rows.slice(BLOCK)
            held = rows.to_batches()
        if sum(x.num_rows for x in held):
            yield block(pa.Table.from_batches(held))

    keyed = nodes.select("node", "copies", "embedding").mapInArrow(place, "node long, copies long, embedding array<float>, key array<double>")
    parts = max(1, math.ceil(nodes.count() / (4 * BLOCK)))
    ordered = keyed.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return ordered.mapInArrow(cut, "block long, low array<double>, high array<double>, nodes binary, copies binary, vectors binary")


def near_blocks(found: DataFrame, eps: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks whose boxes come within eps."""
    boxes, levels = [found.select("block", "low", "high")], 0
    top = found.agg(F.max("block")).first()[0]
    while top >> (FAN * levels):
        levels += 1
    for _ in range(levels):
        below = boxes[-1]
        axes = range(AXES + 1)
        boxes.append(
            below.groupBy(F.shiftright("block", FAN).alias("block")).agg(
                F.array(*[F.min(F.get("low", F.lit(i))) for i in axes]).alias("low"),
                F.array(*[F.max(F.get("high", F.lit(i))) for i in axes]).alias("high"),
            )
        )
    pairs = boxes[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    gap = F.zip_with(
        F.zip_with("low_a", "high_b", lambda x, y: F.greatest(x - y, F.lit(0.0))),
        F.zip_with("low_b", "high_a", lambda x, y: F.greatest(x - y, F.lit(0.0))),
        lambda x, y: F.greatest(x, y),
    )
    apart = F.aggregate(gap, F.lit(0.0), lambda total, x: total + F.coalesce(x * x, F.lit(0.0)))
    for level in reversed(boxes[:-1]):
        side = lambda name, level=level: level.select(
            F.shiftright("block", FAN).alias(name), F.col("block").alias(f"_{name}"), F.col("low").alias(f"low_{name}"), F.col("high").alias(f"high_{name}")
        )
        pairs = pairs.join(side("a"), "a").join(side("b"), "b").where((F.col("_a") <= F.col("_b")) & (apart <= eps * eps + 1e-9))
        pairs = pairs.select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    return pairs


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least members after joining the sets of a[i] and b[i] for all i."""
    while True:
        x, y = root[a], root[b]
        differ = x != y
        if not differ.any():
            return root
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
        while (root[root] != root).any():
            root = root[root]


def pair_links(x: tuple[np.ndarray, ...], y: tuple[np.ndarray, ...], same: bool, cosine: float) -> tuple[np.ndarray, ...]:
    """Nodes of two blocks (numbers, copies and vectors each) that have links between them, how
    many rows these lead to, and a node that stands for all that they reach."""
    (nodes_x, copies_x, x), (nodes_y, copies_y, y) = x, y
    norm_x, norm_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    shift = 0 if same else len(x)
    root, links = np.arange(shift + len(y)), np.zeros(shift + len(y), np.int64)
    for start in range(0, len(x), 256):
        near = x[start : start + 256] @ y.T / norm_x[start : start + 256, None] / norm_y >= cosine
        if same:
            near[np.arange(len(near)), start + np.arange(len(near))] = False
        a, b = np.nonzero(near)
        if len(a):
            links[start : start + len(near)] += near @ copies_y
            if not same:
                links[shift:] += copies_x[start : start + len(near)] @ near
            root = _joined(root, a + start, b + shift)
    names = nodes_x if same else np.concatenate([nodes_x, nodes_y])
    keep = links > 0
    return names[keep], links[keep], names[root[keep]]


def block_links(pairs: DataFrame, found: DataFrame, cosine: float) -> DataFrame:
    """Per pair of blocks and node with links in it: ``node``, ``n_links`` (to rows, so copies
    count) and ``root``, a node that stands for all that links lead to within the pair."""
    def apply(pairs: pa.Table, blocks: pa.Table) -> pa.Table:
        held = {}
        for batch in blocks.to_batches():
            for row in range(batch.num_rows):
                get = lambda name, kind, row=row, batch=batch: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                nodes = get("nodes", "<i8")
                held[batch.column("block")[row].as_py()] = nodes, get("copies", "<i8"), get("vectors", "<f4").astype(float).reshape(len(nodes), -1)
        links = [pair_links(held[a], held[b], a == b, cosine) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True)]
        columns = [np.concatenate(x) for x in zip(*links, strict=True)]
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["node", "n_links", "root"])

    tiled = pairs.withColumns({"row": F.shiftright("a", TILE), "column": F.shiftright("b", TILE)})
    asked = tiled.select(F.col("row").alias("of_row"), F.col("column").alias("of_column"), F.explode(F.array("a", "b")).alias("block")).distinct()
    blocks = asked.join(found.select("block", "nodes", "copies", "vectors"), "block")
    return tiled.groupBy("row", "column").cogroup(blocks.groupBy("of_row", "of_column")).applyInArrow(apply, "node long, n_links long, root long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Per row: vec_id, ``n_links`` (other rows within the cosine), ``component_id`` (the least vec_id that
    links lead to) and ``kept``.

    Null and zero vectors and those with null or non-finite components link with nothing.
    Equal vectors are compared once.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(x, F.lit(0.0))))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    fit = rows.where(usable)
    nodes = fit.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    eps = math.sqrt(2 - 2 * cosine)
    links = vectors.sparkSession.createDataFrame([], "node long, n_links long, root long")
    sizes = nodes.groupBy(F.size("embedding").alias("size")).count().where("count > 1")
    for size in sorted(row["size"] for row in sizes.collect()):
        found = blocks(nodes.where(F.size("embedding") == size), size, eps).checkpoint()
        links = links.unionByName(block_links(near_blocks(found, eps), found, cosine).checkpoint())
    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left").join(roots, "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node")).checkpoint()
    ids = named.groupBy("root").agg(F.min("vec_id").alias("component_id")).checkpoint()
    named = named.join(ids, "root").select(
        "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    ).checkpoint()
    out = rows.withColumn("embedding", F.when(usable, F.col("embedding"))).join(named, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
