"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are one node. Signatures are cut into bands;
nodes that share a band are candidates. A candidate's signature is compared with
the other's batch by batch, and dropped as soon as the posterior probability that
the two are alike enough falls below a chosen one. What is left is verified on
full shingle sets.

Pairs are never listed within a band: each node is first compared with the least
node of its bands, which joins up a group of copies however large. In bands whose
nodes then still lie in several components, only these are compared with one another,
and no longer once a link joins them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import components
from storepulse.llm.text_arrays import hashed_words, mix, shingles, text_slices
from storepulse.session import checkpoint_root

# 16 bands of 4: a pair at 0.85 shares no band in 1 of 100,000 cases, one at 0.8 in 1 of 5,000.
BANDS, ROWS = 16, 4
# Nodes of one band that a task compares with one another.
TOGETHER = 4096
_KEYS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the distinct shingle hashes of their texts, sorted."""
    for rows, data, offsets in text_slices(batches):
        values, first = shingles(*hashed_words(data, offsets), width)
        yield rows, [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _set_key(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def _signature(values: np.ndarray) -> np.ndarray:
    least = np.full(len(_KEYS), np.uint64(2**64 - 1))
    for start in range(0, len(values), 512):
        least = np.minimum(least, (values[start : start + 512, None] * _KEYS).min(0))
    return least


def signed(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, ``version`` (a hash of the text), ``n_shingles``, ``node`` (a key of the shingle set; null if empty)
    and ``signature`` (32 bits of each minimum)."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, width):
            yield pa.RecordBatch.from_arrays(
                [
                    *rows.columns[:2],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([_set_key(x) if len(x) else None for x in sets], pa.binary()),
                    pa.array([(_signature(x) >> np.uint64(32)).astype("<u4").tobytes() if len(x) else None for x in sets], pa.binary()),
                ],
                ["doc_id", "version", "n_shingles", "node", "signature"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(apply, "doc_id long, version long, n_shingles long, node binary, signature binary")


def least_matches(likeness: float, miss: float, batch: int = 16, most: int = BANDS * ROWS) -> dict[int, int]:
    """For each number of compared hashes: the fewest equal ones at which the
    likeness, uniform beforehand, still reaches ``likeness`` with probability
    ``miss`` or more."""
    out = {}
    for n in range(batch, most + 1, batch):
        tail = np.cumsum([math.comb(n + 1, i) * likeness**i * (1 - likeness) ** (n + 1 - i) for i in range(n + 1)])
        out[n] = int(np.argmax(tail >= miss))
    return out


def plausible(pairs: DataFrame, nodes: DataFrame, likeness: float, miss: float) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sizes allow the likeness and whose
    signatures, read in batches, don't rule it out."""
    needed = least_matches(likeness, miss)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4").reshape(-1, BANDS * ROWS) for i in (2, 3)
            )
            left, equal, at = np.arange(batch.num_rows), np.zeros(batch.num_rows, int), 0
            for n, least in needed.items():
                equal[left] += (x[left, at:n] == y[left, at:n]).sum(1)
                left, at = left[equal[left] >= least], n
            yield pa.RecordBatch.from_arrays([c.take(pa.array(left)) for c in batch.columns[:2]], ["a", "b"])

    side = lambda name: nodes.select(
        F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("n_shingles").alias(f"n_{name}")
    )
    met = pairs.join(side("a"), "a").join(side("b"), "b")
    met = met.where(F.least("n_a", "n_b") >= F.lit(likeness - 1e-9) * F.greatest("n_a", "n_b"))
    return met.select("a", "b", "signature_a", "signature_b").mapInArrow(apply, "a binary, b binary")


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` of their union.
    ``texts`` has the ``node`` and ``text`` of every node."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                coded = pa.concat_arrays([batch.column(2), batch.column(3)]).dictionary_encode()
                sets = [x for _, part in shingle_sets([pa.record_batch([coded.dictionary], ["text"])], width) for x in part]
                at = coded.indices.to_numpy()
                keep = []
                for x, y in zip(at[: batch.num_rows], at[batch.num_rows :], strict=True):
                    x, y = sets[x], sets[y]
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    met = pairs.join(side("a"), "a").join(side("b"), "b")
    return met.select("a", "b", "text_a", "text_b").mapInArrow(apply, "a binary, b binary")


def _linked(sets: list[np.ndarray], group: np.ndarray, percent: int, needed: np.ndarray) -> list[tuple[int, int]]:
    """Verified links that join the groups of the given sets as far as there are
    any. ``needed``: the fewest equal hashes by the number compared. Pairs within a group, as it has grown so far, aren't looked at."""
    bins = np.arange(257, dtype=np.float64) * 2.0**56
    sketch = np.zeros((len(sets), 256), np.uint32)
    for row, values in zip(sketch, sets, strict=True):
        first = np.searchsorted(values, bins[:-1].astype(np.uint64))
        some = np.flatnonzero(np.diff(np.append(first, len(values))))
        # The least hash of each range of hashes; sets are sorted.
        row[some] = (values[first[some]] >> np.uint64(20)).astype(np.uint32) | np.uint32(1)
    sizes, group, out = np.array([len(x) for x in sets]), group.copy(), []
    for i in range(len(sets)):
        other = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        other = other[100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i])]
        if not len(other):
            continue
        filled = ((sketch[other] | sketch[i]) > 0).sum(1)
        equal = ((sketch[other] == sketch[i]) & (sketch[i] > 0)).sum(1)
        likely = equal >= needed[filled]
        for j in other[likely][np.argsort(-(equal / filled)[likely], kind="stable")].tolist():
            if group[j] != group[i]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    out.append((i, j))
                    group[group == group[j]] = group[i]
    return out


def across(members: DataFrame, texts: DataFrame, width: int, percent: int, miss: float) -> DataFrame:
    """Pairs ``a``, ``b`` of components (``root``) that a link between nodes of one band (``band``,
    ``key``) joins. Bands of more than ``TOGETHER`` nodes are cut into parts, and each pair of parts
    goes to a task of its own."""
    needed = np.array([0, *least_matches(percent / 100, miss, 1, 256).values()])

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, width):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "shingles"])

    def link(rows: pa.Table) -> pa.Table:
        roots = rows.column("root").to_pylist()
        number = {x: i for i, x in enumerate(dict.fromkeys(roots))}
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
        found = _linked(sets, np.array([number[x] for x in roots]), percent, needed)
        return pa.table([pa.array([roots[x[i]] for x in found], pa.binary()) for i in (0, 1)], ["a", "b"])

    parts = F.ceil(F.col("n") / TOGETHER).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    pair = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))
    dealt = members.select("band", "key", "node", "root", F.explode(pair).alias("parts"))
    sets = texts.select("node", "text").mapInArrow(as_sets, "node binary, shingles binary")
    return dealt.join(sets, "node").groupBy("band", "key", "parts").applyInArrow(link, "a binary, b binary").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_shingles``, ``component_id`` (the least doc_id
    among all documents that links lead to), ``kept`` (true for one doc_id of each
    component), ``version`` (a hash of the text) and ``component`` (a key of the component, null
    for texts without words).

    Documents link if their sets of ``width``-word shingles overlap by ``percent`` of
    their union. Texts without words link with nothing. Null doc_ids are left out of
    a component's least; a row without one is kept only if no other stands for it.
    """
    checkpoint_root(docs.sparkSession)
    rows = signed(docs, width).checkpoint()
    found = rows.where("node is not null")
    nodes = found.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    ).checkpoint()
    least = nodes.select(F.col("node"), F.col("doc_id"))
    texts = _node_texts(docs, least, width)

    def band(i: int) -> Column:
        return F.struct(F.lit(i).alias("band"), F.xxhash64(F.substring("signature", 4 * ROWS * i + 1, 4 * ROWS), F.lit(i)).alias("key"))

    banded = nodes.select("node", F.explode(F.array(*[band(i) for i in range(BANDS)])).alias("_band")).select("node", "_band.*")
    shared = banded.groupBy("band", "key").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    members = banded.join(shared, ["band", "key"]).checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        likely = plausible(pairs.distinct(), nodes, percent / 100, miss).checkpoint()
        return verified(likely, texts(likely), width, percent).checkpoint()

    first = links(members.where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")))
    roots = components(first).checkpoint()
    # Bands of two were compared whole; so were those that ended up in one component.
    open_ = members.where("n > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = open_.groupBy("band", "key").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low <> _high")
    open_ = open_.join(several.select("band", "key").checkpoint(), ["band", "key"]).select("band", "key", "n", "node", "root").checkpoint()
    second = across(open_, texts(open_.select(F.col("node").alias("a"), F.col("node").alias("b"))), width, percent, miss).checkpoint()

    named = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    if not second.isEmpty():
        joined = components(second).select(F.col("node").alias("root"), F.col("root").alias("_joined"))
        named = named.join(joined, "root", "left").select("node", "doc_id", F.coalesce("_joined", "root").alias("root"))
    named = named.checkpoint()
    ids = named.groupBy("root").agg(F.min("doc_id").alias("component_id")).checkpoint()
    named = named.join(ids, "root").select("node", "component_id", F.col("root").alias("component"))
    out = rows.drop("signature").join(named, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "version", "component"
    )


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """One row of ``docs`` for each component of :func:`near_duplicates`, the one with the least doc_id
    (null ids last), and one for each doc_id whose text has no words."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "version").alias("_least")
    found = near_duplicates(docs, **settings).select("component", order)
    alone = found.where("component is null").select("_least")
    least = found.where("component is not null").groupBy("component").agg(F.min("_least").alias("_least")).select("_least").union(alone)
    kept = least.select(F.col("_least.doc_id").alias("_id"), F.col("_least.version").alias("_version"))
    rows = docs.withColumn("_version", F.xxhash64("text")).join(
        kept.withColumn("_id", F.coalesce("_id", F.lit(-1))).distinct().withColumnRenamed("_version", "_kept"),
        (F.coalesce("doc_id", F.lit(-1)) == F.col("_id")) & (F.col("_version") == F.col("_kept")),
    )
    return rows.dropDuplicates(["_id", "_kept"]).select(docs.columns)


def _node_texts(docs: DataFrame, nodes: DataFrame, width: int):
    """One text for each node of given pairs, found by the node's least doc_id."""
    def of(pairs: DataFrame) -> DataFrame:
        asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
        asked = asked.select("node", F.col("doc_id").alias("_id")).checkpoint()

        def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Rows that repeat a doc_id with another text are told apart by their sets.
            for rows, sets in shingle_sets(batches, width):
                keep = pa.array([_set_key(x) == y for x, y in zip(sets, rows.column(0).to_pylist(), strict=True)], pa.bool_())
                yield rows.filter(keep)

        met = docs.select("doc_id", "text").join(asked, F.col("doc_id").eqNullSafe(F.col("_id"))).select("node", "text")
        return met.mapInArrow(own, "node binary, text string").dropDuplicates(["node"])

    return of
