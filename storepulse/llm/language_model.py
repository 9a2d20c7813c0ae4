"""A byte language model by context-tree weighting, and a unigram word score.

A byte is eight binary decisions. For each decision, every context length up to
``DEPTH`` bytes has its Krichevsky-Trofimov estimate; context-tree weighting mixes them
by how well each tree of contexts codes the whole training text. Every decision counts,
however rare: the tree grows with the text. It is held as counts of bytes with their
contexts, dealt out by the last ``NEAR`` + 1 bytes of context, so that each task has whole
branches. Only contexts of up to ``NEAR`` bytes, of which no text can have more than 65,793,
are put together in one place.

Texts to score are cut into chunks. The distinct words and bytes with contexts of a chunk are
looked up by a join, and come back to its texts.

Texts are read as lower-cased words, each closed by a space, and an end byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_arrays import BYTE_CODES, LOWER, SPACE, hashed_words, text_slices
from storepulse.session import work_dir

DEPTH, NEAR = 5, 2
# Bytes of text that share their lookups.
CHUNK = 1 << 26
_END = 0x0A
_HELD = 1 << 21
# Bytes of text that are scored at once, in some 40 times the memory.
_SLICE = 1 << 19


def coded_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte with the ``DEPTH`` bytes before it as one number, and how
    many bytes each text codes. A text starts after end bytes."""
    # Behind each text, room for the space that closes its last word, its end and the bytes before the next one.
    stream = np.insert(LOWER[data], np.repeat(np.append(0, offsets[1:]), [DEPTH, *[DEPTH + 2] * (len(offsets) - 1)]), _END)
    first = offsets + np.arange(len(offsets)) * (DEPTH + 2) + DEPTH
    inside = ~SPACE[stream]
    closing = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    stream[closing] = 0x20
    inside[closing] = True
    coded = np.add.reduceat(inside, first[:-1], dtype=np.int64) + 1
    inside[:DEPTH] = True
    inside[(first[1:, None] - np.arange(1, DEPTH + 2)).ravel()] = True
    stream = np.append(stream[inside], np.zeros(7 - DEPTH, np.uint8))
    # Eight bytes from each place on, less those behind the coded one.
    grams = np.ndarray(len(stream) - 7, ">u8", stream, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (7 - DEPTH))
    # Places in the stream that are padding before the next text aren't coded.
    last = np.cumsum(coded + DEPTH) - DEPTH
    keep = np.ones(len(grams), bool)
    for i in range(DEPTH):
        keep[last + i] = False
    return grams[keep], coded


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order. Sorting takes a tenth of the time of ``np.unique``, which hashes."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _counted(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], np.add.reduceat(counts, first)


def counts(docs: DataFrame) -> DataFrame:
    """How often each word (``kind`` 0, hashed) and each byte with its context (1) stands in the
    texts; ``value`` 0 of kind 2 counts the texts."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[], []]
        texts = 0

        def sent(kind: int) -> pa.RecordBatch:
            values, n = _counted(held[kind])
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind, np.int32)), pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["kind", "value", "n"])

        for rows, data, offsets in text_slices(batches, limit=1 << 21):
            texts += rows.num_rows
            for kind, values in enumerate((hashed_words(data, offsets)[0], coded_bytes(data, offsets)[0])):
                if len(values):
                    held[kind].append(np.unique(values, return_counts=True))
                if sum(len(x) for x, _ in held[kind]) > _HELD:
                    held[kind] = [_counted(held[kind])]
                    if len(held[kind][0][0]) > _HELD // 2:
                        yield sent(kind)
        for kind in (0, 1):
            if held[kind]:
                yield sent(kind)
        yield pa.RecordBatch.from_arrays([pa.array([2], pa.int32()), pa.array([0], pa.int64()), pa.array([texts], pa.int64())], ["kind", "value", "n"])

    found = docs.select("text").mapInArrow(apply, "kind int, value long, n long")
    return found.groupBy("kind", "value").agg(F.sum("n").alias("n"))


_FACTORIALS = np.array([[math.lgamma(n + 0.5), math.lgamma(n + 1.0)] for n in range(4096)]).T


def _log_gamma(n: np.ndarray, whole: int) -> np.ndarray:
    """Log gamma of n + 1 (``whole`` 1) or of n + 1/2 (0)."""
    out = _FACTORIALS[whole][np.minimum(n, 4095).astype(np.int64)]
    large = np.flatnonzero(n > 4095)
    out[large] = [math.lgamma(x + 0.5 + whole / 2) for x in n[large].tolist()]
    return out


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence."""
    return _log_gamma(zeros, 0) + _log_gamma(ones, 0) - _log_gamma(zeros + ones, 1) - math.log(math.pi)


def _decisions(grams: np.ndarray, n: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The binary decisions on the bit at ``place`` of bytes in their contexts: ``node`` (the context, and in the last
    byte the bits so far after a 1), counts of 0 and 1, and for each byte its decision and value."""
    node, at = np.unique((grams & ~255) | (1 << place) | ((grams & 255) >> (8 - place)), return_inverse=True)
    bit = (grams >> (7 - place)) & 1
    ones = np.bincount(at, bit * n, len(node))
    return node, np.bincount(at, n, len(node)) - ones, ones, at, bit


def _climbed(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None, depth: int, to: int) -> tuple[list, tuple]:
    """Weighs the decisions of context length ``depth``, and then those of shorter ones down to ``to``. ``split``: log
    probability by longer contexts. Returns for each length the counts, the weight of stopping there and each
    decision's place in the next shorter length; then node, counts and split of the first length not weighed."""
    levels = []
    for d in range(depth, to - 1, -1):
        weighted, stop = _log_kt(zeros, ones), np.ones(len(node))
        if split is not None:
            alone = weighted - math.log(2)
            weighted = np.logaddexp(alone, split - math.log(2))
            stop = np.exp(alone - weighted)
        node, up = np.unique(node & ((1 << (8 * d)) - 1), return_inverse=True)
        levels.append((zeros, ones, stop, up))
        zeros, ones, split = (np.bincount(up, x, len(node)) for x in (zeros, ones, weighted))
    return levels, (node, zeros, ones, split)


def _descended(levels: list, chance: np.ndarray, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of a 1 for each decision of the longest context length, where a context not seen has that of the longest
    one seen; and what shorter contexts give to it, and the weight they leave."""
    for zeros, ones, stop, up in reversed(levels):
        one = (ones + 0.5) / (zeros + ones + 1)
        chance, mixed, left = chance[up], mixed[up], left[up]
        chance = np.where(zeros + ones > 0, mixed + left * one, chance)
        mixed, left = mixed + left * stop * one, left * (1 - stop)
    return chance, mixed, left


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct bytes with contexts and their counts, in runs of whole branches, from rows in order of branches."""
    held, size, least = [], 0, 1 << 18

    def merged(values: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, at = np.unique(values, return_inverse=True)
        return distinct, np.bincount(at, n, len(distinct))

    for batch in batches:
        held.append([batch.column(i).to_numpy() for i in (0, 1)])
        size += batch.num_rows
        if size >= least:
            values, n = (np.concatenate(x) for x in zip(*held, strict=True))
            branch = values & ((1 << (8 * (NEAR + 2))) - 256)
            stop = int(np.append(-1, np.flatnonzero(branch != branch[-1]))[-1]) + 1
            if stop:
                yield merged(values[:stop], n[:stop])
            held, size = [[values[stop:], n[stop:]]], len(values) - stop
            least = max(1 << 18, 2 * size)
    if size:
        yield merged(*(np.concatenate(x) for x in zip(*held, strict=True)))


def branch_sums(grams: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """Node, counts of 0 and 1 and log probability by longer contexts of the decisions in contexts of ``NEAR`` bytes.
    Decisions on different bits share no context tree, so one bit is weighed at a time: all eight take eight times the memory."""
    for place in range(8):
        yield _climbed(*_decisions(grams, n, place)[:3], None, DEPTH, NEAR + 1)[1]


def branch_gains(grams: np.ndarray, n: np.ndarray, nodes: np.ndarray, above: tuple) -> np.ndarray:
    """Log10 probability of each byte in its context. ``above``: what :func:`_descended` gives for ``nodes``."""
    gain = np.zeros(len(grams))
    for place in range(8):
        node, zeros, ones, at, bit = _decisions(grams, n, place)
        levels, (upper, *_) = _climbed(node, zeros, ones, None, DEPTH, NEAR + 1)
        chance = _descended(levels, *(x[np.searchsorted(nodes, upper)] for x in above))[0][at]
        gain += np.log10(np.where(bit == 1, chance, 1 - chance))
    return gain


def gram_scores(trained: DataFrame, asked: DataFrame) -> DataFrame:
    """Log10 probability (``gain``) of each byte in its context (``value``) that is in ``trained``, which counts them (``n``), or in ``asked``."""
    branch = F.expr(f"value & {(1 << (8 * (NEAR + 2))) - 256}L")
    every = trained.select("value", "n").union(asked.select("value", F.lit(0).cast("long")).distinct())
    every = every.repartition(branch).sortWithinPartitions(branch).checkpoint()

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _branches(batches):
            for sums in branch_sums(grams, n):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["node", "zeros", "ones", "split"])

    sums = every.mapInArrow(near, "node long, zeros double, ones double, split double").groupBy("node")
    top = sums.agg(*[F.sum(x).alias(x) for x in ("zeros", "ones", "split")]).toArrow().sort_by("node")
    nodes, *rest = (top.column(x).to_numpy() for x in ("node", "zeros", "ones", "split"))
    above = _descended(_climbed(nodes, *rest, NEAR, 0)[0], np.array([0.5]), np.zeros(1), np.ones(1)) if len(nodes) else ()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _branches(batches):
            # Single precision is enough, and its zero bytes compress well.
            gain = branch_gains(grams, n, nodes, above).astype(np.float32).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(gain)], ["value", "gain"])

    return every.mapInArrow(apply, "value long, gain double")


def chunks(docs: DataFrame) -> DataFrame:
    """The texts (``kind`` 2) in chunks of about ``CHUNK`` bytes, and each chunk's distinct words (0) and bytes with contexts (1)."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, held = TaskContext.get().partitionId() << 32, 0, [[], []]

        def rows(kind: int, n: int, value: pa.Array, doc_id: pa.Array, text: pa.Array) -> pa.RecordBatch:
            own = [pa.array(np.full(n, chunk)), pa.array(np.full(n, kind, np.int32)), value, doc_id, text]
            return pa.RecordBatch.from_arrays(own, ["chunk", "kind", "value", "doc_id", "text"])

        def lookups() -> Iterator[pa.RecordBatch]:
            for kind in (0, 1):
                values = _distinct(np.concatenate(held[kind])).view(np.int64)
                yield rows(kind, len(values), pa.array(values), pa.nulls(len(values), pa.int64()), pa.nulls(len(values), pa.string()))

        for part, data, offsets in text_slices(batches, limit=1 << 21):
            n = part.num_rows
            yield rows(2, n, pa.nulls(n, pa.int64()), pc.cast(part.column(0), pa.int64()), pc.cast(part.column(1), pa.string()))
            held[0].append(_distinct(hashed_words(data, offsets)[0]))
            held[1].append(_distinct(coded_bytes(data, offsets)[0]))
            size += len(data)
            if size >= CHUNK:
                yield from lookups()
                chunk, size, held = chunk + 1, 0, [[], []]
        if held[0]:
            yield from lookups()

    return docs.select("doc_id", "text").mapInArrow(apply, "chunk long, kind int, value long, doc_id long, text string")


def packed(found: DataFrame) -> DataFrame:
    """The looked-up values of each ``chunk`` and ``kind`` (``value`` and its ``gain``) in a few rows, as the bytes of ``keys``
    and ``numbers``: a row for each value would take several times the memory where a chunk's rows are sorted."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            chunk, kind, *columns = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(2 * chunk + kind, kind="stable")
            chunk, kind = chunk[order], kind[order]
            first = np.flatnonzero(np.append(True, (chunk[1:] != chunk[:-1]) | (kind[1:] != kind[:-1])))
            ends = pa.py_buffer((8 * np.append(first, len(order))).astype(np.int32))
            own = [pa.Array.from_buffers(pa.binary(), len(first), [None, ends, pa.py_buffer(x[order])]) for x in columns]
            return pa.RecordBatch.from_arrays([pa.array(chunk[first]), pa.array(kind[first]), *own], ["chunk", "kind", "keys", "numbers"])

        for batch in batches:
            if batch.num_rows:
                held.append([x.to_numpy().copy() for x in batch.columns])
                size += batch.num_rows
            if size >= _HELD // 2:
                yield sent()
                held, size = [], 0
        if held:
            yield sent()

    return found.select("chunk", "kind", "value", "gain").mapInArrow(apply, "chunk long, kind int, keys binary, numbers binary")


def unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers of all rows of a column that :func:`packed` made, one row after the other."""
    column = column.cast(pa.large_binary())
    _, ends, content = column.buffers()
    start, stop = np.frombuffer(ends, np.int64)[[column.offset, column.offset + len(column)]].tolist()
    # A copy, as a view would keep the whole batch in memory.
    return np.frombuffer(content, np.uint8)[start:stop].copy().view(kind)


class Lookup:
    """Numbers by distinct 64-bit keys, and 0 for other keys. Each hash table holds the keys
    that found their place taken in the tables before."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        # Place 0 stands for no key.
        self.keys, self.numbers = np.append(np.uint64(0), keys.view(np.uint64)), np.append(0.0, numbers)
        self.tables: list[np.ndarray] = []
        left = np.arange(1, len(self.keys), dtype=np.int32)
        while len(left) or not self.tables:
            table = np.zeros(2 << len(left).bit_length(), np.int32)
            self.tables.append(table)
            slots = self._slots(self.keys[left], len(self.tables) - 1)
            table[slots] = left
            left = left[table[slots] != left]

    def _slots(self, keys: np.ndarray, i: int) -> np.ndarray:
        return ((keys * (BYTE_CODES[i % 256] | np.uint64(1))) >> np.uint64(65 - len(self.tables[i]).bit_length())).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.tables[0][self._slots(keys, 0)]
        missed = np.flatnonzero(self.keys[at] != keys)
        for i, table in enumerate(self.tables[1:], 1):
            at[missed] = table[self._slots(keys[missed], i)]
            missed = missed[self.keys[at[missed]] != keys[missed]]
        at[missed] = 0
        return self.numbers[at]


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_tokens`` (its words and an end), ``n_known`` (those in the training
    texts), ``train_tokens``, ``base_score`` (log10 probability by word counts plus one), ``score`` (that of the
    context tree) and ``bits_per_byte`` of the tree's code.

    Null texts are empty: an end alone.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language_model")
    # Written tables take a fraction of the disk that checkpoints do.
    found = counts(training)
    found.write.option("compression", "zstd").parquet(f"{folder}/counts")
    found = spark.read.schema(found.schema).parquet(f"{folder}/counts")
    totals = {x.kind: (x.n, x.size) for x in found.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("size")).collect()}
    texts = totals.get(2, (0, 0))[0]
    tokens, distinct = totals.get(0, (0, 0))[0] + texts, totals.get(0, (0, 0))[1] + (texts > 0)
    unseen, end = -math.log10(tokens + distinct + 1), math.log10(texts + 1)

    cut = chunks(docs)
    cut.write.option("compression", "zstd").parquet(f"{folder}/chunks")
    cut = spark.read.schema(cut.schema).parquet(f"{folder}/chunks")
    asked = cut.where("kind < 2").select("chunk", "kind", "value")
    gains = gram_scores(found.where("kind = 1"), asked.where("kind = 1")).select(F.lit(1).alias("kind"), "value", "gain")
    gains = gains.union(found.where("kind = 0").select("kind", "value", F.col("n").cast("double")))
    looked_up = packed(asked.join(gains, ["kind", "value"]))
    rows = looked_up.unionByName(cut.where("kind = 2").select("chunk", "kind", "doc_id", "text"), allowMissingColumns=True)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, known = None, [[], []], []
        for batch in batches:
            of, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            starts = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (kinds[1:] != kinds[:-1]))[: len(of)]).tolist()
            for a, b in zip(starts, [*starts[1:], len(of)], strict=True):
                if of[a] != chunk:
                    chunk, held, known = of[a], [[], []], []
                part = batch.slice(a, b - a)
                if kinds[a] < 2:
                    held[kinds[a]].append([unpacked(part.column(2), np.int64), unpacked(part.column(3), np.float64)])
                    continue
                if not known:
                    none = [np.zeros(0, np.int64), np.zeros(0)]
                    known, held = [Lookup(*map(np.concatenate, zip(none, *own, strict=True))) for own in held], [[], []]
                for texts_of, data, offsets in text_slices([part], limit=_SLICE):
                    n = texts_of.num_rows
                    grams, coded = coded_bytes(data, offsets)
                    total = np.add.reduceat(known[1](grams), np.cumsum(coded) - coded)
                    hashes, first = hashed_words(data, offsets)
                    row, size, met = np.repeat(np.arange(n), np.diff(first)), np.diff(first) + 1, known[0](hashes)
                    base = size * unseen + end + np.bincount(row, np.log10(met + 1), n)
                    columns = [size, np.bincount(row[met > 0], minlength=n) + (texts > 0), np.full(n, tokens), base, total, -total / math.log10(2) / coded]
                    yield pa.RecordBatch.from_arrays([texts_of.column(4), *map(pa.array, columns)], names)

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    names = [x.split()[0] for x in schema.split(", ")]
    return rows.repartition("chunk").sortWithinPartitions("chunk", "kind").mapInArrow(apply, schema)
