"""Removing passages that an earlier document already holds.

Every byte is removed that lies in a string of ``WINDOW`` bytes which also starts in a
document with a smaller doc_id.

The suffixes are indexed sparsely. Of the windows that begin at each byte, runs of
neighbours share one anchor, the place of the least hash among the short strings in
them; equal windows have equal anchors, so a run is one entry of the index. For each
range of hashes, batches of entries enter a family of sorted levels: a new one is merged
with every level not much larger than itself, and a merge finds the entries that both
sides hold. Where a run matches an earlier one only in part, which happens at the ends
of a shared passage, its text is sent to its anchor's range, and its windows are
compared one by one in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_arrays import BYTE_CODES, mix, prefix_hashes, span_hashes, text_slices
from storepulse.session import stored, work_dir

WINDOW, ANCHOR = 50, 20
# Bytes of text for each range of hashes, whose entries one task holds.
RANGE = 1 << 26
# Bytes of text whose entries are sent as one batch, and windows that are compared at once.
SLICE, WINDOWS = 1 << 22, 1 << 22
_SEGMENT = 1 << 20
_HASH = (1 << 28) - 1
_LAST = np.iinfo(np.int64).max


class Entries(NamedTuple):
    """Runs of ``count`` windows from ``start`` on: ``span`` hashes all their bytes, ``key`` their anchor."""

    span: np.ndarray
    key: np.ndarray
    doc: np.ndarray
    version: np.ndarray
    start: np.ndarray
    count: np.ndarray

    def take(self, which: np.ndarray) -> Entries:
        return Entries(*[x[which] for x in self])


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Span and key hash, text number, start and count of all runs of windows."""
    found = []
    for low in range(0, max(0, len(data) - WINDOW + 1), _SEGMENT):
        part = data[low : low + _SEGMENT + WINDOW - 1]
        n = len(part) - WINDOW + 1
        prefix = prefix_hashes(part)
        at = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(prefix, at, at + ANCHOR)
        least = (hashes & ~np.uint64(2 * _SEGMENT - 1)) | at.astype(np.uint64)
        reach, need = 1, WINDOW - ANCHOR + 1
        while 2 * reach <= need:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        least = np.minimum(least[: n], least[need - reach : need - reach + n])
        anchor = (least & np.uint64(2 * _SEGMENT - 1)).astype(np.int64)
        row = np.searchsorted(offsets, low + np.arange(n), "right") - 1
        inside = low + np.arange(n) + WINDOW <= offsets[row + 1]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])) | ~inside
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, n))
        keep = inside[first]
        # A run ends where the windows stop fitting their text.
        first, count = first[keep], np.minimum(count[keep], offsets[row[first[keep]] + 1] - low - WINDOW + 1 - first[keep])
        found.append((span_hashes(prefix, first, first + count + WINDOW - 1), hashes[anchor[first]], row[first], first + low - offsets[row[first]], count))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3


def window_hashes(data: np.ndarray, begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Two hashes of every window of the runs that begin at ``begin``, its run's number and its place there."""
    run = np.repeat(np.arange(len(begin)), count)
    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[run] + step
    span, key = (span_hashes(prefix_hashes(data, codes), at, at + WINDOW) for codes in (BYTE_CODES, mix(BYTE_CODES)))
    return span, key, run, step


def _packed(*columns: np.ndarray) -> bytes:
    """Numbers of equal length, compressed: first the lowest bytes of all, then the next ones, so
    that high bytes, which are mostly equal, take next to no room."""
    return pa.compress(b"".join(np.ascontiguousarray(x).view(np.uint8).reshape(len(x), -1).T.tobytes() for x in columns), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, *kinds: str) -> list[np.ndarray]:
    widths = [np.dtype(kind).itemsize for kind in kinds]
    data = np.frombuffer(pa.decompress(packed, size * sum(widths), "zstd"), np.uint8).reshape(-1, size)
    parts = np.split(data, np.cumsum(widths)[:-1])
    return [np.ascontiguousarray(x.T).view(kind)[:, 0] for x, kind in zip(parts, kinds, strict=True)]


def _places(doc: np.ndarray, version: np.ndarray, start: np.ndarray, count: np.ndarray) -> bytes:
    """Where runs stand. Documents mostly come in the order of their ids, so steps between ids are small."""
    return _packed(np.diff(doc, prepend=0), version, start.astype("<u4"), count.astype("u1"))


def _placed(packed: bytes, size: int) -> tuple[np.ndarray, ...]:
    steps, version, start, count = _unpacked(packed, size, "<i8", "<i8", "<u4", "u1")
    return np.cumsum(steps), version, start.astype(np.int64), count.astype(np.int64)


def _by_bucket(bucket: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The order by bucket, and each bucket's range in it."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(bucket)).tolist()
    return order, list(zip(cuts[:-1], cuts[1:], strict=True))


_ENTRIES = "bucket int, late boolean, size int, hashes binary, places binary"
_TEXTS = "bucket int, size int, windows int, texts binary, places binary"


def _record_batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in fields.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], x.type) for i, x in enumerate(schema)], schema=schema)


def batches_by_range(found: tuple[np.ndarray, ...], docs: np.ndarray, versions: np.ndarray, parts: int) -> pa.RecordBatch:
    """Batches of entries for each range of keys. Entries that an earlier document of the
    same batch holds are known to be late and go to any range, so that a passage that
    very many documents share is one entry for each batch."""
    span, key, row, start, count = found
    entries = Entries(span, key, docs[row], versions[row], start, count)
    order = np.argsort(span, kind="stable")
    late = np.zeros(len(span), bool)
    late[order] = _late(entries.take(order))
    bucket = (mix(np.where(late, span ^ entries.doc.astype(np.uint64), key)) % np.uint64(parts)).astype(np.int64) * 2 + late
    order, ranges = _by_bucket(bucket)
    entries, bucket = entries.take(order), bucket[order]
    rows = []
    for a, b in ranges:
        x = Entries(*[column[a:b] for column in entries])
        hashes = x.span.tobytes() + (x.key >> np.uint64(32)).astype("<u4").tobytes()
        rows.append((int(bucket[a] >> 1), bool(bucket[a] & 1), b - a, hashes, _places(*x[2:])))
    return _record_batch(rows, _ENTRIES)


def _late(entries: Entries) -> np.ndarray:
    """Which of the entries, sorted by span, a smaller doc_id holds as well. Entries are equal if
    both of their hashes are, of which a merge holds 96 bits: no two texts will share them."""
    if not len(entries.span):
        return np.zeros(0, bool)
    new = np.append(True, (entries.span[1:] != entries.span[:-1]) | (entries.key[1:] != entries.key[:-1]))
    return entries.doc > np.minimum.reduceat(entries.doc, np.flatnonzero(new))[np.cumsum(new) - 1]


def _first_ones(entries: Entries, out: list[np.ndarray]) -> Entries:
    """The entries, sorted, that no smaller doc_id holds. The others are added to ``out``."""
    entries = entries.take(np.argsort(entries.span, kind="stable"))
    late = _late(entries)
    out.append(_rows(entries.take(late)))
    return entries.take(~late)


def _joined(a: Entries, b: Entries) -> Entries:
    return Entries(*[np.concatenate(x) for x in zip(a, b, strict=True)])


def _merged(batches: Iterable[Entries], out: list[np.ndarray]) -> Entries | None:
    """As :func:`_first_ones`, of all batches, which have no late entries of their own."""
    levels: list[Entries] = []
    for new in batches:
        while levels and len(levels[-1].span) <= 2 * len(new.span):
            new = _first_ones(_joined(levels.pop(), new), out)
        levels.append(new)
    while len(levels) > 1:
        levels.append(_first_ones(_joined(levels.pop(), levels.pop()), out))
    return levels[0] if levels else None


def _rows(entries: Entries, of_key: bool = False) -> np.ndarray:
    """Doc, version and run of each entry. A run is one number: start, count and 28 bits of a hash."""
    hashes = (entries.key if of_key else entries.span).astype(np.uint64) & np.uint64(_HASH)
    run = entries.start.astype(np.uint64) << np.uint64(33) | entries.count.astype(np.uint64) << np.uint64(28) | hashes
    return np.stack([entries.doc, entries.version, run.view(np.int64)])


def _runs(column: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, begin among all texts, count and hash of the runs listed for each text, if they fit it."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    run = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    row = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    begin, count = (run >> np.uint64(33)).astype(np.int64) + offsets[row], (run >> np.uint64(28) & np.uint64(31)).astype(np.int64)
    fits = begin + count + WINDOW - 1 <= offsets[row + 1]
    return row[fits], begin[fits], count[fits], run[fits] & np.uint64(_HASH)


def _table(rows: list[np.ndarray], **more: pa.Array) -> pa.Table:
    doc, version, run = np.concatenate([np.zeros((3, 0), np.int64), *rows], 1)
    return pa.table({"_doc": doc, "_version": version, "run": run, **more})


def compared(rows: pa.Table) -> pa.Table:
    """All batches of one range: the late entries, and as ``part`` those whose anchor
    stands in another document with other bytes around it."""
    late: list[np.ndarray] = []

    def entries() -> Iterator[Entries]:
        for _, is_late, size, hashes, places in _values(rows):
            new = Entries(np.frombuffer(hashes, "<u8", size), np.frombuffer(hashes, "<u4", size, 8 * size), *_placed(places, size))
            if is_late:
                late.append(_rows(new))
            else:
                yield new

    part = _merged(entries(), late)
    n_late = sum(x.shape[1] for x in late)
    if part and len(part.key):
        part = part.take(np.argsort(part.key, kind="stable"))
        new = np.flatnonzero(np.append(True, part.key[1:] != part.key[:-1]))
        several = np.minimum.reduceat(part.doc, new) < np.maximum.reduceat(part.doc, new)
        late.append(_rows(part.take(np.repeat(several, np.diff(np.append(new, len(part.key))))), of_key=True))
    return _table(late, part=pa.array(np.arange(sum(x.shape[1] for x in late)) >= n_late))


def texts_by_range(data: np.ndarray, runs: tuple[np.ndarray, ...], offsets: np.ndarray, docs: np.ndarray, versions: np.ndarray, parts: int) -> pa.RecordBatch:
    """The bytes of runs for each range of keys, from which all their windows can be told."""
    row, begin, count, key = runs
    order, ranges = _by_bucket((mix(key) % np.uint64(parts)).astype(np.int64))
    row, begin, count, key = (x[order] for x in (row, begin, count, key))
    rows = []
    for a, b in ranges:
        size = count[a:b] + WINDOW - 1
        at = np.repeat(begin[a:b] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        places = _places(docs[row[a:b]], versions[row[a:b]], begin[a:b] - offsets[row[a:b]], count[a:b])
        rows.append((int(mix(key[a : a + 1])[0] % np.uint64(parts)), b - a, int(count[a:b].sum()), _packed(data[at]), places))
    return _record_batch(rows, _TEXTS)


def compared_windows(rows: pa.Table) -> pa.Table:
    """The late windows among those of all runs of one range, looked at in shares of about ``WINDOWS``."""
    late: list[np.ndarray] = []
    shares = 1 + sum(rows.column("windows").to_pylist()) // WINDOWS

    def entries(share: int) -> Iterator[Entries]:
        for _, size, windows, texts, places in _values(rows):
            doc, version, start, count = _placed(places, size)
            length = count + WINDOW - 1
            (data,) = _unpacked(texts, int(length.sum()), "u1")
            span, key, run, step = window_hashes(data, np.cumsum(length) - length, count)
            new = Entries(span, key, doc[run], version[run], start[run] + step, np.ones(windows, np.int64))
            yield _first_ones(new.take(span % np.uint64(shares) == share) if shares > 1 else new, late)

    for share in range(shares):
        _merged(entries(share), late)
    return _table(late)


def _values(rows: pa.Table) -> Iterator[tuple]:
    for batch in rows.to_batches():
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def whole_characters(kept: Column) -> Column:
    """Text of the bytes that are left, without the rests of characters that a cut went through."""
    # One character stands for each byte, so that whole sequences can be told from single bytes.
    sequences = r"((?:[\u00C2-\u00DF][\u0080-\u00BF]|[\u00E0-\u00EF][\u0080-\u00BF]{2}|[\u00F0-\u00F4][\u0080-\u00BF]{3})+)"
    whole = F.regexp_replace(F.decode(kept, "ISO-8859-1"), sequences + r"|[\u0080-\u00FF]", "$1")
    return F.encode(whole, "ISO-8859-1").cast("string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes left.

    Null texts are empty. Rows that share a doc_id are not earlier than one another; null
    doc_ids come last. What is judged is the input, not what is left of it. An edge of
    a removed run can cut a character of several bytes.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    names = docs.columns
    # Rows are told apart by doc_id and version. A version is short, as it goes with every entry: texts that share
    # both are told apart by the hashes of their runs. Only without a doc_id it has to do alone.
    text_hash = F.xxhash64("text")
    version = F.when(F.col("doc_id").isNull(), text_hash).otherwise(text_hash.bitwiseAND(255))
    keyed = docs.withColumns({"_doc": F.coalesce("doc_id", F.lit(int(_LAST))), "_version": version})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=SLICE):
            yield batches_by_range(window_runs(data, offsets), rows.column(1).to_numpy(), rows.column(2).to_numpy(), parts)

    entries = keyed.select("text", "_doc", "_version").mapInArrow(first, _ENTRIES)
    found = entries.groupBy("bucket").applyInArrow(compared, "_doc long, _version long, run long, part boolean")
    # The entries take about as much room as the texts, and are gone before those are shuffled.
    found = stored(found, work_dir(spark, "repeated-passages"), compression="zstd")

    def runs(entries: DataFrame) -> DataFrame:
        return entries.groupBy("_doc", "_version").agg(F.collect_list("run").alias("_runs"))

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=SLICE):
            get = lambda name, rows=rows: rows.column(rows.schema.get_field_index(name))
            yield texts_by_range(data, _runs(get("_runs"), offsets), offsets, get("_doc").to_numpy(), get("_version").to_numpy(), parts)

    partly = keyed.join(runs(found.where("part")), ["_doc", "_version"]).mapInArrow(second, _TEXTS)
    windows = partly.groupBy("bucket").applyInArrow(compared_windows, "_doc long, _version long, run long")
    late = found.where("not part").drop("part").unionByName(windows)
    schema = keyed.select(*names, *[F.lit(0).cast("long").alias(x) for x in ("n_bytes", "n_removed", "n_spans")], F.lit(b"").alias("kept")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            _, begin, count, hashes = _runs(rows.column(rows.schema.get_field_index("_runs")), offsets)
            end = begin + count + WINDOW - 1
            own = span_hashes(prefix_hashes(data), begin, end) & np.uint64(_HASH) == hashes
            depth = np.bincount(begin[own], minlength=len(data) + 1) - np.bincount(end[own], minlength=len(data) + 1)
            gone = np.cumsum(depth[:-1]) > 0
            opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            opens[heads] = gone[heads]
            removed, spans = (np.append(0, np.cumsum(x))[offsets] for x in (gone, opens))
            kept = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets - removed).astype(np.int32)), pa.py_buffer(data[~gone])])
            columns = [rows.column(rows.schema.get_field_index(x)) for x in names]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(np.diff(x)) for x in (offsets, removed, spans)], kept], schema.names)

    return keyed.join(runs(late), ["_doc", "_version"], "left").mapInArrow(cut, schema)
