"""Token sequences of bounded length, packed from whole documents.

Documents become token ids; only those longer than a sequence are cut. Pieces are
then placed by vector best fit, longest first: a sequence has room for tokens, for
documents and for attention cost, and a piece goes where it fits under every
capacity and leaves the least weighted rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from storepulse.llm.text_arrays import NOT_LETTER, SPACE, prefix_hashes, span_hashes, text_slices, word_spans
from storepulse.session import checkpoint_root

# Words whose ids a task remembers, and pieces that one task packs.
REMEMBERED, PIECES = 400_000, 100_000


class _ByteChars(dict):
    """How the byte-level step writes each character, for ``str.translate``."""

    _step = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self._step.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class Encoder:
    """Token ids of many texts at once. The tokenizer must drop white space and not
    join tokens across it; each distinct word is then encoded once.

    A run of letters is split off from what follows, as the tokenizer does itself;
    words with an apostrophe, a mark of a special token or a character beyond ASCII next to
    a non-letter, where that might not hold, are encoded whole."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.chars = _ByteChars()

    def _ids(self, word: bytes) -> bytes:
        found = self.known.get(word)
        if found is None:
            text = word.decode()
            if word.isalpha():  # ASCII letters, which the byte-level step leaves as they are
                ids = [x.id for x in self.model.tokenize(text.lower())]
            elif not text.isascii() and (text := self.tokenizer.normalizer.normalize_str(text)).isalpha():
                ids = [x.id for x in self.model.tokenize(text.translate(self.chars))]
            else:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin."""
        starts, ends = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), int)
        # Where a run of letters meets another character, inside words that allow it.
        after_letter = np.append(False, ~NOT_LETTER[data[:-1]] & NOT_LETTER[data[1:]] & ~SPACE[data[1:]])
        before_letter = np.append(False, NOT_LETTER[data[:-1]] & ~SPACE[data[:-1]] & ~NOT_LETTER[data[1:]])
        other, beyond = NOT_LETTER[data] & ~SPACE[data], data >= 0x80
        risky = (data == ord("'")) | (data == ord("<")) | np.append(False, (other[:-1] & beyond[1:]) | (beyond[:-1] & other[1:]))
        risks = np.concatenate([[0], np.cumsum(risky)])
        cuts = np.flatnonzero(after_letter | before_letter)
        word = np.searchsorted(starts, cuts, "right") - 1
        cuts = cuts[(risks[ends[word]] == risks[starts[word]]) & (cuts > starts[word]) & (cuts < ends[word])]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        _, first, which = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        found = [self._ids(raw[a:b]) for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        sizes = np.fromiter(map(len, found), int, len(found)) // 4
        begin = np.cumsum(sizes) - sizes
        upto = np.concatenate([[0], np.cumsum(sizes[which])])
        places = np.repeat(begin[which] - upto[:-1], sizes[which]) + np.arange(upto[-1])
        return np.frombuffer(b"".join(found), "<u4")[places], upto[np.searchsorted(starts, offsets)]


def tokenized(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """The pieces of each row's token ids, closed by the id ``end``: doc_id, ``piece`` (from 0),
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit). Null texts are
    empty and have only the end id. ``tokenizer`` is a file that all executors can open."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for rows, data, offsets in text_slices(batches):
            ids, upto = encoder.encode(data, offsets)
            of, piece, start, size, content = [], [], [], [], []
            for row, (a, b) in enumerate(zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)):
                own = np.append(ids[a:b], np.uint32(end)).astype("<u4")
                for i, at in enumerate(range(0, len(own), length)):
                    part = own[at : at + length]
                    of.append(row), piece.append(i), start.append(at), size.append(len(part)), content.append(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(content, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(
    lengths: np.ndarray, tokens: int, documents: int, attention: float, weights: tuple[float, float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. Sequences are told apart by the
    tokens they have left. Of those with as many left, the last one changed is looked
    at first; only if none of these has room under every capacity, all others are."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(tokens + 1)]
    slots, cost = np.full(tokens + 1, -1.0), np.full(tokens + 1, -1.0)
    rest = (np.arange(tokens + 1) / tokens) ** 2 * weights[0]
    room, free, budget = np.zeros(len(lengths), np.int64), np.zeros(len(lengths)), np.zeros(len(lengths))
    made = 0

    def left_over(room: np.ndarray, free: np.ndarray, budget: np.ndarray, n: int) -> np.ndarray:
        return rest[room - n] + weights[1] * ((free - 1) / documents) ** 2 + weights[2] * ((budget - float(n) * n) / attention) ** 2

    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        need = float(n) * n
        fits = (slots[n:] >= 1) & (cost[n:] >= need)
        which = -1
        if fits.any():
            levels = n + np.flatnonzero(fits)
            level = int(levels[np.argmin(left_over(levels, slots[levels], cost[levels], n))])
            which = stacks[level].pop()
        elif (slots[n:] >= 0).any():
            open_ones = np.flatnonzero((room[:made] >= n) & (free[:made] >= 1) & (budget[:made] >= need))
            if len(open_ones):
                which = int(open_ones[np.argmin(left_over(room[open_ones], free[open_ones], budget[open_ones], n))])
                level = int(room[which])
                stacks[level].remove(which)
        if which < 0:
            level, which = tokens, made
            room[which], free[which], budget[which] = tokens, documents, attention
            made += 1
        else:
            top = stacks[level][-1] if stacks[level] else None
            slots[level], cost[level] = (-1, -1) if top is None else (free[top], budget[top])
        bins[i], offsets[i] = which, tokens - level
        room[which], free[which], budget[which] = level - n, free[which] - 1, budget[which] - need
        if level > n:
            stacks[level - n].append(which)
            slots[level - n], cost[level - n] = free[which], budget[which]
    return bins, offsets


def packed(
    pieces: DataFrame, tokens: int = 2048, documents: int | None = None, attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row with a ``length`` up to ``tokens``.

    ``documents`` and ``attention`` (the sum of squared lengths) bound a sequence further;
    without them only tokens do. Equal rows are placed one by one, columns named like the new
    ones are replaced, and an empty table stays empty.

    Only lengths are packed; their places are joined to the rows afterwards, so no task holds
    more of a row than its length. Lengths are dealt out evenly in groups of about ``PIECES``, which
    are packed on their own, so at most one sequence in thousands stays part empty for it."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.struct("*").alias("row"), "length", F.monotonically_increasing_id().alias("number")).checkpoint()
    groups = max(1, round(rows.count() / PIECES))
    documents, attention = documents or tokens, attention or float(tokens) ** 2

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if own:
            numbers, lengths = (np.concatenate([x.column(i).to_numpy() for x in own]) for i in (0, 1))
            bins, offsets = best_fit(lengths, tokens, documents, attention, weights)
            first = TaskContext.get().partitionId() << 32
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(bins + first), pa.array(offsets)], ["number", "sequence_id", "offset"])

    places = rows.select("number", "length").repartition(groups).mapInArrow(apply, "number long, sequence_id long, offset long")
    # Written once, so that a repeated task can't place a part of the rows anew.
    return rows.join(places.checkpoint(), "number").select("row.*", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
