"""Words that differ by one letter, found with a two-way FM-index, and the form
that each word is a variant of.

If two words differ by one inserted, deleted or replaced letter, one half of the
first stands unchanged at the same end of the second. So a word is looked for twice:
its first half is matched exactly from the left end on and the search goes on to the right,
allowing one error; its second half is matched from the right end on and the search
goes on to the left. Both directions narrow intervals of suffix ranks over a text of
all words with a mark between them.

Words are dealt to groups by the hashes of their halves, so that a word meets its
near ones in the group of the half that they share. Groups are indexed part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import checkpoint_root

SHORTEST = 4
# Rows (four for each word) in a group, letters in one index, words searched for at once.
GROUP, INDEXED, SEARCHED = 100_000, 1 << 20, 1 << 13
_BLOCK = 32


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of the text in their order, by doubling the compared length."""
    rank, width = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        key = rank * (len(text) + 257) + after if width > 1 else rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.append(False, key[order[1:]] != key[order[:-1]])
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == len(text) - 1:
            return order
        width *= 2


class _Ranks:
    """How often symbols stand before a place of a Burrows-Wheeler transform."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.order = suffix_ranks(text)
        last = text[self.order - 1]
        padded = np.full((len(text) // _BLOCK + 1) * _BLOCK, symbols, last.dtype)
        padded[: len(text)] = last
        self.blocks = padded.reshape(-1, _BLOCK)
        place = np.repeat(np.arange(len(self.blocks)), _BLOCK)
        counts = np.bincount(place * (symbols + 1) + padded, minlength=len(self.blocks) * (symbols + 1)).reshape(-1, symbols + 1)
        self.equal = np.zeros_like(counts)
        self.equal[1:] = np.cumsum(counts[:-1], 0)
        self.less = np.cumsum(self.equal, 1) - self.equal
        self.symbols_before = np.searchsorted(np.sort(text), np.arange(symbols))

    def before(self, symbol: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the symbol, and of smaller ones, in front of the place."""
        block, rest = np.divmod(place, _BLOCK)
        found = self.blocks[block]
        inside = np.arange(_BLOCK, dtype=np.uint8) < rest.astype(np.uint8)[:, None]
        given = symbol.astype(found.dtype)[:, None]
        equal = ((found == given) & inside).sum(1, np.uint8)
        less = ((found < given) & inside).sum(1, np.uint8)
        return self.equal[block, symbol] + equal, self.less[block, symbol] + less


class TwoWayIndex:
    """Intervals of suffix ranks for patterns that grow at either end.

    A pattern is held as the start of its interval among the suffixes of the text, the
    start among those of the reversed text, and their common size. Symbol 0 ends the text and
    symbol 1 stands around every word."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.size = len(text) + 1
        self.left = _Ranks(np.append(text, 0).astype(text.dtype), symbols)
        self.right = _Ranks(np.append(text[::-1], 0).astype(text.dtype), symbols)

    def grown(self, way: int, own: np.ndarray, other: np.ndarray, size: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
        """The intervals after adding a symbol on the left (``way`` 0) or right (1); ``own`` starts
        are those of the index that is searched, ``other`` those of its mirror image."""
        ranks = self.right if way else self.left
        equal, less = ranks.before(symbol, own)
        equal_end, less_end = ranks.before(symbol, own + size)
        return ranks.symbols_before[symbol] + equal, other + less_end - less, equal_end - equal

    def following(self, way: int, own: np.ndarray, size: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the intervals and the letters that can be added to each: those
        present in a short interval, any letter for a long one."""
        blocks = (self.right if way else self.left).blocks.ravel()
        long = size > symbols
        short = np.flatnonzero(~long)
        of = np.repeat(short, size[short])
        at = np.arange(len(of)) - np.repeat(np.cumsum(size[short]) - size[short], size[short]) + np.repeat(own[short], size[short])
        pairs = np.unique(of * (symbols + 1) + blocks[at])
        of, symbol = np.divmod(pairs, symbols + 1)
        wide = np.flatnonzero(long)
        of, symbol = np.concatenate([of, np.repeat(wide, symbols - 2)]), np.concatenate([symbol, np.tile(np.arange(2, symbols), len(wide))])
        return of[symbol > 1], symbol[symbol > 1]


def one_error(index: TwoWayIndex, way: int, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, half: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a searched word's number and the rank of a suffix that begins with a near word.

    Words are given in the order of the search, so reversed for the way to the left: the first
    ``half`` letters must match."""
    def step(state: tuple[np.ndarray, ...], symbol: np.ndarray) -> tuple[np.ndarray, ...]:
        which, at, own, other, size = state
        own, other, size = index.grown(way, own, other, size, symbol)
        keep = size > 0
        return which[keep], at[keep], own[keep], other[keep], size[keep]

    n = len(starts)
    zero = np.zeros(n, np.int64)
    state = step((np.arange(n), zero, zero, zero, np.full(n, index.size)), np.ones(n, np.int64))
    exact, erring = [], []
    while len(state[0]):
        which, at, own, other, size = state
        ready = at >= half[which]
        for_errors = tuple(x[ready] for x in state)
        exact.append(for_errors)
        more = at < lengths[which]
        state = tuple(x[more] for x in state)
        state = step((state[0], state[1] + 1, *state[2:]), letters[starts[state[0]] + state[1]])
    for state in exact:
        which, at, own, other, size = state
        more = at < lengths[which]
        # The word has a letter too many.
        erring.append((which[more], at[more] + 1, own[more], other[more], size[more]))
        of, symbol = index.following(way, own, size, symbols)
        own, other, size = index.grown(way, own[of], other[of], size[of], symbol)
        which, at, more = which[of], at[of], more[of]
        some = size > 0
        # It has one too few, or another one.
        erring.append((which[some], at[some], own[some], other[some], size[some]))
        wrong = some & more
        wrong[wrong] = letters[starts[which[wrong]] + at[wrong]] != symbol[wrong]
        erring.append((which[wrong], at[wrong] + 1, own[wrong], other[wrong], size[wrong]))
    state = tuple(np.concatenate(x) for x in zip(*erring, strict=True)) if erring else (zero[:0],) * 5
    found = []
    while len(state[0]):
        done = state[1] == lengths[state[0]]
        ended = step(tuple(x[done] for x in state), np.ones(int(done.sum()), np.int64))
        # Each interval between two marks is one word, which the index holds once.
        found.append((ended[0], ended[3] if way else ended[2]))
        state = tuple(x[~done] for x in state)
        state = step((state[0], state[1] + 1, *state[2:]), letters[starts[state[0]] + state[1]])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (zero[:0], zero[:0])


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words one after the other, and their lengths."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), np.fromiter(map(len, words), np.int64, len(words))


def near_in_group(words: list[str], asked: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Number pairs of words that differ by one letter. ``asked`` are the numbers of the words
    searched for to the left (0) and to the right (1)."""
    codes, lengths = _flat(words)
    alphabet, letters = np.unique(codes, return_inverse=True)
    letters, symbols = letters.astype(np.int64) + 2, len(alphabet) + 2
    ends = np.cumsum(lengths)
    begins = ends - lengths
    mirrored = letters[np.repeat(begins + ends - 1, lengths) - np.arange(len(letters))] if len(letters) else letters
    low = 0
    while low < len(words):
        high = max(low + 1, int(np.searchsorted(ends, begins[low] + INDEXED, "right")))
        own = slice(begins[low], ends[high - 1])
        marks = begins[low:high] - begins[low]
        text = np.append(np.insert(letters[own], marks, 1), 1).astype(np.min_scalar_type(symbols))
        index = TwoWayIndex(text, symbols)
        word_at = marks + np.arange(high - low)
        for way, which in asked.items():
            for at in range(0, len(which), SEARCHED):
                part = which[at : at + SEARCHED]
                half = lengths[part] // 2 if way else lengths[part] - lengths[part] // 2
                found, rank = one_error(index, way, letters if way else mirrored, begins[part], lengths[part], half, symbols)
                yield part[found], low + np.searchsorted(word_at, index.left.order[rank])
        low = high


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of different words that one inserted, deleted or replaced letter turns
    into each other, both ways round, with ``near_n``, the ``n`` of the second.

    ``words`` holds each word once. Null words and those of under ``SHORTEST`` letters have no pairs."""
    length, word = F.length("word"), F.col("word")
    words = words.where(length >= SHORTEST).select("word", "n")
    # A near word is up to one letter shorter or longer, which can move the middle of it.
    halves = [
        F.struct(F.lit(way).alias("way"), edge.alias("edge"), F.lit(own).alias("asks"))
        for by, own in ((-1, False), (0, True), (1, False))
        for way, edge in ((1, F.left(word, F.floor((length + by) / 2).cast("int"))), (0, F.right(word, F.ceil((length + by) / 2).cast("int"))))
    ]
    rows = words.select("word", "n", F.inline(F.array(*halves)))
    groups = max(1, round(4 * words.count() / GROUP))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("way", "edge"), F.lit(groups)).cast("int"))
    right, left = (F.max(F.col("asks") & (F.col("way") == way)) for way in (1, 0))
    rows = rows.groupBy("group", "word", "n").agg(right.alias("right"), left.alias("left"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches)).combine_chunks()
        names = group.column("word")
        asked = {way: np.flatnonzero(group.column(side).to_numpy()) for way, side in ((1, "right"), (0, "left"))}
        for word, near in near_in_group(names.to_pylist(), asked):
            word, near = np.unique(np.stack([word, near]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(word)).combine_chunks(), names.take(pa.array(near)).combine_chunks(), group.column("n").take(pa.array(near)).combine_chunks()],
                ["word", "near", "near_n"],
            )

    pairs = rows.groupBy("group").applyInArrow(compared, "word string, near string, near_n long")
    return pairs.distinct()


def written_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters (A-Z, a-z and U+00C0 to U+00FF) in the texts,
    with A-Z as a-z. Null texts have none."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(written: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """The different words of ``written`` that have ``shortest`` letters or more and occur at
    least ``least`` times, with that number ``n``."""
    return written.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def grouped_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Per word of ``words`` (``word``, and ``n``, how often it occurs): ``form``, the word it is a variant of,
    ``root``, where following forms leads, ``n``, ``n_near`` (how many words are one letter away) and ``form_n``.

    A word's form is its most frequent near word (of equally frequent ones the first by code point) if
    that occurs at least ``ratio`` times as often. Repeated words are added up; null words are left out."""
    checkpoint_root(words.sparkSession)
    words = words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left")
    found = -F.col("best.n") >= F.col("n") * ratio
    known = known.select(
        "word", F.when(found, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(found, -F.col("best.n")).alias("form_n"),
    ).checkpoint()

    # Forms become more frequent at every step, so paths are short; each pass doubles the steps taken.
    paths = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = paths.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        paths = longer.select("word", "root")
        if longer.where("next is not null").isEmpty():
            break
    return known.join(paths, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
