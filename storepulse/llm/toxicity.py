"""Toxicity of texts from their nearest labelled examples.

Examples and texts are TF-IDF vectors over all their words, where those that
tell toxic from other examples weigh more.
An inverted index holds the examples in blocks, with the largest weight of each word
in each block. A text's cosine with any example of a block can't exceed its product
with these, so blocks that can't hold a nearer example than those found are skipped and
the nearest are exact. Near examples vote by closeness; a logistic curve fitted on the
examples' own neighbours turns votes into calibrated scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_arrays import NOT_LETTER, hashed_words, text_slices

# Most examples of each label.
EXAMPLES = 4000
NEAREST, BLOCK = 15, 64
# The G-test statistic that doubles a word's weight.
TELLING = 4.0


def _counted(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashed words of each text and how often each stands there."""
    hashes, first = hashed_words(data, offsets, NOT_LETTER)
    return [np.unique(hashes[a:b].view(np.int64), return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]


def _terms(docs: DataFrame) -> DataFrame:
    """The words of each text with their counts."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found = _counted(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], pa.array([x for x, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.list_(pa.int64()))],
                ["doc_id", "toxic", "words", "counts"],
            )

    return docs.select("text", "doc_id", "toxic").mapInArrow(apply, "doc_id long, toxic int, words array<long>, counts array<long>")


def _telling(words: np.ndarray, terms: list, toxic: np.ndarray) -> np.ndarray:
    """How strongly each word's presence depends on the label: the statistic of the G-test."""
    of = np.repeat(toxic, [len(x) for x, _ in terms])
    at = np.searchsorted(words, np.concatenate([x for x, _ in terms]))
    n = np.array([(~toxic).sum(), toxic.sum()], float)
    seen = np.stack([np.bincount(at[of == label], minlength=len(words)) for label in (False, True)], 1).astype(float)
    share = seen.sum(1, keepdims=True) / n.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        return 2 * np.nansum(seen * np.log(seen / (share * n)) + (n - seen) * np.log((n - seen) / ((1 - share) * n)), 1)


class Examples:
    """The inverted index of labelled examples and the calibration of votes."""

    def __init__(self, words: np.ndarray, idf: np.ndarray, terms: list, doc_ids: np.ndarray, toxic: np.ndarray, share: float):
        """``words``: all words of the examples, sorted; ``idf``: their weights, and last that of any other word;
        ``terms``: words and counts of each example; ``share``: of toxic texts."""
        self.words, self.idf = words, idf
        weights = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
        some = np.array([len(x) > 0 for x, _ in terms])
        # Texts without words have no neighbours.
        self.blank = float((weights[~some] * toxic[~some]).sum() + share) / (weights[~some].sum() + 1)
        # Examples with the same leading word share blocks, which keeps bounds low.
        row, at, weight = self.vectors(terms)
        lead = np.zeros(len(terms), np.int64)
        by_weight = np.argsort(weight, kind="stable")
        lead[row[by_weight]] = at[by_weight]
        order = np.flatnonzero(some)
        order = order[np.lexsort((doc_ids[order], lead[order]))]
        self.doc_ids, self.toxic = doc_ids[order], toxic[order].astype(float)
        place = np.zeros(len(terms), np.int64)
        place[order] = np.arange(len(order))
        # Lists of words in many examples are full rows with block maxima; the others name their examples.
        often = np.bincount(at, minlength=len(words)) * BLOCK > len(order)
        self.column = np.where(often, np.cumsum(often) - 1, -1)
        full = often[at]
        self.rows = np.zeros((len(order), int(often.sum())), np.float32)
        self.rows[place[row[full]], self.column[at[full]]] = weight[full]
        self.starts = np.arange(0, len(order), BLOCK)
        self.largest = np.maximum.reduceat(self.rows, self.starts, axis=0)
        row, at, weight = row[~full], at[~full], weight[~full]
        by_word = np.argsort(at, kind="stable")
        self.listed, self.weight = place[row[by_word]], weight[by_word]
        self.first = np.searchsorted(at[by_word], np.arange(len(words) + 1))
        self.curve = np.array([0.0, 1.0])
        near, cosine = self.nearest([terms[i] for i in order], NEAREST + 1)
        own = near == np.arange(len(order))[:, None]
        own[~own.any(1), -1] = True
        near, cosine = near[~own].reshape(len(order), -1), cosine[~own].reshape(len(order), -1)
        self._calibrate(self._votes(near, cosine), self.toxic, weights[order])

    def vectors(self, terms: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, word and weight of what texts share with the examples' words; a text's length is that of all its words."""
        row = np.repeat(np.arange(len(terms)), [len(x) for x, _ in terms])
        words, n = (np.concatenate(x) for x in zip(*terms, strict=True))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        weight = np.log1p(n) * np.where(known, self.idf[at], self.idf[-1])
        weight /= np.sqrt(np.bincount(row, weight**2, len(terms)))[row]
        return row[known], at[known], weight[known].astype(np.float32)

    def nearest(self, terms: list, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of each text's k nearest examples; -1 and 0 where there are fewer."""
        parts = [self._nearest(terms[i : i + 256], k) for i in range(0, len(terms), 256)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def _nearest(self, terms: list, k: int) -> tuple[np.ndarray, np.ndarray]:
        row, at, weight = self.vectors(terms)
        size, full = len(self.doc_ids), self.column[at] >= 0
        queries = np.zeros((len(terms), self.rows.shape[1]), np.float32)
        queries[row[full], self.column[at[full]]] = weight[full]
        row, at, weight = row[~full], at[~full], weight[~full]
        n = self.first[at + 1] - self.first[at]
        posting = np.repeat(self.first[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        rare = np.bincount(np.repeat(row, n) * size + self.listed[posting], np.repeat(weight, n) * self.weight[posting], len(terms) * size)
        rare = rare.reshape(-1, size).astype(np.float32)
        near, cosine = np.full((len(terms), k), -1), np.zeros((len(terms), k), np.float32)
        bounds = queries @ self.largest.T + np.maximum.reduceat(rare, self.starts, axis=1) + np.float32(1e-6)
        for block in np.argsort(-bounds.sum(0), kind="stable").tolist():
            open_ = np.flatnonzero(bounds[:, block] > cosine[:, -1])
            if not len(open_):
                continue
            own = slice(block * BLOCK, (block + 1) * BLOCK)
            found = queries[open_] @ self.rows[own].T + rare[open_, own]
            better = (found > cosine[open_, -1:]).any(1)
            open_, found = open_[better], found[better]
            both = np.concatenate([cosine[open_], found], 1)
            names = np.concatenate([near[open_], np.broadcast_to(own.start + np.arange(found.shape[1]), found.shape)], 1)
            best = np.argsort(-both, axis=1, kind="stable")[:, :k]
            cosine[open_], near[open_] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        near[cosine <= 0] = -1
        return near, cosine

    def _votes(self, near: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Log odds of the closeness-weighted votes."""
        closeness = np.where(near >= 0, 1 / (1.05 - np.minimum(cosine, 1)), 0)
        for_ = (closeness * self.toxic[near]).sum(1) + 0.5
        return np.log(for_ / (closeness.sum(1) + 1 - for_))

    def _calibrate(self, votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        x = np.stack([np.ones(len(votes)), votes], 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = x.T @ (weights * (toxic - p)) - 0.1 * (self.curve - [0, 1])
            self.curve = self.curve + np.linalg.solve((x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(2), slope)

    def score(self, terms: list) -> tuple[np.ndarray, np.ndarray]:
        """Scores, and the numbers of the nearest examples."""
        near, cosine = self.nearest(terms, NEAREST)
        found = 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * self._votes(near, cosine), -30, 30)))
        return np.where(near[:, 0] >= 0, found, self.blank), near


def fit(docs: DataFrame, labels: DataFrame) -> Examples | None:
    """An index of at most ``EXAMPLES`` texts of each label (``toxic`` 0 or 1 by doc_id), those
    with the least hashed ids. Words are weighed by how many of all ``docs`` hold them. None
    without examples of both labels or without words."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {x.toxic: x["count"] for x in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES) for y in (0, 1)]
    found = _terms(docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")).toArrow()
    toxic = found.column("toxic").to_numpy() == 1
    if not toxic.any() or toxic.all():
        return None
    terms = [tuple(np.array(x, np.int64) for x in pair) for pair in zip(*(found.column(x).to_pylist() for x in ("words", "counts")), strict=True)]
    words = np.unique(np.concatenate([x for x, _ in terms]))
    if not len(words):
        return None

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for _, data, offsets in text_slices(batches):
            own = np.concatenate([x for x, _ in _counted(data, offsets)])
            at = np.minimum(np.searchsorted(words, own), len(words) - 1)
            total += np.bincount(at[words[at] == own], minlength=len(total))
            total[-1] += len(offsets) - 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["place", "n"])

    sums = docs.select("text").mapInArrow(holding, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(words) + 1)
    held[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
    # A word that no example has weighs as one that no text holds.
    idf = np.log((held[-1] + 1) / (np.append(held[:-1], 0) + 1)) + 1e-3
    # Every word counts; those that tell toxic from other examples count for more.
    idf[:-1] *= 1 + np.maximum(_telling(words, terms, toxic), 0) / TELLING
    return Examples(words, idf, terms, found.column("doc_id").to_numpy(), toxic, sizes[1] / (sizes[0] + sizes[1]))


def score(docs: DataFrame, examples: Examples | None) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``evidence`` (doc_ids of the nearest examples, nearest first) to every row. Texts
    without words that an example has, null and empty ones among them, get the share of toxic ones among such examples; without
    examples every score is 0."""
    schema = docs.select("*", F.lit(0.0).alias("toxicity"), F.array().cast("array<long>").alias("evidence")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            if examples:
                values, near = examples.score(_counted(data, offsets))
                evidence = [examples.doc_ids[x[x >= 0]].tolist() for x in near]
            else:
                values, evidence = np.zeros(rows.num_rows), [[]] * rows.num_rows
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values), pa.array(evidence, pa.list_(pa.int64()))], schema.names)

    return docs.mapInArrow(apply, schema)
