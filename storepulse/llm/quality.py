"""Text quality from trusted positives and unlabelled text.

A linear classifier over measures of a text's form is fitted by positive-
unlabelled learning: it minimises the non-negative estimate of the risk from
trusted good texts and unlabelled web text, given the share of good texts among
the unlabelled, which is estimated first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_arrays import SPACE, hashed_words, prefix_hashes, span_hashes, text_slices, word_spans

# Most rows of each kind that the classifier is fitted on.
SAMPLE = 20_000
# Texts of this score or more count as good.
GOOD = 0.7

_NEWLINE = np.arange(256) == 0x0A
_CLASSES = [
    [*range(ord("A"), ord("Z") + 1)],
    [*range(ord("0"), ord("9") + 1)],
    [ord("!")],
    [ord("|")],
    [ord(c) for c in "#$%&*+=@^_~<>\\/{}[]"],
    [ord(c) for c in ".,;:?'\"()-"],
    [0x0A],
    [*range(0x80, 0x100)],
]


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text: length, kinds of characters, word length, and
    how much of its words and lines are repeats."""
    size = np.diff(offsets)
    columns = [np.log1p(size)]
    for kind in _CLASSES:
        table = np.zeros(256, np.int64)
        table[kind] = 1
        running = np.concatenate([[0], np.cumsum(table[data])])
        columns.append(np.sqrt(np.diff(running[offsets]) / np.maximum(size, 1)))
    words, first = hashed_words(data, offsets)
    letters = np.concatenate([[0], np.cumsum(~SPACE[data])])
    count = np.diff(first)
    columns.append(np.log1p(np.diff(letters[offsets]) / np.maximum(count, 1)))
    starts, ends = word_spans(data, offsets, _NEWLINE)
    lines, first_line = span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets)
    for values, at in ((words, first), (lines, first_line)):
        new = np.array([len(np.unique(values[a:b])) for a, b in zip(at[:-1], at[1:], strict=True)], float)
        columns.append(np.sqrt(1 - new / np.maximum(np.diff(at), 1)) * (np.diff(at) > 0))
    again = np.concatenate([[0], np.cumsum(np.append(False, words[1:] == words[:-1]))]) if len(words) else np.zeros(1)
    columns.append(np.sqrt(np.maximum(0, again[np.maximum(first[1:], 0)] - again[first[:-1]]) / np.maximum(count, 1)))
    return np.stack(columns, 1)


def with_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            values = measures(data, offsets)
            flat = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays([rows.column(0), flat], ["doc_id", "measures"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, measures array<double>")


def positive_share(positive: np.ndarray, above: Callable[[np.ndarray], tuple[np.ndarray, int]]) -> float:
    """Share of positives among the unlabelled, from scores that tend to be higher
    for positives: no region can hold a larger part of all unlabelled texts than
    of the positives times that share, so the least ratio over the top regions
    (of a tenth of the positives at least) bounds it. ``above`` counts the unlabelled texts that
    reach each of given scores, and all of them."""
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    kept = (len(positive) - np.searchsorted(np.sort(positive), cuts)) / len(positive)
    reached, n = above(cuts)
    slack = 0.3 * (np.sqrt(1 / len(positive)) + np.sqrt(1 / n))
    return float(np.clip(np.min((reached / n + slack) / np.maximum(kept, 1e-9)), 0.05, 0.99))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _descend(gradient, width: int, steps: int = 1500, rate: float = 0.05) -> np.ndarray:
    weights, mean, spread = np.zeros(width), np.zeros(width), np.zeros(width)
    for t in range(1, steps + 1):
        g = gradient(weights) + 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * g, 0.999 * spread + 0.001 * g * g
        weights = weights - rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    return weights


class QualityModel:
    """Centre and scale of the measures, weights, and the estimated share of good texts.

    ``above`` gets a function that ranks measures, and scores, and counts as in :func:`positive_share`."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, above: Callable[..., tuple[np.ndarray, int]]):
        both = np.concatenate([positive, unlabelled])
        self.centre, self.scale = both.mean(0), both.std(0) + 1e-6
        p, u = self._inputs(positive), self._inputs(unlabelled)
        told = _descend(lambda w: p.T @ (_sigmoid(p @ w) - 1) / len(p) + u.T @ _sigmoid(u @ w) / len(u), p.shape[1])
        self.share = share = positive_share(p @ told, lambda cuts: above(lambda x: self._inputs(x) @ told, cuts))

        def gradient(w: np.ndarray) -> np.ndarray:
            at_p, at_u = _sigmoid(p @ w), _sigmoid(u @ w)
            good = share * (p.T @ (at_p - 1)) / len(p)
            rest = u.T @ at_u / len(u) - share * (p.T @ at_p) / len(p)
            # log(1 - sigmoid) losses: the risk of the negatives can't be below 0.
            risk = -np.log1p(-at_u + 1e-12).mean() + share * np.log1p(-at_p + 1e-12).mean()
            return good + rest if risk >= 0 else -rest

        self.weights = _descend(gradient, p.shape[1])

    def _inputs(self, values: np.ndarray) -> np.ndarray:
        z = np.clip((values - self.centre) / self.scale, -8, 8)
        return np.concatenate([z, np.ones((len(z), 1))], 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self._inputs(values) @ self.weights)


def _counts_above(docs: DataFrame, known: DataFrame, rank: Callable[[np.ndarray], np.ndarray], cuts: np.ndarray) -> tuple[np.ndarray, int]:
    """How many texts rank at each of the cuts or higher, and how many there are, those of ``known``
    doc_ids left out. Texts are ranked where they are read, so that only ids and ranks are joined."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(rank(measures(data, offsets)), pa.float64())], ["doc_id", "rank"])

    ranks = docs.select("text", F.col("doc_id").cast("long")).mapInArrow(apply, "doc_id long, rank double").join(known, "doc_id", "left_anti")
    counts = ranks.agg(F.count(F.lit(1)), *[F.count_if(F.col("rank") >= float(cut)) for cut in cuts]).first()
    return np.array(counts[1:]), counts[0]


def fit(docs: DataFrame, trusted: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fits weights on at most ``sample`` texts of the ``trusted`` doc_ids and as many
    whose doc_id isn't in ``labelled``, both those with the least hashed ids. The share of good
    texts is taken from all of the latter. Where every text is labelled, those that aren't
    trusted stand for the unlabelled ones. None where either kind is missing."""
    def least(ids: DataFrame) -> np.ndarray:
        ids = ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        rows = with_measures(docs.join(F.broadcast(ids), "doc_id", "left_semi")).select("measures").toPandas()
        return np.stack(rows.measures) if len(rows) else np.zeros((0, 1))

    positive = least(trusted)
    for known in (labelled, trusted):
        known = known.select("doc_id")
        unlabelled = least(docs.select("doc_id").join(known, "doc_id", "left_anti"))
        if len(positive) and len(unlabelled):
            return QualityModel(positive, unlabelled, lambda rank, cuts, known=known: _counts_above(docs, known, rank, cuts))
    return None


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Adds ``quality``, from 0 to 1, to every row. Null texts count as empty;
    without a model every score is 0.5."""
    schema = docs.select("*", F.lit(0.0).alias("quality")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found = model.score(measures(data, offsets)) if model else np.full(rows.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found)], schema.names)

    return docs.mapInArrow(apply, schema)
