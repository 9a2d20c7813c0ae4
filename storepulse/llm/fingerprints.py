"""Document fingerprints: bottom-k sketches of five-word shingles.

A fingerprint holds the k smallest hashes of a text's shingle set, in ascending
order, as hexadecimal text. Fingerprints of parts merge into that of the whole,
and estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from storepulse.llm.text_arrays import hashed_words, shingles, text_slices

K = 128
WIDTH = 5
_SPAN = float(1 << 64)


def encode(sketch: np.ndarray) -> str:
    return sketch.astype(">u8").tobytes().hex()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def merge(a: str, b: str, k: int = K) -> str:
    """The fingerprint of two parts' joint shingle set."""
    return encode(np.union1d(decode(a), decode(b))[:k])


def distinct_shingles(fingerprint: str, k: int = K) -> float:
    """Estimated size of the shingle set; exact below k."""
    x = decode(fingerprint)
    return float(len(x)) if len(x) < k else (k - 1) * _SPAN / (float(x[k - 1]) + 1)


def _resemblance(a: np.ndarray, b: np.ndarray, k: int) -> float:
    joint = np.union1d(a, b)[:k]
    if not len(joint):
        return 1.0
    return float(np.count_nonzero(np.isin(joint, a, assume_unique=True) & np.isin(joint, b, assume_unique=True))) / len(joint)


def resemblance(a: str, b: str, k: int = K) -> float:
    """Estimated Jaccard likeness, 0 to 1; two empty texts are alike."""
    return _resemblance(decode(a), decode(b), k)


def containment(a: str, b: str, k: int = K) -> float:
    """Estimated share of a's shingles that b has too."""
    size, both = distinct_shingles(a, k), resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, both / size) if size else 1.0


def sketches(texts: pa.Array, k: int = K, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The k smallest shingle hashes of each text, ascending."""
    for _, data, offsets in text_slices([pa.record_batch([texts], ["text"])]):
        values, first = shingles(*hashed_words(data, offsets), width)
        for a, b in zip(first[:-1], first[1:], strict=True):
            own = values[a:b]
            if len(own) > 4 * k:  # repeats can hide among the smallest: then all are looked at
                least = np.unique(np.partition(own, 2 * k)[: 2 * k])
                own = least if len(least) >= k else own
            yield np.unique(own)[:k]


def fingerprints(docs: DataFrame, texts: dict[str, str], k: int = K, width: int = WIDTH) -> DataFrame:
    """Adds a fingerprint for each text column: ``texts`` names the new column of
    each. Null and empty texts have the empty fingerprint; other columns are kept."""
    schema = docs.select("*", *[F.lit("").alias(name) for name in texts.values()]).schema
    places = [docs.columns.index(name) for name in texts]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                # Texts that stand in several rows or columns are sketched once.
                coded = pa.concat_arrays([pc.fill_null(batch.column(i), "") for i in places]).dictionary_encode()
                found = pa.array([encode(x) for x in sketches(coded.dictionary, k, width)], pa.string())
                found = found.take(coded.indices)
                added = [found.slice(i * batch.num_rows, batch.num_rows) for i in range(len(places))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    return docs.mapInArrow(apply, schema)


def likeness(a: str, b: str) -> Column:
    """Resemblance of the fingerprints in two columns."""
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([resemblance(*pair) for pair in zip(x, y, strict=True)], dtype=float)

    return F.pandas_udf(compared, DoubleType())(a, b)


def with_next_text(docs: DataFrame, rows_per_range: int = 4096, most_ranges: int = 10_000) -> DataFrame:
    """Every row's doc_id and text with ``next_text``: that of the next row by
    ascending doc_id (nulls first, ties by text); the last row gets the first's.

    Ids are cut into ranges by sampled quantiles. Each range is ordered on its
    own, and the first row of a range is also sent to the range before it, so
    texts are shuffled once and no task sees more than its range.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = max(1, min(most_ranges, docs.count() // rows_per_range))
    cuts = sorted({int(x) for x in rows.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n)}) if n > 1 else []
    steps = F.array(*[F.lit(x).cast("long") for x in cuts]) if cuts else None
    place = F.size(F.filter(steps, lambda x: x <= F.col("doc_id"))) if cuts else F.lit(0)
    rows = rows.withColumn("_range", F.when(F.col("doc_id").isNull(), 0).otherwise(place).cast("int"))
    # One row per range: the id its first row has, and the range that needs it.
    firsts = rows.groupBy("_range").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("_least"))
    order = Window.orderBy("_range")
    firsts = firsts.select(
        F.col("_range").alias("_first_of"), F.col("_least.doc_id").alias("_first_id"),
        F.coalesce(F.lag("_range").over(order), F.max("_range").over(Window.partitionBy(F.lit(0)))).alias("_needed_by"),
    )
    # Rows that share the first id travel together; the least text among them is used.
    marked = rows.join(
        F.broadcast(firsts), (F.col("_range") == F.col("_first_of")) & F.col("doc_id").eqNullSafe(F.col("_first_id")), "left"
    )
    own = F.struct(F.col("_range").alias("at"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("_needed_by").alias("at"), F.lit(1).alias("guest"))
    dealt = marked.select(
        "doc_id", "text", F.explode(F.when(F.col("_needed_by").isNull(), F.array(own)).otherwise(F.array(own, guest))).alias("_to")
    )
    following = Window.partitionBy("_to.at").orderBy(
        "_to.guest", F.col("doc_id").asc_nulls_first(), "text"
    )
    return (
        dealt.withColumn("next_text", F.lead("text").over(following))
        .where("_to.guest = 0")
        .select("doc_id", "text", "next_text")
    )
