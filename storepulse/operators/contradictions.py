"""Reviews whose stars contradict their text."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.constants import LOW_RATING_MAX
from storepulse.operators.complaints import WORD
from storepulse.session import checkpoint_root, work_dir

# Words are told apart by their hash, so the model's size doesn't depend on the vocabulary.
WORD_HASHES = 2**18


def noise_penalty(share: float, reviews: int, words: int) -> float:
    """The lasso penalty that words without any link to the stars rarely exceed, however many
    there are (the universal threshold). It falls as reviews grow, and fainter words count."""
    return math.sqrt(share * (1 - share) * 2 * math.log(words) / reviews)


def stars_against_text(prepared: DataFrame, parts: int = 3, low_max: int = LOW_RATING_MAX, hashes: int = WORD_HASHES) -> DataFrame:
    """For every review with stars and text, how likely its text alone makes it a low-rated one
    (``low_probability``), and how far that contradicts its stars (``contradiction``).

    Reviews are dealt to ``parts`` by their text. Those of one part are judged by a logistic
    regression on the words of all others, so no review is judged by what its own text, or a
    copy of it, was rated. Where all others are low, or none is, every estimate is their
    share, smoothed by half a review of each kind."""
    checkpoint_root(prepared.sparkSession)
    low = F.when(F.col("score") <= low_max, 1.0).otherwise(0.0)
    words = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(WORD), F.lit(0)))
    rated = prepared.where("score is not null and content_length > 0").select(
        "src_seq", "app_id", "score", low.alias("low"), F.pmod(F.xxhash64("content"), F.lit(parts)).alias("part"), words.alias("words")
    )
    rated = HashingTF(numFeatures=hashes, binary=True, inputCol="words", outputCol="features").transform(rated).drop("words").checkpoint()
    sizes = {r.part: (r.n, r.lows) for r in rated.groupBy("part").agg(F.count("low").alias("n"), F.sum("low").alias("lows")).collect()}
    judged = rated.withColumn("low_probability", F.lit(None).cast("double")).limit(0)
    for part in sizes:
        n, lows = (sum(size[i] for p, size in sizes.items() if p != part) for i in (0, 1))
        own = rated.where(F.col("part") == part)
        if 0 < lows < n:
            lasso = LogisticRegression(labelCol="low", elasticNetParam=1.0, tol=1e-4, regParam=noise_penalty(lows / n, n, hashes))
            # A fitted model holds on to the session, which can't be sent to tasks once a query has
            # observed metrics in it. A stored model holds only what it learned.
            path = work_dir(prepared.sparkSession, "star-model")
            lasso.fit(rated.where(F.col("part") != part)).save(path)
            own = LogisticRegressionModel.load(path).transform(own).withColumn("low_probability", vector_to_array("probability")[1])
        else:
            own = own.withColumn("low_probability", F.lit((lows + 0.5) / (n + 1)))
        judged = judged.unionByName(own.select(judged.columns))
    estimate = F.col("low_probability")
    against = F.when(F.col("low") == 1, 1 - estimate).otherwise(estimate)
    return judged.select("src_seq", "app_id", "score", "low_probability", against.alias("contradiction"))
