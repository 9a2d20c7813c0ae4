"""From landed documents to packed training sequences, stage by stage.

Each stage is a function of the session, the documents that its predecessor kept and
the folder of landed tables, and every stage's result is written before the next
reads it. Documents may have more columns of any name, nulls in all of them and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import quality
from storepulse.llm.mixing import mix
from storepulse.llm.near_duplicates import one_of_each
from storepulse.llm.packing import default_tokenizer, packed, tokenized
from storepulse.llm.repeated_passages import whole_characters, without_repeats
from storepulse.session import checkpoint_root, stored, work_dir


def _slim(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns, and all others in one (``others``), so that a stage's own columns can't
    clash with those of the documents."""
    return docs.select(*names, F.struct(F.lit(0).alias("none"), *[c for c in docs.columns if c not in names]).alias("others"))


def _full(slim: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    others = slim.schema["others"].dataType.names
    own = lambda c: F.col("others")[c] if c in others else F.col(c)
    return slim.select(*[changed.get(c, own(c)).alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text looks unlike trusted good ones. Null texts count as empty."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit(docs, labels.where("quality = 1"), labels)
    found = quality.score(_slim(docs, "doc_id", "text"), model)
    # Without a model nothing is known against any document.
    return _full(found.where(F.col("quality") >= (quality.GOOD if model else 0)).drop("quality"), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of each group of near duplicates, and those
    without words once for each doc_id."""
    return _full(one_of_each(_slim(docs, "doc_id", "text")), docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; documents with nothing left go."""
    left = without_repeats(_slim(docs, "doc_id", "text"))
    cut = F.col("n_removed") > 0
    left = left.withColumn("text", F.when(cut, whole_characters(F.when(cut, F.col("kept")))).otherwise(F.col("text")))
    left = left.where("n_removed = 0 or trim(text) <> ''").select("doc_id", "text", "others")
    return _full(left, docs, n_chars=F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources stand in the mix by weight."""
    checkpoint_root(spark)
    found = mix(_slim(docs, "doc_id", "text", "source"), [5.0, 2.0, 1.0], total=1.5, passes=2).where("copies > 0")
    return _full(found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences; each piece carries its token ids."""
    return packed(tokenized(docs, default_tokenizer()))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("source mix", mixed_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the landed documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
