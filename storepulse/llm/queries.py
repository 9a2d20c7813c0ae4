"""The corpus operators applied to whole landed tables, one function each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import language_model, quality, toxicity
from storepulse.llm.centroids import clustered
from storepulse.llm.mixing import mix
from storepulse.llm.near_duplicates import near_duplicates
from storepulse.llm.packing import default_tokenizer, packed, tokenized
from storepulse.llm.repeated_lines import without_repeated_lines
from storepulse.llm.repeated_passages import without_repeats
from storepulse.llm.urls import filter_urls
from storepulse.llm.vector_duplicates import near_duplicate_vectors
from storepulse.session import checkpoint_root


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of 64 components around 40 centroids, which move five times."""
    return clustered(spark.read.parquet(f"{folder}/embeddings.parquet"), size=64, count=40, rounds=5, seed=2)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document: sources
    weigh 5, 2 and 1 in turn, share one and a half times the words there are, and
    are read twice at most."""
    checkpoint_root(spark)
    found = mix(_documents(spark, folder), [5.0, 2.0, 1.0], total=1.5, passes=2)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL, by given rules first and mined ones else."""
    checkpoint_root(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    found = filter_urls(pages, {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"})
    return found.select("page_id", "host", "path", "rule", "verdict")


def _held_out(parts: int, part: int) -> Column:
    """Rows kept from training: those whose hashed doc_id falls in one part."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of the held-out quarter are not used."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit(docs, labels.where((F.col("quality") == 1) & ~_held_out(4, 2)), labels)
    found = quality.score(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", _held_out(4, 2).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= quality.GOOD).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = near_duplicates(_documents(spark, folder), width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in sequences of at most 2048."""
    pieces = tokenized(_documents(spark, folder), default_tokenizer())
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that a cosine of 0.9 or more links."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    found = without_repeats(_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long lines that three documents or more hold,
    of which the last one keeps them."""
    found = without_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a context tree and by word counts;
    a seventh of the documents is not learned from."""
    docs = _documents(spark, folder)
    found = language_model.score(docs, docs.where(~_held_out(7, 2)))
    return found.select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fifth are not used."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels.where(~_held_out(5, 0))))
    return found.select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence",
    )
