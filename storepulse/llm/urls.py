"""Judging URLs by given host and path rules, and by mined combinations of URL
words for the rest. DataFrame functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKED = "(blocked)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judged(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Adds ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest of
    ``rules`` that fits, or nulls. A rule such as ``example.net/en/`` fits its host and all
    subdomains, where the path starts with the rule's."""
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    fits = []
    for rule, verdict in rules.items():
        at, slash, below = rule.partition("/")
        on_host = (F.col("host") == at) | F.endswith("host", F.lit(f".{at}"))
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & F.startswith("path", F.lit(slash + below)), found))
    best = F.array_max(F.array(*fits))
    return pages.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "verdict": F.col("_best.verdict")}).drop("_best")


def url_words() -> Column:
    """Distinct words of a judged row's URL: labels of the host, folders of the
    path and settings of the query, each marked with its place."""
    marked = [
        F.transform(F.split(F.col(part), pattern), lambda x, mark=mark: F.concat(F.lit(mark), x))
        for part, pattern, mark in (("host", r"\.", "host "), ("path", r"/", "path "))
    ]
    query = F.split(F.regexp_extract("url", r"\?([^#]*)", 1), "&")
    marked.append(F.transform(query, lambda x: F.concat(F.lit("query "), x)))
    filled = F.filter(F.array_distinct(F.concat(*marked)), lambda x: ~x.isin("host ", "path ", "query "))
    return F.coalesce(filled, F.array().cast("array<string>"))


def mined_rules(pages: DataFrame, support: float, confidence: float) -> DataFrame:
    """Word combinations (``words``, sorted) after which a URL is blocked with at
    least the given confidence, seen with a block in at least that share of all URLs. A
    combination that only adds words to another rule's single word, or one word to
    another rule, is left out."""
    blocked = F.when(F.col("verdict") == "block", F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = pages.select(F.concat(url_words(), blocked).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = found.where(F.col("consequent")[0] == _BLOCKED).select(F.array_sort("antecedent").alias("words"), "confidence").checkpoint()
    shorter = F.concat(
        F.transform("words", lambda x: F.array_remove("words", x)), F.transform("words", lambda x: F.array(x))
    )
    spare = (
        rules.where(F.size("words") > 1).select("words", F.explode(F.array_distinct(shorter)).alias("_less"))
        .join(rules.select(F.col("words").alias("_less")), "_less", "left_semi").select("words")
    )
    return rules.join(spare, "words", "left_anti")


def blocked_by_words(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct URLs that some rule's words all stand in, found through an
    index from word to rules."""
    index = rules.select(F.monotonically_increasing_id().alias("_rule"), F.size("words").alias("_need"), F.explode("words").alias("_word"))
    asked = pages.select("url", "host", "path").distinct().select("url", F.explode(url_words()).alias("_word"))
    met = asked.join(index, "_word").groupBy("url", "_rule").agg(F.count(F.lit(1)).alias("_met"), F.first("_need").alias("_need"))
    return met.where("_met = _need").select("url").distinct()


def filter_urls(pages: DataFrame, rules: dict[str, str], support: float = 0.01, confidence: float = 0.6) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    Given rules come first. They also label the URLs from which word combinations
    are mined; a URL that no given rule fits is blocked if a mined combination
    stands in it, and allowed otherwise, as are null URLs.
    """
    first = judged(pages.drop("host", "path", "rule", "verdict"), rules)
    words = first.select("url", "host", "path", "verdict")
    blocked = blocked_by_words(words.where("verdict is null"), mined_rules(words, support, confidence).checkpoint())
    blocked = blocked.select(F.col("url").alias("_url"), F.lit("block").alias("_mined"))
    return (
        first.join(blocked, F.col("url") == F.col("_url"), "left")
        .withColumn("verdict", F.coalesce("verdict", F.when(F.col("rule").isNull(), F.col("_mined")), F.lit("allow")))
        .drop("_url", "_mined")
    )
