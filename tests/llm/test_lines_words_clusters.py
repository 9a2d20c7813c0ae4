"""Repeated lines, spelling variants and clusters on small tables made up here, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from storepulse.llm import repeated_lines, spelling
from storepulse.llm.centroids import clustered
from storepulse.llm.repeated_lines import without_repeated_lines
from storepulse.llm.spelling import grouped_variants, vocabulary, written_words

SPACES = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(x.lower() if x.isascii() else x for x in text)


def made_up_lines():
    """Long and short lines in many documents, with other padding and case, empty and null
    texts, a repeated row, and two texts with one doc_id."""
    dice = random.Random(3)
    pool = [f"a line that some documents share, number {i} é" for i in range(30)] + ["short one", "", "  ", "exactly nineteen ch", "exactly twenty chars"]
    rows = []
    for i in range(60):
        lines = [dice.choice(pool) if dice.random() < 0.6 else f"only here: {i} {j} and nowhere else" for j in range(dice.choice([1, 3, 12]))]
        rows.append((i * 7 % 61, "\n".join(dice.choice(["", " ", "\t\r"]) + (x.upper() if dice.random() < 0.2 and x.isascii() else x) + dice.choice(["", " "]) for x in lines), i))
    return rows + [rows[5], (rows[6][0], "another text\n" + pool[0], None), (100, None, 1), (101, "", 1), (102, "\n\n", 1), (None, pool[1] + "\nno id at all", 1)]


def plain_lines(rows, shortest, least):
    key = lambda line: lower(line.strip(SPACES))
    held = {}
    for doc_id, text, _ in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            held.setdefault(line, []).append(-math.inf if doc_id is None else doc_id)
    out = []
    for doc_id, text, extra in rows:
        lines = (text or "").split("\n")
        goes = lambda x, at=-math.inf if doc_id is None else doc_id: len(key(x)) >= shortest and len(held[key(x)]) >= least and at < max(held[key(x)])
        left = [x for x in lines if not goes(x)]
        out.append((doc_id, extra, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


@pytest.mark.parametrize("batches", [1, 9])
def test_repeated_lines(spark, batches):
    rows = made_up_lines()
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone long")
    found = without_repeated_lines(docs, 20, 3, batches)
    assert found.columns == ["doc_id", "text", "gone", "n_lines", "n_dropped", "kept"]
    got = [tuple(x) for x in found.select("doc_id", "gone", "n_lines", "n_dropped", "kept").collect()]
    order = lambda x: tuple(map(str, x))
    assert sorted(got, key=order) == sorted(plain_lines(rows, 20, 3), key=order)
    assert sum(x[3] for x in got) > 100


def test_every_line_stands_in_one_run(spark, tmp_out):
    entries = spark.range(400).select(
        (F.col("id") % 90).alias("key_high"), F.lit(0).cast("long").alias("key_low"), F.col("id").alias("doc"), F.lit(1).cast("long").alias("version")
    )
    runs = repeated_lines.LineRuns(spark, tmp_out)
    for number in range(9):
        runs.add(entries.where(F.col("id") % 9 == number))
        held = runs._lines().groupBy("key_high").count()
        assert held.where("count > 1").isEmpty()
    assert [len(runs.levels[i]) for i in (0, 1)] == [1, 2]
    assert {x["key_high"]: x["last"] for x in runs.common(5).collect()} == {i: 360 + i for i in range(40)}


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP", 500)
    dice = random.Random(8)
    words = {"".join(dice.choices("abcé\U0001f600", k=dice.choice([3, 4, 5, 6, 9]))): dice.choice([1, 2, 3, 5, 20, 99]) for _ in range(900)}
    words |= {"x" * 500: 7, "x" * 499: 3, "x" * 501: 14}
    rows = [*words.items(), (None, 4)]
    found = grouped_variants(spark.createDataFrame(rows, "word string, n long"))
    forms, near = {}, {}
    for word, n in words.items():
        near[word] = [x for x in words if min(len(x), len(word)) >= 4 and one_letter_apart(x, word)]
        best = min(near[word], key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    want = {(x, forms[x], root(x), n, len(near[x]), words.get(forms[x])) for x, n in words.items()}
    assert {tuple(x) for x in found.collect()} == want
    assert sum(x[1] is not None and x[1] != x[2] for x in want) > 10


def test_vocabulary(spark):
    docs = spark.createDataFrame([(1, "Éclair éclair ÉCLAIR don't naïve"), (2, "Naïve, NAïVE; naïvE_x"), (3, None), (4, "")], "doc_id long, text string")
    assert {tuple(x) for x in vocabulary(written_words(docs), 5, 1).collect()} == {("Éclair", 2), ("éclair", 1), ("naïve", 4)}


def plain_clusters(rows, size, count, rounds, seed):
    kept = [(i, [math.floor(256 * v) for v in x]) for i, x in rows if x and len(x) == size and all(v is not None and math.isfinite(v) for v in x)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [x for _, x in order[:count]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda x: min((distance(x, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, x in kept:
            own[nearest(x)[1]].append(x)
        centroids = [[sum(v) // len(members) for v in zip(*members, strict=True)] if members else c for members, c in zip(own, centroids, strict=True)]
    last = [(i, *nearest(x)) for i, x in kept]
    inertia = lambda c: sum(d for _, d, own in last if own == c)
    name = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return {(i, c, d, inertia(c), sum(x[1] for x in last), name(c)) for i, d, c in last}


def test_clusters(spark):
    dice = random.Random(4)
    rows = [(i, [dice.choice([-1, 0, 1]) + dice.randrange(-40, 40) / 64 for _ in range(6)]) for i in range(300)]
    rows += [(900 + i, rows[7][1]) for i in range(5)]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 5), (1003, [None] + [1.0] * 5), (1004, [math.nan] * 6), (1005, [math.inf] + [0.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash"))
    found = clustered(vectors, size=6, count=7, rounds=3, seed=2)
    assert {tuple(x) for x in found.collect()} == plain_clusters(rows, 6, 7, 3, 2)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_lines(docs).isEmpty()
    assert grouped_variants(vocabulary(written_words(docs))).isEmpty()
    assert clustered(spark.createDataFrame([], "vec_id long, embedding array<float>"), 64, 40, 5).isEmpty()
