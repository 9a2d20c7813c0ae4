"""Corpus operators on small tables made up here, against plain versions."""

from __future__ import annotations

import contextlib
import math
import os
import random
import re
import tempfile
import time
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm import fingerprints, language_model, quality, toxicity, vector_duplicates
from storepulse.llm.components import components
from storepulse.llm.mixing import mix
from storepulse.llm.near_duplicates import near_duplicates, one_of_each
from storepulse.llm.packing import Encoder, best_fit, packed, tokenized
from storepulse.llm.repeated_passages import batches_by_range, whole_characters, window_runs, without_repeats
from storepulse.llm.text_arrays import hashed_words, text_slices
from storepulse.llm.urls import filter_urls
from storepulse.llm.vector_duplicates import near_duplicate_vectors
from storepulse.session import checkpoint_root

SCHEMA = "doc_id long, text string, source string, _within string"
WORDS = [a + b for a in ("ba", "co", "di", "fu", "gé") for b in ("lo", "mi", "nu", "ra", "st")]


def made_up_texts():
    """Random words, copies with edits, a passage that several texts share, repeated
    rows, a repeated id with another text, and null, empty and blank texts."""
    dice = random.Random(5)
    texts = [" ".join(dice.choices(WORDS, k=dice.choice([1, 2, 40, 90]))) for _ in range(40)]
    for i in range(0, 20, 2):
        words = texts[i].split()
        words[len(words) // 2] = "Edited"
        texts.append(" ".join(words))
    shared = "one passage of more than fifty bytes that stands in several texts, with an é"
    texts += [f"{x} {shared} {y}" for x, y in zip(texts[:5], texts[5:10], strict=True)]
    rows = [(i, x, f"s{i % 3}", "clash") for i, x in enumerate(texts)]
    rows += [rows[3], (4, "another text under a used id", None, None)]
    return rows + [(900, None, "s0", None), (901, "", "s1", None), (902, " \n\t ", "s2", None), (None, "no id at all", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    checkpoint_root(spark)
    return spark.createDataFrame(made_up_texts(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text, width):
    words = words_of(text)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def roots(n, links):
    root = list(range(n))
    for a, b in links:
        x, y = root[a], root[b]
        root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    sets = [shingle_set(r.text, 3) for r in rows]
    links = [
        (i, j) for i in range(len(rows)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    root = roots(len(rows), links)
    ids = {r: min((rows[i].doc_id for i in range(len(rows)) if root[i] == r and rows[i].doc_id is not None), default=None) for r in root}
    expected = Counter((r.doc_id, len(s), ids[root[i]]) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))
    found = near_duplicates(docs, width=3, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    # One row of each component, and every text without words.
    kept = one_of_each(docs, width=3, percent=85)
    assert kept.columns == docs.columns
    assert kept.count() == len({root[i] for i, s in enumerate(sets) if s}) + sum(not s for s in sets)


def test_components_of_a_long_chain_and_a_star(spark):
    checkpoint_root(spark)
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)}


def check_repeats(docs):
    rows = [(math.inf if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first: dict[bytes, float] = {}
    for doc, text in sorted(rows):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc)
    expected = Counter()
    for doc, text in rows:
        gone = {j for i in range(len(text) - 49) if first[text[i : i + 50]] < doc for j in range(i, i + 50)}
        expected[doc, len(text), len(gone), sum(j - 1 not in gone for j in gone), bytes(c for j, c in enumerate(text) if j not in gone)] += 1
    found = without_repeats(docs).collect()
    assert Counter((math.inf if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_repeated_passages_match_all_windows(docs):
    check_repeats(docs)


def test_repeated_passages_where_many_texts_share_an_id(spark):
    """Each text has the passage, cut short at random, at another place."""
    dice = random.Random(8)
    passage = " ".join(dice.choices(WORDS, k=30))
    texts = [" ".join(dice.choices(WORDS, k=dice.randint(0, 9))) + passage[dice.randint(0, 60) : dice.randint(90, 150)] for _ in range(700)]
    check_repeats(spark.createDataFrame([(dice.choice([1, 7, 7, 7, None]), x) for x in texts], "doc_id long, text string"))


def test_size_of_repeated_passages_index_over_many_ranges():
    """Entries take no more room where few of a document's go to the same range."""
    texts = np.random.default_rng(3).integers(97, 123, 2_000_000).astype(np.uint8)
    offsets = np.arange(0, len(texts) + 1, 4000)
    ids = np.arange(len(offsets) - 1) * 3 + 10**6
    few, many = (batches_by_range(window_runs(texts, offsets), ids, ids % 256, parts).nbytes for parts in (8, 200))
    assert many < 1.2 * few and many < 1.3 * len(texts)


def test_index_of_repeated_passages_is_gone_before_texts_are_read_again(spark):
    """The entries of the index don't stay on disk once they are compared."""
    def held():
        found = {}
        for x in Path(tempfile.gettempdir()).glob("blockmgr-*/*/shuffle_*.data"):
            with contextlib.suppress(FileNotFoundError):
                found[x] = x.stat().st_size
        return found

    letters = np.random.default_rng(4).integers(97, 123, (300, 4000)).astype(np.uint8)
    texts = spark.createDataFrame([(i, x.tobytes().decode()) for i, x in enumerate(letters)], "doc_id long, text string")
    before = held()
    found = without_repeats(texts)
    until = time.monotonic() + 20
    while (left := sum(size for x, size in held().items() if x not in before)) > 100_000 and time.monotonic() < until:
        time.sleep(0.2)
    assert left < 100_000
    assert found.where("n_bytes = 4000 and n_removed = 0").count() == 300


def test_packing_keeps_all_tokens_in_order(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = "Don't x'STOP … été,≠ <|endoftext|> a<b 12,5 km"
    docs = docs.union(docs.limit(1).select(F.lit(950), F.lit(odd), "source", "_within"))
    found = packed(tokenized(docs, path, length=64), tokens=64).collect()
    reference = Tokenizer.from_file(path)
    expected = Counter()
    for r in docs.collect():
        ids = [*reference.encode(r.text or "", add_special_tokens=False).ids, 0]
        for i in range(0, len(ids), 64):
            expected[r.doc_id, i // 64, i, tuple(ids[i : i + 64])] += 1
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    at: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 64 and len(at) <= sum(at.values()) / 64 * 1.1 + 1


def test_rests_of_cut_characters_go(spark):
    text = "aé€\ufffd😀 zß".encode()
    cuts = [text[:i] + text[j:] for i in range(len(text)) for j in range(i, len(text) + 1)]
    found = spark.createDataFrame([(i, bytearray(x)) for i, x in enumerate(cuts)], "i int, kept binary")
    got = {r.i: r.text for r in found.select("i", whole_characters(F.col("kept")).alias("text")).collect()}
    assert got == {i: x.decode("utf-8", "ignore") for i, x in enumerate(cuts)}


def test_pipeline_with_clashing_columns(spark, tmp_out):
    """All stages over documents whose further columns are named like those of the stages."""
    extra = {x: F.lit("own") for x in ("quality", "size", "_source", "_id", "_version", "_kept", "_doc", "_runs", "copies", "length", "ids", "row")}
    rows = [(i, f"{t} {i} \ufffd", s, len(t or "")) for i, (_, t, s, _) in enumerate(made_up_texts()[:45])] + [(900, None, None, None), (901, "", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").withColumns(extra)
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i in range(0, 40, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tmp_out)
        assert kept.columns == docs.columns and {r.size for r in kept.select("size").collect()} <= {"own"}
        assert all("\ufffd" in r.text for r in kept.where("text like '%Edited%'").collect())
    assert corpus_pipeline.run(spark, tmp_out).columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]


def test_tokens_of_mixed_scripts_and_marks():
    """Random strings of letters, digits, symbols and spaces from several scripts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    dice = random.Random(2)
    signs = "abzAZéÉßÄжЖ中あ09²½'<>|,.;:!?\"-_()[]{}/\\@#€”“…—–·×÷°\u0301\u200b\u3000😀ªºⅣ "
    texts = ["".join(dice.choices(signs, k=dice.choice([3, 6, 12]))) for _ in range(20_000)]
    raw = [x.encode() for x in texts]
    encoder = Encoder(path)
    ids, upto = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    own = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(upto[:-1], upto[1:], strict=True)] == [x.ids for x in own]


def test_pipeline_returns_the_tokens_of_its_sequences(spark, docs):
    found = corpus_pipeline.sequences(spark, docs, "").collect()
    assert len(found) >= docs.count() and all(len(r.ids) == 4 * r.length for r in found)


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, _ = best_fit(lengths, 100, 3, 5000.0, (1.0, 0.1, 0.1))
    for b in set(bins.tolist()):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and ((own**2).sum() <= 5000 or len(own) == 1)


def test_best_fit_opens_a_sequence_only_if_no_other_has_room():
    lengths = np.random.default_rng(2).integers(1, 40, 300)
    bins, _ = best_fit(lengths, 100, 4, 2000.0, (1.0, 0.1, 0.1))
    tokens, held, cost = np.zeros((3, 300))
    seen = 0
    for i in np.argsort(-lengths, kind="stable"):
        n, b = lengths[i], bins[i]
        if b == seen:
            assert not ((tokens + n <= 100) & (held < 4) & (cost + n * n <= 2000))[:seen].any()
            seen += 1
        tokens[b], held[b], cost[b] = tokens[b] + n, held[b] + 1, cost[b] + n * n


def test_mix_comes_near_its_targets(spark, none):
    rows = [(i, "w " * (1 + i % 7), [None, "a", "b", "c"][i % 4 if i % 3 else 1]) for i in range(3000)]
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5.0, 2.0, 1.0], total=1.5, passes=2).toPandas()
    assert len(found) == len(rows) and found.copies.max() <= 2
    by = found.assign(taken=found["size"] * found.copies).groupby("source", dropna=False).agg({"taken": "sum", "target": "max", "source_size": "max"})
    assert (abs(by.taken - by.target) <= 0.02 * by.target + 14).all() and (by.target <= 2 * by.source_size).all()
    assert by.target.sum() == pytest.approx(1.5 * found["size"].sum())
    assert mix(none, [1.0]).count() == 0


@pytest.mark.parametrize("block", [7, 2048])
def test_vectors_match_all_pairs(spark, monkeypatch, block):
    """Vectors of two lengths, with copies, in one block and in many."""
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    dice = np.random.default_rng(3)
    rows, expected = [], {}
    for low, size, spread in ((0, 8, 0.25), (100, 3, 0.2)):
        base = dice.normal(size=(60, size)).astype(np.float32)
        near = base[:20] + dice.normal(size=(20, size)).astype(np.float32) * spread
        x = np.concatenate([base, near, base[:5]])
        rows += [(low + i, v.tolist()) for i, v in enumerate(x)]
        x = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
        links = np.argwhere(x @ x.T >= 0.9).tolist()
        root = roots(85, links)
        expected |= {low + i: (sum(a == i != b for a, b in links), low + root[i]) for i in range(85)}
    rows += [(200, None), (201, [0.0] * 8), (202, [None, *[1.0] * 7]), (203, [math.nan, *[1.0] * 7]), (204, [math.inf] * 8), (205, []), (206, [1.0] * 5)]
    expected |= {i: (0, i) for i in range(200, 207)}
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected


def test_urls_take_the_longest_rule_and_mined_words(spark):
    checkpoint_root(spark)
    rows = [(i, f"http://a{i}.net/x/{i}?ad=1") for i in range(50)] + [(i, f"http://b{i}.org/y/{i}") for i in range(50, 100)]
    rows += [(100, "HTTP://Sub.Example.NET/en/1"), (101, "http://c.org/x/5?ad=1"), (102, None), (103, "no scheme"), (104, "http://net"), (105, "http://notexample.com/")]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string"), {"net/": "block", "example.net/en/": "allow"})
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.where("page_id = 0 or page_id >= 100").collect()}
    assert got == {
        0: ("a0.net", "/x/0", "net/", "block"), 100: ("sub.example.net", "/en/1", "example.net/en/", "allow"),
        101: ("c.org", "/x/5", None, "block"), 102: ("", "", None, "allow"), 103: ("", "", None, "allow"),
        104: ("net", "", None, "allow"), 105: ("notexample.com", "/", None, "allow"),
    }


def test_word_scores_and_context_tree(docs, none):
    training = docs.where("doc_id % 4 > 0")
    counts = Counter(w for r in training.collect() for w in [*words_of(r.text), None])
    total = sum(counts.values())
    rows = docs.where("doc_id is not null").collect()
    expected = Counter(
        (r.doc_id, len(words_of(r.text)) + 1, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*words_of(r.text), None]), 6)) for r in rows
    )
    found = language_model.score(docs, training).where("doc_id is not null").collect()
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found) and sum(r.score for r in found) > sum(8 * math.log10(0.5) * len(r.text or "") for r in rows)
    assert language_model.score(none, none).count() == 0


def test_coded_bytes_and_lookups():
    # Made-up texts of letters, white space, a zero byte and a letter of two bytes.
    dice = random.Random(8)
    texts = ["".join(dice.choices("aB \n\tzÄ\0", k=dice.choice([0, 0, 1, 2, 5, 30]))) for _ in range(500)]
    expected, sizes = [], []
    for text in texts:
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", text.encode().lower()) if w]
        coded = b"\n" * language_model.DEPTH + b"".join(w + b" " for w in words) + b"\n"
        expected += [int.from_bytes(coded[i : i + language_model.DEPTH + 1]) for i in range(len(coded) - language_model.DEPTH)]
        sizes.append(len(coded) - language_model.DEPTH)
    [(_, data, offsets)] = text_slices([pa.record_batch({"text": pa.array(texts)})])
    grams, coded = language_model.coded_bytes(data, offsets)
    assert grams.tolist() == expected and coded.tolist() == sizes

    keys = sorted(set(expected))
    known = language_model.Lookup(np.array(keys[::2]), np.arange(1.0, len(keys[::2]) + 1))
    assert known(np.array(keys, np.uint64)).tolist() == [0.0 if i % 2 else i / 2 + 1 for i in range(len(keys))]
    assert language_model.Lookup(np.zeros(0, np.int64), np.zeros(0))(grams).sum() == 0


def test_looked_up_values_return_in_few_rows(spark):
    """Texts are sorted together with the values looked up for them, so a row for each value would take most of the memory."""
    found = spark.range(0, 60_000, 1, 2).selectExpr("shiftleft(id % 3, 32) AS chunk", "CAST(id % 2 AS int) AS kind", "id * 123456789012 AS value", "id / 7 AS gain")
    rows = language_model.packed(found).toArrow().combine_chunks()
    assert rows.num_rows == 2 * 6
    keys, numbers = (rows[name].chunk(0) for name in ("keys", "numbers"))
    got = []
    for i, (chunk, kind) in enumerate(zip(rows["chunk"].to_pylist(), rows["kind"].to_pylist(), strict=True)):
        own = language_model.unpacked(keys.slice(i, 1), np.int64), language_model.unpacked(numbers.slice(i, 1), np.float64)
        got += [(chunk, kind, *x) for x in zip(*(x.tolist() for x in own), strict=True)]
    assert sorted(got) == sorted(map(tuple, found.collect()))


def test_time_of_coding_and_looking_up_bytes():
    """Both are done for each byte of every text, so they may take little more time than hashing its words, or
    than half of a binary search."""
    def seconds(job):
        took = []
        for _ in range(5):
            start = time.process_time()
            job()
            took.append(time.process_time() - start)
        return min(took)

    dice = np.random.default_rng(8)
    data = dice.choice(np.frombuffer(b"etaoin shrdlu cmfwyp", np.uint8), 1 << 21)
    offsets = np.arange(0, len(data) + 1, 2048)
    assert seconds(lambda: language_model.coded_bytes(data, offsets)) < 1.6 * seconds(lambda: hashed_words(data, offsets))
    grams = language_model.coded_bytes(data, offsets)[0]
    keys = np.sort(np.unique(grams))
    known = language_model.Lookup(keys, np.ones(len(keys)))
    assert seconds(lambda: known(grams)) < 0.5 * seconds(lambda: np.searchsorted(keys, grams))


def test_memory_of_context_trees():
    """Weighing the contexts of a byte takes less than 300 bytes at once, though it has eight decisions."""
    letters = np.random.default_rng(6).integers(97, 123, (100_000, 6))
    grams = np.unique(letters @ (1 << np.arange(0, 48, 8)))
    n = np.ones(len(grams), np.int64)
    nodes = np.unique(np.concatenate([sums[0] for sums in language_model.branch_sums(grams, n)]))
    above = (np.full(len(nodes), 0.5), np.zeros(len(nodes)), np.ones(len(nodes)))
    tracemalloc.start()
    gains = language_model.branch_gains(grams, n, nodes, above)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 * len(grams) and (gains < 0).all()


def test_rare_contexts_count_in_a_large_training_text(spark):
    # Made-up texts: five million bytes of common words, and a sentence that stands there three times.
    common = spark.range(2500).select(F.col("id").alias("doc_id"), F.expr("repeat('lorem ipsum dolor sit ', 90)").alias("text"))
    rare = spark.createDataFrame([(9000 + i, "quick zebras jump over wavy kegs by the fjord") for i in range(3)], "doc_id long, text string")
    found = language_model.score(rare, common.union(rare)).collect()
    assert len(found) == 3 and all(r.bits_per_byte < 3 for r in found)


def test_classifiers_tell_held_out_texts(spark, docs, none):
    dice = random.Random(9)
    # Made-up texts: a third shouts, and another third holds one of two insults.
    def text(i):
        words = dice.choices(WORDS, k=30)
        return " ".join(w.upper() + "!!" for w in words) if i % 3 == 0 else " ".join([*words, dice.choice(["oaf", "twit"])] if i % 3 == 1 else words)

    made = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(5000, None), (5001, "")], "doc_id long, text string").cache()
    labels = made.where("doc_id < 450").select("doc_id", (F.col("doc_id") % 3 == 1).cast("int").alias("toxic"), (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    good = quality.score(made, quality.fit(made, labels.where("quality = 1"), labels)).where("doc_id between 450 and 899")
    assert good.where((F.col("quality") >= 0.5) == (F.col("doc_id") % 3 > 0)).count() > 430
    bad = toxicity.score(made, toxicity.fit(made, labels))
    assert bad.where("doc_id between 450 and 899").where((F.col("toxicity") >= 0.5) == (F.col("doc_id") % 3 == 1)).count() > 440
    assert bad.where("toxicity < 0 or toxicity > 1 or toxicity is null").count() == 0
    assert quality.score(docs, quality.fit(none, none, none)).count() == docs.count()


def test_a_copy_of_a_toxic_example_with_a_rare_insult_finds_it(spark):
    # Made-up texts: each toxic example has an insult of its own.
    name = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    rows = [(i, f"{WORDS[i % 25]} {WORDS[i // 25 % 25]} " + (f"insult{name(i)}" if i % 2 else "")) for i in range(200)]
    made = spark.createDataFrame([*rows, (999, rows[57][1])], "doc_id long, text string")
    labels = made.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    found = toxicity.score(made, toxicity.fit(made, labels)).where("doc_id = 999").first()
    assert found.evidence[0] == 57


def test_fingerprints_estimate_and_merge(docs):
    found = fingerprints.fingerprints(docs, {"text": "print"}, k=64).collect()
    assert all((r.print == "") == (not words_of(r.text)) for r in found)
    a, b = (fingerprints.encode(next(fingerprints.sketches(fingerprints.pa.array([" ".join(map(str, x))]), 256))) for x in (range(48000, 51000), range(49000, 52000)))
    assert fingerprints.resemblance(a, b, 256) == pytest.approx(0.5, abs=0.12)
    assert fingerprints.containment(a, b, 256) == pytest.approx(2 / 3, abs=0.15)
    assert fingerprints.distinct_shingles(fingerprints.merge(a, b, 256), 256) == pytest.approx(4000, rel=0.25)
    ordered = fingerprints.with_next_text(docs.where("doc_id is not null"), rows_per_range=10).orderBy("doc_id", "text").collect()
    assert [r.next_text for r in ordered] == [r.text for r in ordered[1:]] + [ordered[0].text]
