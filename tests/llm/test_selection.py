"""Source mixing, importance resampling and whitening against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import mixing, resampling, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
NO_QUALITY = "doc_id long, quality double"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def filled_targets(sizes, weights, epochs=3):
    """Raise all targets by weight; whoever is full drops out and the rest goes on."""
    targets, left = {}, {s: Fraction(w) for s, w in weights.items()}
    budget = Fraction(sum(sizes.values()))
    while left:
        level = budget / sum(left.values())
        full = [s for s in left if left[s] * level > epochs * sizes[s]]
        if not full:
            return targets | {s: w * level for s, w in left.items()}
        for s in full:
            targets[s] = Fraction(epochs * sizes[s])
            budget -= targets[s]
            del left[s]
    return targets


@pytest.fixture(scope="module")
def sourced(spark, docs):
    """Ten sources of very different sizes, one null, with repeated rows and repeated ids."""
    source = F.when(F.col("doc_id") % 11 == 10, F.lit(None)).otherwise(F.concat(F.lit("s"), F.floor(F.sqrt("doc_id")).cast("string")))
    sourced = docs.withColumn("source", source)
    return sourced.union(sourced.where("doc_id % 7 = 3")).union(sourced.withColumn("doc_id", F.lit(None).cast("long")))


def test_mix_meets_every_target(spark, sourced, monkeypatch):
    quality = spark.createDataFrame([(1, 1.0), (20, 2.0), (20, 4.0), (21, None), (None, 3.0), (22, -1.0)], NO_QUALITY)
    weights = mixing.cycled_weights(sourced, (5, 2, 1))
    rows = mixing.mix_sources(sourced, weights, quality).collect()
    texts = [(r.doc_id, r.source, len(SPACED.findall(r.text or ""))) for r in sourced.collect()]
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, n) for i, _, n in texts)
    sizes = Counter()
    for _, source, n in texts:
        sizes[source] += n
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = filled_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    taken = defaultdict(int)
    for r in rows:
        assert r.taken <= 3 * r.size and (r.taken == 0 or r.taken % r.size == 0)
        taken[r.source_size, round(r.target, 3)] += r.taken
    assert set(taken) == {(sizes[s], round(float(targets[s]), 3)) for s in order}
    largest = max(n for _, _, n in texts)
    for (_, target), words in taken.items():
        assert abs(words - target) <= largest / 2
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    again = mixing.mix_sources(sourced.repartition(3), weights, quality).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


def test_mix_prefers_quality_and_takes_whole_epochs_first(spark):
    rows = [(i, "a" if i < 4000 else "b", "one two three") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    quality = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("quality"))
    taken = {r.doc_id: r.taken // 3 for r in mixing.mix_sources(docs, weights, quality).collect()}
    # Of a total of 5000 documents each source gets 2500: "b" (1000) two epochs and a half.
    assert abs(sum(taken[i] for i in range(4000)) - 2500) <= 1 and abs(sum(taken[i] for i in range(4000, 5000)) - 2500) <= 1
    assert {taken[i] for i in range(4000, 5000)} == {2, 3}
    good, bad = (sum(taken[i] for i in range(start, 4000, 2)) for start in (0, 1))
    # Keys below t are drawn, 1 - exp(-4t) of the good and 1 - exp(-t) of the bad: for 5/8 of all, 0.91 and 0.45 at most.
    assert good / 2000 > 0.8 and bad / 2000 < 0.48


def test_mix_of_odd_tables(spark, no_docs):
    none = spark.createDataFrame([], NO_QUALITY)
    assert mixing.mix_sources(no_docs, mixing.cycled_weights(no_docs, (5, 2, 1)), none).count() == 0
    blank = spark.createDataFrame([(1, "a", None), (2, "a", " "), (3, None, "")], "doc_id long, source string, text string")
    rows = mixing.mix_sources(blank, mixing.cycled_weights(blank, (5, 2, 1)), none).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 3
    some = spark.createDataFrame([(1, "a", "x y"), (2, "b", "z")], "doc_id long, source string, text string")
    rows = mixing.mix_sources(some, spark.createDataFrame([("a", 1.0)], "source string, weight double"), none).collect()
    assert {(r.doc_id, r.target, r.taken) for r in rows} == {(1, 3.0, 2), (2, 0.0, 0)}


def plain_resample(docs, target, percent, longest, buckets, least_words):
    def grams(text):
        words = WORD.findall(lowered(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in runs]

    own = [(i, *grams(t)) for i, t in docs]
    s, t = Counter(b for *_, g in own for b in g), Counter(b for text in target for b in grams(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))

    rows = []
    for i, words, g in own:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, g))
        rows.append([i, len(g), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    eligible = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(eligible[: percent * len(eligible) // 100], 1):
        r[4] = rank
    return {tuple(r[:5]) for r in rows}


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 500)])
def test_resampling_equals_a_plain_version(spark, docs, texts, longest, buckets):
    target = [texts[6], None, "", "Zwei drei", texts[9], "K Ünï"]
    rows = resampling.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, buckets=buckets, least_words=5
    )
    assert {tuple(r) for r in rows.collect()} == plain_resample(list(enumerate(texts)), target, 30, longest, buckets, 5)


def test_resampling_cuts_batches_by_size(texts, monkeypatch):
    whole = resampling.ngram_buckets(pa.array(texts), 2, 1000)
    monkeypatch.setattr(resampling, "BATCH_BYTES", 2000)
    parts = [(start, len(part), *resampling.ngram_buckets(part, 2, 1000)) for start, part in resampling._parts(pa.array(texts))]
    assert len(parts) > 5 and sum(n for _, n, *_ in parts) == len(texts)
    cut = Counter((start + row, bucket) for start, _, found, rows, _ in parts for row, bucket in zip(rows.tolist(), found.tolist()))
    assert cut == Counter(zip(whole[1].tolist(), whole[0].tolist()))


def test_resampling_of_odd_tables(spark, no_docs):
    assert resampling.resample(no_docs, no_docs).count() == 0
    twice = spark.createDataFrame([(1, "word " * 30)] * 20 + [(None, "word " * 30)], "doc_id long, text string")
    rows = resampling.resample(twice, no_docs).collect()
    assert len(rows) == 21 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2] and len({r.weight for r in rows}) == 1


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    values = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) / 4
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows += [(1000 + i, rows[i % 3][1], "x") for i in range(100)]
    rows += [(2000, None, "x"), (2001, [None] * 6, "x"), (2002, [float("nan")] * 6, "x"), (2003, [float("inf")] + [0.0] * 5, "x"), (2004, [], "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(5)


def test_whitening_equals_a_plain_version(vectors):
    sound = {r.vec_id: r.embedding for r in vectors.where("vec_id < 2000").collect()}
    x = {i: tuple(math.floor(64 * c) + 1_000_000 for c in v) for i, v in sound.items()}
    fit = np.array(sorted(set(x.values())), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums).astype(float) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    rows = whitening.whiten(vectors, components=4).collect()
    assert Counter(r.vec_id for r in rows) == dict.fromkeys(x, 4)
    white = {(r.vec_id, r.component): r.whitened for r in rows}
    for component in range(1, 5):
        plain = {i: (np.array(v) - (sums / n).astype(float)) @ axes[:, -component] / values[-component] ** 0.5 for i, v in x.items()}
        sign = 1 if plain[0] * white[0, component] > 0 else -1
        assert all(abs(sign * plain[i] - white[i, component]) < 1e-6 for i in x)
    for r in rows:
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_polarised_variances_are_exact_whatever_the_size():
    draw = np.random.default_rng(1)
    for spread in (50, 1 << 40):
        x = draw.integers(-spread, spread, (40, 5))
        n, sums = len(x), [sum(c) for c in x.T.tolist()]
        centre = [s // n for s in sums]
        fit = whitening.Fit(n, np.array(centre), np.array([s - n * c for s, c in zip(sums, centre)]))
        found = whitening.covariance(whitening._pair_squares(fit.centred(x)), fit)
        exact = [[float(sum((Fraction(p) - Fraction(sums[a], n)) * (Fraction(q) - Fraction(sums[b], n)) for p, q in zip(x.T[a].tolist(), x.T[b].tolist())) / n) for b in range(5)] for a in range(5)]
        assert np.array_equal(found, exact)


def test_whitening_of_odd_tables(spark, vectors):
    assert whitening.whiten(vectors.where("vec_id >= 2000")).count() == 0
    assert whitening.whiten(vectors.where("vec_id < 0")).count() == 0
    same = spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 1.0]), (3, [1.0]), (4, [2.0])], "vec_id long, embedding array<double>")
    rows = {(r.vec_id, r.component): (r.n, r.deviation, r.whitened) for r in whitening.whiten(same).collect()}
    assert rows[1, 1] == rows[None, 2] == (1, 0, None)
    assert abs(abs(rows[3, 1][2]) - 1) < 1e-12 and rows[3, 1][0] == 2 and len(rows) == 6
