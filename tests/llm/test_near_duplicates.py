"""Fingerprints, covering masks and components against plain versions."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import simhash
from shoplens.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(ids, bits, radius):
    """The smallest id of every row's component, by comparing all pairs."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= radius:
                root[find(i)] = find(j)
    least = {}
    for i, doc in enumerate(ids):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return [least[find(i)] for i in range(len(ids))]


def test_groups_equal_a_comparison_of_all_pairs(docs, texts):
    prints = [plain_fingerprint(t) for t in texts]
    roots = plain_roots(range(len(texts)), prints, 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots))}


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_every_pair_within_the_radius_shares_a_bucket(radius):
    masks, draw = simhash.covering_masks(radius), random.Random(radius)
    assert len(masks) == (2 << radius) - 1
    for _ in range(3000):
        apart = sum(1 << b for b in draw.sample(range(64), radius))
        assert any(not m % (1 << 64) & apart for m in masks)


@pytest.mark.parametrize("most", [50_000, 7])
def test_hot_buckets_lose_no_link(spark, most):
    """A chain of near copies around one centre, so that some buckets exceed what one task searches."""
    draw, bits = random.Random(5), [0x0123456789ABCDEF]
    for _ in range(300):
        value = draw.choice(bits[-40:])
        for b in draw.sample(range(64), draw.choice([1, 2, 4, 5])):
            value ^= 1 << b
        bits.append(value)
    bits = sorted(set(bits + [draw.getrandbits(64) for _ in range(50)]))
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    rows = spark.createDataFrame([(b,) for b in signed], "bits long").repartition(3)
    roots = {r.node: r.root for r in connected_components(simhash.near_edges(rows, 4, most)).collect()}
    assert [roots.get(b, b) for b in signed] == plain_roots(signed, bits, 4)


def test_rows_without_ids_and_repeated_rows(spark, no_docs):
    rows = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "other words")], "doc_id long, text string")
    found = sorted(map(str, (r[0::2] for r in simhash.near_duplicates(rows).collect())))
    assert found == ["(4, 4)", "(4, 4)", "(None, 4)", "(None, None)"]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_long_chains_and_stars(spark):
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 60)] + [(7, 7), (1, 2)] + [(-5, 150)]
    draw.shuffle(edges)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: -5 for i in [-5, *range(100, 161)]}, **{i: 1 for i in range(1, 60)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).select(F.count("node")).first()[0] == 0


def test_linked_rows_needs_no_direct_link():
    groups = simhash.linked_rows(np.array([0, 0xF, 0xFF, 1 << 40 | 0xFFFF0000], np.uint64), 4)
    assert sorted(map(len, groups)) == [1, 3]
