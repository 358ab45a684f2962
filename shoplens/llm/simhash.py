"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint of its word shingles; documents link
when their fingerprints differ in at most ``radius`` bits. Tables of bit
masks find all such pairs: each bit gets a vector of ``radius`` + 1 bits, and
the mask of table v keeps the bits whose vector has an odd overlap with v.
For any ``radius`` differing bits some v overlaps evenly with all their
vectors (fewer equations than unknowns), so that pair agrees under the mask
of table v: no pair within the radius is missed, whatever the data.

Rows of one bucket are linked by search from row to row, so a bucket yields
at most one edge per row, never all its pairs. A bucket too large for one
task is cut into blocks, and each pair of blocks is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.text import id_and_text, slices, spaced_words
from shoplens.operators.base import durable

BITS = 64
SEED = 42
_CHUNK = 1 << 16  # shingles counted at once, which bounds memory on very long texts


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes; no words give 0."""
    words = spaced_words(text)
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, shingle) for t in batch["body"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(hashed, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """The signed 64-bit masks of all 2^(radius + 1) - 1 tables."""
    vectors = [1 + i % ((2 << radius) - 1) for i in range(BITS)]  # spread evenly; never zero
    masks = [sum(((vector & v).bit_count() & 1) << i for i, vector in enumerate(vectors)) for v in range(1, 2 << radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def linked_rows(bits: np.ndarray, radius: int) -> list[np.ndarray]:
    """Groups of row numbers connected by steps of at most ``radius`` differing bits."""
    left, groups = np.arange(len(bits)), []
    while len(left):
        group, todo, left = [left[:1]], [left[0]], left[1:]
        while todo and len(left):
            near = np.bitwise_count(bits[left] ^ bits[todo.pop()]) <= radius
            if near.any():
                group.append(left[near])
                todo.extend(group[-1])
                left = left[~near]
        groups.append(np.concatenate(group))
    return groups


def _bucket_edges(rows: DataFrame, key: list[str], radius: int, most: int | None) -> DataFrame:
    """Search the buckets of ``key`` for edges (``part`` null); rows of buckets over ``most`` come back with a ``part``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a, b, table=None, masked=None, part=None):
            n = len(a)
            full = lambda x, kind: pa.nulls(n, kind) if x is None else pa.array(np.full(n, x), kind)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), full(table, pa.int32()), full(masked, pa.int64()), full(part, pa.int64())],
                ["a", "b", "table", "masked", "part"],
            )

        def runs(keys, bits, last):
            """Edges of all complete buckets; where the last, perhaps incomplete one starts."""
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(keys))
            if not last:
                starts, ends = starts[:-1], ends[:-1]
            a, b = [], []
            pairs = starts[ends - starts == 2]
            near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= radius]
            a.append(bits[near]), b.append(bits[near + 1])
            for i in np.flatnonzero(ends - starts > 2):
                own = bits[starts[i] : ends[i]]
                for group in linked_rows(own, radius):
                    if len(group) > 1:
                        a.append(own[group[1:]]), b.append(np.full(len(group) - 1, own[group[0]]))
            return np.concatenate(a), np.concatenate(b), 0 if last else (cuts[-1] if len(cuts) else 0)

        keys, bits, parts = np.empty((0, len(key)), np.int64), np.empty(0, np.uint64), 0
        for batch in batches:
            keys = np.concatenate([keys, np.stack([batch[c].to_numpy().astype(np.int64) for c in key], axis=1)])
            bits = np.concatenate([bits, batch["bits"].to_numpy().view(np.uint64)])
            if not len(bits):
                continue
            a, b, rest = runs(keys, bits, False)
            if len(a):
                yield out(a, b)
            if rest:
                if parts:  # the rest of a large bucket, up to where it ends
                    end = int(np.flatnonzero((keys != keys[0]).any(axis=1))[0])
                    yield out(bits[:end], bits[:end], *keys[0], parts)
                    parts = 0
                keys, bits = keys[rest:], bits[rest:]
            if most and len(bits) > most:
                yield out(bits, bits, *keys[0], parts)
                # One row stays to recognize the bucket; rows may repeat across parts.
                keys, bits, parts = keys[:1], bits[:1], parts + 1
        if len(bits):
            if parts:
                yield out(bits, bits, *keys[0], parts)
            else:
                a, b, _ = runs(keys, bits, True)
                yield out(a, b)

    return rows.mapInArrow(search, "a long, b long, table int, masked long, part long")


def near_edges(prints: DataFrame, radius: int, most: int = 50_000) -> DataFrame:
    """Edges that connect all distinct ``bits`` within ``radius`` of each other, directly or over others."""
    tables = [F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("masked")) for i, m in enumerate(covering_masks(radius))]
    rows = prints.select("bits", F.explode(F.array(*tables)).alias("t")).select("bits", "t.table", "t.masked")
    rows = rows.repartition("table", "masked").sortWithinPartitions("table", "masked")
    found = durable(_bucket_edges(rows, ["table", "masked"], radius, most))
    edges, large = found.where("part is null").select("a", "b"), found.where("part is not null")
    if large.isEmpty():
        return edges
    parts = large.groupBy("table", "masked").agg(F.max("part").alias("last"))
    both = large.join(parts, ["table", "masked"]).select(
        F.col("a").alias("bits"), "table", "masked", "part", F.explode(F.sequence(F.lit(0), "last")).alias("other")
    )
    both = both.select("bits", "table", "masked", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    key = ["table", "masked", "low", "high"]
    rows = both.distinct().repartition(*key).sortWithinPartitions(*key)
    return edges.union(_bucket_edges(rows, key, radius, None).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, most: int = 50_000) -> DataFrame:
    """Groups of near-duplicate documents.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached over links of at most ``radius``
    differing bits (null if no row of the group has an id). Null, empty and
    blank texts share the fingerprint zero and are linked like any other.
    ``most`` is the number of rows of a bucket that one task searches; larger
    buckets are searched in blocks, with the same result.
    """
    prints = durable(fingerprints(docs, shingle))
    distinct = durable(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_edges(distinct, radius, most))
    grouped = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    heads = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(heads, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
