"""Importance resampling: draw documents that look like a target collection.

Documents and targets are described by hashed counts of word n-grams. A
bucket that is more frequent in the target than in the documents gains; the
sum of a document's gains is its log importance weight, and adding Gumbel
noise turns the highest scores into a sample without replacement.

Words are handled in columns by Arrow kernels: lower-cased, split and flattened
to one list, and encoded by a dictionary. Shifted dictionary indices form
n-grams, so each distinct n-gram of a batch is hashed once, and the gains are
taken by index and summed per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.base import durable
from shoplens.operators.ordering import running_order

SEPARATORS = r"[^0-9a-z\x{80}-\x{10ffff}]+"  # after lower-casing
BATCH_BYTES = 4 << 20


def _parts(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Start and rows of parts of at most ``BATCH_BYTES`` of text, or of one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


def ngram_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of up to ``longest`` words, the row of each, and the number of words of each row."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=SEPARATORS)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)  # texts that start or end with a separator
    encoded = words.filter(filled).dictionary_encode()
    rows = rows.filter(filled).to_numpy().astype(np.int64)
    spelled = encoded.dictionary.cast(pa.binary()).to_pylist()
    word = encoded.indices.to_numpy().astype(np.int64)
    # The checksum of an n-gram goes on from that of the n-gram one word shorter.
    sums = np.fromiter((zlib.crc32(w) for w in spelled), np.int64, len(spelled))
    gram, found, owners = word, [sums[word] % buckets], [rows]
    for length in range(2, longest + 1):
        pairs = gram[:-1] * len(spelled) + word[length - 1 :]
        distinct, gram = np.unique(pairs, return_inverse=True)
        parts = zip((distinct // max(1, len(spelled))).tolist(), (distinct % max(1, len(spelled))).tolist())
        sums = np.fromiter((zlib.crc32(b" " + spelled[last], int(sums[first])) for first, last in parts), np.int64, len(distinct))
        inside = rows[: len(gram)] == rows[length - 1 :]  # not over the end of a text
        found.append(sums[gram[inside]] % buckets)
        owners.append(rows[: len(gram)][inside])
    return np.concatenate(found), np.concatenate(owners), np.bincount(rows, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """``bucket`` and ``count``: how many n-grams of all ``text`` fall into each bucket; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in _parts(batch["text"]):
                total += np.bincount(ngram_buckets(part, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "count"])

    return texts.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))


def bucket_gains(raw: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down.

    Takes two results of :func:`bucket_counts`, of at most ``buckets`` rows each, to where the job starts.
    """
    counts = np.zeros((2, buckets))
    for own, frame in zip(counts, (raw, target)):
        rows = frame.toPandas()
        own[rows["bucket"]] = rows["count"]
    (s, t), (s_all, t_all) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)))).astype(np.int64)


def gumbel_noise(doc_id: str = "doc_id", seed: int = 2024) -> Column:
    """Thousandths of Gumbel noise from a hash of the seed and the id, rounded down; a null id counts as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Rank the ``percent`` of ``docs`` drawn to resemble ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored. Features are all runs of 1 to ``longest`` words.
    Returns every document's ``doc_id``, ``n_features``, ``weight`` (sum of
    its gains), ``score`` (weight and noise) and ``rank``, from 1 by falling
    score and rising id, null where it is not drawn. Documents of fewer than
    ``least_words`` words are never drawn.

    Null and blank texts have no features and weight 0. Repeated rows are
    documents of their own, with ranks of their own. Without target texts all
    buckets are smoothed alike. Empty tables give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in _parts(batch["text"]):
                found, owners, words = ngram_buckets(part, longest, buckets)
                order = np.argsort(owners, kind="stable") if longest > 1 else slice(None)
                ends = np.cumsum(np.bincount(owners, minlength=len(part)))
                sums = np.concatenate([[0], np.cumsum(shared.value[found[order]])])
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(part)), pa.array(words), pa.array(ends - starts), pa.array(sums[ends] - sums[starts])],
                    ["doc_id", "words", "n_features", "weight"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, words long, n_features long, weight long")
    weighed = durable(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed=seed)))
    eligible = F.col("words") >= least_words
    ranked = running_order(weighed.where(eligible), [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")], position="rank", materialized=True)
    drawn = weighed.where(eligible).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    rest = weighed.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
