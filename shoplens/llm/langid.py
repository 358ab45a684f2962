"""Language identification by rank-order profiles.

A language's profile is its most frequent character n-grams in order. A
document is compared with every profile by the out-of-place distance: for
each of its own most frequent n-grams, how far its rank is from the rank in
the profile (or the most possible, if it is not there). The nearest profile
names the language.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text import slices

UNKNOWN = "und"
DEPTH = 300  # n-grams in a profile
_SHIFT = 21  # bits of a code point
_EDGE = 1  # stands for everything between words; a zero would make "a" and edge-"a" one number
_PIECE = 1 << 20  # characters counted at once, which bounds memory on very long texts


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Every code point's own number, or the edge if it is no letter."""
    every = range(sys.maxunicode + 1)
    letter = np.fromiter(map(str.isalpha, map(chr, every)), bool, len(every))
    return np.where(letter, np.arange(len(every), dtype=np.int64), _EDGE)


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with one edge between words."""
    codes = _letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    return codes[(codes > _EDGE) | np.append(True, codes[:-1] > _EDGE)]


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams of one to three letters and word edges, and how often each stands there."""
    codes = _letters(text)
    if len(codes) == 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, counts = [], []
    for at in range(0, len(codes), _PIECE):
        part = codes[max(0, at - 2) : at + _PIECE]
        new = min(at, 2)  # characters that the piece before has counted
        pairs = (part[:-1] << _SHIFT) | part[1:]
        triples = (pairs[:-1] << _SHIFT) | part[2:]
        all_grams = np.concatenate([part[new:][part[new:] > _EDGE], pairs[max(new - 1, 0) :], triples[part[1:-1] > _EDGE]])
        g, n = np.unique(all_grams, return_counts=True)
        grams.append(g), counts.append(n)
    if len(grams) == 1:
        return grams[0], counts[0]
    grams, back = np.unique(np.concatenate(grams), return_inverse=True)
    return grams, np.bincount(back, np.concatenate(counts)).astype(np.int64)


@dataclass
class RankProfiles:
    """Profiles of all languages in one sorted table of n-grams."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray  # (grams + 1, languages); depth where a profile lacks the n-gram
    depth: int

    @classmethod
    def of(cls, rows: list[tuple[str, int, int]], depth: int = DEPTH) -> RankProfiles:
        """From rows (language, n-gram, rank)."""
        languages = sorted({language for language, _, _ in rows})
        grams = np.array(sorted({gram for _, gram, _ in rows}), np.int64)
        ranks = np.full((len(grams) + 1, len(languages)), depth, np.int64)
        for language, gram, rank in rows:
            ranks[np.searchsorted(grams, gram), languages.index(language)] = rank
        return cls(languages, grams, ranks, depth)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its score: one minus its distance as a share of the largest possible."""
        grams, counts = ngrams(text) if text else (np.empty(0, np.int64),) * 2
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = np.lexsort((grams, -counts))[: self.depth]
        at = np.searchsorted(self.grams, grams[top])
        at[at == len(self.grams)] = 0
        at = np.where(self.grams[at] == grams[top], at, len(self.grams))
        own = np.arange(len(top))[:, None]
        away = np.where(self.ranks[at] < self.depth, np.abs(self.ranks[at] - own), self.depth).sum(axis=0)
        best = int(away.argmin())
        return self.languages[best], 1.0 - float(away[best]) / (self.depth * len(top))


def learn_profiles(docs: DataFrame, depth: int = DEPTH) -> RankProfiles:
    """Profiles from all rows with a ``lang``; texts are counted where they lie and only totals are moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = {}

        def flush():
            for language, counts in totals.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(counts)), pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                    ["lang", "gram", "n"],
                )
            totals.clear()

        for batch in slices(batches):
            by_language: dict[str, list[str]] = {}
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_language.setdefault(language, []).append(text)
            for language, texts in by_language.items():
                grams, n = ngrams("\n".join(texts))
                counts = totals.setdefault(language, Counter())
                for gram, times in zip(grams.tolist(), n.tolist()):
                    counts[gram] += times
            if sum(map(len, totals.values())) > 1_000_000:
                yield from flush()
        yield from flush()

    totals = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(
        count, "lang string, gram long, n long"
    ).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = totals.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < depth)
    return RankProfiles.of([(r["lang"], r["gram"], r["rank"]) for r in rows.collect()], depth)


def identify_language(docs: DataFrame, profiles: RankProfiles) -> DataFrame:
    """All columns of ``docs`` and the prediction: ``lang_pred`` and ``score`` (0 to 1).

    Only ``text`` is read for it. A text that is null or has no letter gets
    ``und`` and score 0; equal distances go to the first language by name.
    Columns already named ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [profiles.predict(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{columns}, lang_pred string, score double")
