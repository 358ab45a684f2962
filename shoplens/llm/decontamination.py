"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` consecutive words (a
shorter item is one window). A document that contains a window contains all
its words, so it contains the window's rarest one. Counting the benchmark's
words over all documents orders them by rarity, and only the rarest word of
each window, its prefix for full containment, is looked up in the documents.
Where it stands, the words before and after must leave room for the window
(length and position bounds), and then the whole window is compared.

The windows are sent to the tasks in blocks of bounded size. With several
blocks the documents are read once per block and the hits joined per row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import alnum_words, id_and_text, slices


def _frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` stands in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in slices(batches):
            for text in batch["body"].to_pylist():
                totals.update(filter(vocabulary.__contains__, alnum_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.binary()), pa.array(totals.values(), pa.int64())], ["word", "n"])

    rows = id_and_text(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


class WindowIndex:
    """The windows of one block of items, found by their rarest word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int, frequency: dict[bytes, int]):
        # word -> {(words before it, window length) -> {window -> items}}
        self.by_word: dict[bytes, dict[tuple[int, int], dict[tuple, set[str]]]] = {}
        for item, words in items:
            for at in range(max(1, len(words) - window + 1)):
                part = tuple(words[at : at + window])
                before = min(range(len(part)), key=lambda i: (frequency.get(part[i], 0), part[i], i))
                places = self.by_word.setdefault(part[before], {})
                places.setdefault((before, len(part)), {}).setdefault(part, set()).add(item)
        self.words = frozenset(self.by_word)

    def find(self, words: list[bytes]) -> tuple[list[int], list[str]]:
        """Positions of the words inside any window, and the items whose windows occur."""
        hit, items = set(), set()
        if not self.words.isdisjoint(words):
            for i, word in enumerate(words):
                for (before, length), windows in self.by_word.get(word, {}).items():
                    start = i - before
                    if start >= 0 and start + length <= len(words):
                        if owners := windows.get(tuple(words[start : start + length])):
                            hit.update(range(start, start + length))
                            items |= owners
        return sorted(hit), sorted(items - {None})


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 2_000_000) -> DataFrame:
    """All columns of ``docs`` and what each text shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window)
    and ``items`` (sorted ids, as strings, of items with occurring windows);
    columns of these names are replaced. Null texts have no words and
    items without words match nothing; an item without an id is found but not
    named; repeated items are one item, repeated rows each get their row.
    ``block_words`` bounds the benchmark words held by a task at once.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    sized = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("body"))
    n_bytes = sized.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = -(-n_bytes // (4 * block_words)) or 1
    found = [_hits_of_block(docs, sized, b, blocks, window) for b in range(blocks)]
    if blocks == 1:
        rows = found[0]
    else:
        rows = found[0]
        for more in found[1:]:
            more = more.select("_row", F.col("_hit").alias("_hit2"), F.col("items").alias("_items2"))
            rows = rows.join(more, "_row").withColumns({
                "_hit": F.array_union("_hit", "_hit2"), "items": F.array_sort(F.array_union("items", "_items2")),
            }).drop("_hit2", "_items2")
    return rows.select(*docs.columns, "n_words", F.size("_hit").cast("long").alias("n_hit"), "items")


def _hits_of_block(docs: DataFrame, benchmark: DataFrame, block: int, blocks: int, window: int) -> DataFrame:
    own = benchmark.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(blocks)) == block)
    items = [(r["item_id"], words) for r in own.collect() if (words := alnum_words(bytes(r["body"])))]
    vocabulary = frozenset(w for _, words in items for w in words)
    index = WindowIndex(items, window, _frequencies(docs, vocabulary) if items else {})
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [alnum_words(t) for t in batch["_body"].to_pylist()]
            hits, found = zip(*map(shared.value.find, texts)) if texts else ((), ())
            at = batch.schema.get_field_index("_body")
            new = [pa.array([len(t) for t in texts], pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))]
            batch = batch.remove_column(at)
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "n_words", "_hit", "items"])

    rows = docs.withColumns({"_row": F.monotonically_increasing_id(), "_body": F.col("text").cast("binary")})
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_body")
    return rows.mapInArrow(find, f"{columns}, n_words long, _hit array<int>, items array<string>")
