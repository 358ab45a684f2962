"""Best-two-fit packing of tokenized documents into fixed-length sequences.

Only lengths matter for packing, and there are at most ``capacity`` of them.
So Spark counts the pieces per length, one small plan is made from that
histogram, and every piece finds its place in the plan from its length and
its rank among the pieces of that length. The plan is global (as few
sequences as one packer would make of all documents) yet its size does not
depend on the number of documents.

The plan fills a sequence greedily, always with the longest piece that still
fits. If a gap is left, the smallest piece is exchanged for two waiting
pieces that fill the expanded gap more tightly. The same filling is repeated
for as long as the counts allow.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text import slices
from shoplens.llm.tokens import encoder, share_tokenizer
from shoplens.operators.base import durable

END_ID = 2  # closes every document


def _closest_pair(lengths: list[int], left: dict[int, int], room: int) -> tuple[int, int] | None:
    """The two waiting pieces with the largest sum within ``room``."""
    best, low, high = None, 0, bisect_right(lengths, room) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > room or (low == high and left[a] < 2):
            high -= 1
            continue
        if best is None or a + b > sum(best):
            best = (b, a)
            if a + b == room:
                break
        low += 1
    return best


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fillings as (how many sequences, lengths in them) that use up ``counts`` (length to pieces)."""
    counts = {length: n for length, n in counts.items() if n}
    lengths, plan = sorted(counts), []
    while lengths:
        left, filled, room = dict(counts), [], capacity
        while (at := bisect_right(lengths, room)) > 0:
            # The longest fitting length that still has a piece waiting.
            while at > 0 and not left[lengths[at - 1]]:
                at -= 1
            if not at:
                break
            length = lengths[at - 1]
            n = min(left[length], room // length)
            filled += [length] * n
            left[length] -= n
            room -= n * length
        if room and len(filled) > 1:
            smallest = filled[-1]
            waiting = [x for x in lengths if left[x]]
            pair = _closest_pair(waiting, left, room + smallest)
            if pair and sum(pair) > smallest:
                filled = [*filled[:-1], *pair]
        uses = Counter(filled)
        times = min(counts[length] // n for length, n in uses.items())
        plan.append((times, filled))
        for length, n in uses.items():
            counts[length] -= times * n
        lengths = [x for x in lengths if counts[x]]
    return plan


def _slots(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: ranks from there on fill sequence after sequence."""
    rows, ranks, sequence = [], Counter(), 0
    for times, filled in plan:
        offset = 0
        for length in filled:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def tokenized_pieces(
    docs: DataFrame, capacity: int, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Every document's tokens in pieces of at most ``capacity``; only the first piece of a cut one is shorter.

    ``task`` and ``nth`` number the pieces of one length within a task.
    """
    files = share_tokenizer(docs.sparkSession, tokenizer_dir)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(files.value), TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, 200):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*encode(text or ""), END_ID], "<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    if with_ids:
                        rows[-1] += (part.astype(np.int32),)
                    seen[len(part)] += 1
                    piece, start, end = piece + 1, end, end + capacity
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())]
    arrow = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, kinds + ", ids array<int>" * with_ids)


def pack_documents(
    docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``. A null or empty text is its end mark
    alone. Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (checksum of its
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in
    that sequence (pieces follow each other without gaps); with ``with_ids``
    also ``ids``. Repeated rows are packed each; an empty table gives none.
    """
    pieces = durable(tokenized_pieces(docs, capacity, tokenizer_dir, with_ids))
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most ``capacity`` rows come back, whatever the input.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("nth") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = slots[:, :2].copy().view([("length", np.int64), ("rank", np.int64)]).ravel()
        for batch in batches:
            if not batch.num_rows:
                continue
            wanted = np.empty(batch.num_rows, starts.dtype)
            wanted["length"], wanted["rank"] = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(starts, wanted, side="right") - 1
            sequence = slots[at, 2] + wanted["rank"] - slots[at, 1]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in kept] + [pa.array(sequence), pa.array(slots[at, 3])], [*kept, "sequence_id", "offset"]
            )

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return ranked.select(*kept, "rank").mapInArrow(place, kinds + ", sequence_id long, offset long")
