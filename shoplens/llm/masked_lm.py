"""Document scores by masked pseudo-likelihood.

A small window network predicts each word from the words on both sides of
it: the embeddings of its neighbours pass a hidden layer, a softmax chooses a
group and a second one a place within the group. The sum of the
log-probabilities of all words given their neighbours is the document's
pseudo-log-likelihood.

Frequent words have a place of their own. All others share one place per word
ending, and each takes as much of its probability as it takes of the words
there in all documents. So every word of the corpus counts by itself, while the
network keeps its size. The tasks know a bounded number of words by heart;
what rarer ones add to a document's score comes from a join with the table of
counts.

Every task trains on its own documents, and the tasks' weights are averaged in
a few rounds, each row of weights by how often the task used it. Tasks send
only the rows they used, as changes rounded to 16 bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import all_alnum_words, id_and_text, slices
from shoplens.operators.base import durable

SIDE = 2  # neighbours on each side
BATCH = 4096  # the most words in a training step
CACHED = 2048  # words computed at once, so that their values stay in a core's cache
FIRST = 256  # words in a task's first training steps, which grow with what it has seen
BLOCK = 128  # rows of weights that are sent and averaged together
SEED = 42  # of Spark's xxhash64


@dataclass
class Vocabulary:
    """Numbers of words: 0 for the text's edge, then places in the network by falling count.

    ``numbers`` and ``shares`` hold one entry per known word, then one per ending for the words not known.
    """

    words: dict[bytes, int]  # known words and their entries
    numbers: np.ndarray
    shares: np.ndarray  # log of the entry's part of its place; for words not known their log count comes on top
    counts: np.ndarray  # per number from 1 on

    def entries(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Of every word its entry and, if it is not known, its hash; else 0. Equal words are looked up once."""
        coded = words.dictionary_encode()
        own = coded.dictionary.to_pylist()
        out, hashes = np.array(list(map(self.words.get, own, repeat(-1))), np.int64), np.zeros(len(own), np.uint64)
        rare = np.flatnonzero(out < 0)
        unknown = [own[i] for i in rare]
        out[rare] = [len(self.words) + _ending(w, len(self.numbers) - len(self.words)) for w in unknown]
        hashes[rare] = [xxhash.xxh64_intdigest(w, SEED) for w in unknown]
        places = coded.indices.to_numpy()
        return out[places], hashes.view(np.int64)[places]


def _ending(word: bytes, endings: int) -> int:
    return zlib.crc32(word[-2:]) % endings


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all documents, counted before anything is moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _ = all_alnum_words(batch["body"])
            yield pa.RecordBatch.from_arrays(words.value_counts().flatten(), ["word", "n"])

    return id_and_text(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def known_words(counts: DataFrame, most: int) -> Column:
    """Which words the tasks know: the most frequent ones, ``most`` at most. Words of similar count go together."""
    size = F.floor(16 * F.log2("n"))
    least, total = 1 << 20, 0
    for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect():
        total += row.words
        if total > most:
            break
        least = row.size
    return size >= least


def learn_vocabulary(counts: DataFrame, known: Column, places: int, endings: int) -> Vocabulary:
    """Places in the network for the most frequent ``known`` words and for the endings of all others."""
    top = counts.where(known).orderBy(F.desc("n"), "word").toArrow()
    last = F.expr("substring(word, greatest(octet_length(word) - 1, 1), 2)")
    totals = np.zeros(endings)
    for ending, n in counts.groupBy((F.crc32(last) % endings).alias("ending")).agg(F.sum("n")).collect():
        totals[ending] = n
    words, n = top["word"].to_pylist(), top["n"].to_numpy().astype(float)
    own = min(places - endings, len(words))
    ending = np.array([_ending(w, endings) for w in words], np.int64)
    totals -= np.bincount(ending[:own], n[:own], endings)
    counts_by_place = np.concatenate([n[:own], totals, np.zeros(places - endings - own)])
    order = np.argsort(-counts_by_place, kind="stable")
    numbers = np.empty(places, number_type(places))
    numbers[order] = np.arange(1, places + 1)
    logs, shared = np.log(np.maximum(totals, 1)), numbers[own : own + endings]
    return Vocabulary(
        dict(zip(words, range(len(words)))),
        np.concatenate([numbers[:own], shared[ending[own:]], shared]),
        np.concatenate([np.zeros(own), np.log(n[own:]) - logs[ending[own:]], -logs]),
        counts_by_place[order],
    )


def number_type(places: int) -> np.dtype:
    """The smallest type for the text's edge and all places, in which texts are kept."""
    return np.min_scalar_type(places)


def number_words(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Every document as the numbers of its words, so that texts are cut and looked up only once.

    ``known`` is the sum of the shares of its words and ``unknown`` the hashes of those that are not known.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary.value
        for batch in slices(batches):
            words, lengths = all_alnum_words(batch["body"])
            entries, hashes = own.entries(words)
            text = np.repeat(np.arange(len(lengths)), lengths)
            rare = np.flatnonzero(entries >= len(own.words))
            ends = pa.array(np.append(0, np.cumsum(lengths * own.numbers.itemsize)), pa.int32())
            numbers = pa.Array.from_buffers(pa.binary(), len(lengths), [None, ends.buffers()[1], pa.py_buffer(own.numbers[entries])])
            known = pa.array(np.bincount(text, own.shares[entries], len(lengths)))
            upto = pa.array(np.append(0, np.cumsum(np.bincount(text[rare], minlength=len(lengths)))), pa.int32())
            unknown = pa.ListArray.from_arrays(upto, pa.array(hashes[rare]))
            columns = [batch["row"], batch["doc_id"], numbers, known, unknown]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "numbers", "known", "unknown"])

    rows = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    return rows.mapInArrow(number, "row long, doc_id long, numbers binary, known double, unknown array<long>")


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])


def _log_softmax(z: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen column of every row, and each row's total; ``z`` becomes its parts of them."""
    if max(z.max(), -z.min()) > 80:  # beyond this, exponentials leave the range of float32
        z -= z.max(axis=1, keepdims=True)
    own = z[np.arange(len(chosen)), chosen]
    np.exp(z, out=z)
    total = z @ np.ones(z.shape[1], z.dtype)
    return own - np.log(total), total


def _misses(z: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """How far the probabilities of all columns are from the chosen column of every row; takes the place of ``z``."""
    _, total = _log_softmax(z, chosen)
    z *= (1 / total)[:, None]
    z[np.arange(len(chosen)), chosen] -= 1
    return z


@dataclass
class WindowNetwork:
    """Embeddings of the neighbours, one hidden layer, and a softmax over groups and one over each group's places."""

    embed: np.ndarray  # (1 + places, dim)
    inner: np.ndarray  # (2 * SIDE * dim, hidden)
    groups: np.ndarray  # (groups, hidden + 1); the last column is the group's own tendency
    places: np.ndarray  # (places, hidden + 1)

    @classmethod
    def start(cls, counts: np.ndarray, groups: int, dim: int = 16, hidden: int = 32, seed: int = 7) -> WindowNetwork:
        """A network that predicts every place by its count alone."""
        draw = np.random.default_rng(seed)
        embed = draw.normal(0, 0.3, (1 + len(counts), dim)).astype(np.float32)
        inner = draw.normal(0, (2 * SIDE * dim) ** -0.5, (2 * SIDE * dim, hidden)).astype(np.float32)
        tendencies = [np.log(np.maximum(c, 1e-6)) for c in (counts.reshape(groups, -1).sum(axis=1), counts)]
        return cls(embed, inner, *(np.append(np.zeros((len(t), hidden)), t[:, None], axis=1).astype(np.float32) for t in tendencies))

    def arrays(self) -> list[np.ndarray]:
        return [self.embed, self.inner, self.groups, self.places]

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and hidden values, the last of which is always one."""
        x = self.embed.take(around, axis=0).reshape(len(around), -1)
        h = np.ones((len(x), self.groups.shape[1]), np.float32)
        np.tanh(x @ self.inner, out=h[:, :-1])
        return x, h

    def _within(self, h: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
        """The outputs of each word's group, and the words and rows of weights of each group.

        ``places`` are sorted.
        """
        each = len(self.places) // len(self.groups)
        group = places // each
        starts = _runs(group).tolist()
        parts = [(slice(a, b), slice(g * each, (g + 1) * each)) for a, b, g in zip(starts, [*starts[1:], len(group)], group[starts].tolist())]
        out = np.empty((len(places), each), np.float32)
        for words, rows in parts:
            np.matmul(h[words], self.places[rows].T, out=out[words])
        return out, parts

    def log_probabilities(self, around: np.ndarray, middle: np.ndarray) -> np.ndarray:
        """Of the numbers in the middle, given their neighbours."""
        order, each = np.argsort(middle, kind="stable"), len(self.places) // len(self.groups)
        out = np.empty(len(middle), np.float32)
        for at in range(0, len(order), CACHED):
            words = order[at : at + CACHED]
            _, h = self.hidden(around[words])
            places = middle[words] - 1
            logs, _ = _log_softmax(h @ self.groups.T, places // each)
            out[words] = logs + _log_softmax(self._within(h, places)[0], places % each)[0]
        return out

    def _slopes(self, around: np.ndarray, places: np.ndarray, slopes: list[np.ndarray]) -> np.ndarray:
        """The slopes of the words' inputs. Those of ``inner``, ``groups`` and ``places`` are added to ``slopes``."""
        each = len(self.places) // len(self.groups)
        x, h = self.hidden(around)
        misses = _misses(h @ self.groups.T, places // each)
        dh = misses @ self.groups
        slopes[1] += misses.T @ h
        outputs, parts = self._within(h, places)
        misses = _misses(outputs, places % each)
        for words, rows in parts:
            dh[words] += misses[words] @ self.places[rows]
            slopes[2][rows] += misses[words].T @ h[words]
        dh = dh[:, :-1] * (1 - np.square(h[:, :-1]))
        slopes[0] += x.T @ dh
        return dh @ self.inner.T

    def step(self, around: np.ndarray, middle: np.ndarray, seen: list[np.ndarray], uses: list[np.ndarray], rate: float) -> None:
        """One step of AdaGrad, with one rate per row of weights, on a block of words."""

        def move(i: int, rows, slope: np.ndarray, n) -> None:
            past = seen[i][rows] + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
            seen[i][rows] = past
            slope *= (rate / np.sqrt(past))[:, None]
            self.arrays()[i][rows] -= slope
            uses[i][rows] += n

        order, each = np.argsort(middle, kind="stable"), len(self.places) // len(self.groups)
        around, places = around[order], middle[order] - 1
        slopes = [np.zeros_like(a) for a in (self.inner, self.groups, self.places)]
        cuts = range(0, len(places), CACHED)
        dx = np.concatenate([self._slopes(around[at : at + CACHED], places[at : at + CACHED], slopes) for at in cuts])
        passed = np.repeat(np.bincount(places // each, minlength=len(self.groups)), each)
        for i, (slope, n) in enumerate(zip(slopes, (len(places), len(places), passed)), 1):
            move(i, slice(None), slope, n)
        near = around.ravel()
        order = np.argsort(near, kind="stable")
        near = near[order]
        runs = _runs(near)
        pairs = dx.reshape(len(near), -1).take(order, axis=0).view(np.complex64)  # two values are added at once
        move(0, near[runs], np.add.reduceat(pairs, runs, axis=0).view(np.float32), np.diff(runs, append=len(near)))


def windows(texts: list[bytes], kind: np.dtype, first: int = 0, every: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of words, 0 beyond their text's edges, and the words themselves.

    ``texts`` hold numbers of type ``kind``. Of each, every ``every``-th word is taken, from ``first`` on.
    """
    edge = bytes(SIDE * kind.itemsize)
    numbers = np.frombuffer(edge + edge.join(texts) + edge, kind)
    ends = np.cumsum([len(t) // kind.itemsize + SIDE for t in texts])
    starts = [SIDE, *(ends[:-1] + SIDE).tolist()]
    middle = np.concatenate([np.arange(a + first, b, every) for a, b in zip(starts, ends.tolist())])
    return numbers[middle[:, None] + [i for i in range(-SIDE, SIDE + 1) if i]], numbers[middle]


def _changes(old: WindowNetwork, new: WindowNetwork, uses: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The used rows of all weights, in blocks: their places, uses and changes."""
    for i, (before, after, n) in enumerate(zip(old.arrays(), new.arrays(), uses)):
        rows = np.flatnonzero(n)
        cuts = np.append(_runs(rows // BLOCK), len(rows)) if len(rows) else []
        found = []
        for a, b in zip(cuts, cuts[1:]):
            own = rows[a:b]
            change = (after[own] - before[own]).astype(np.float16)
            found.append((i, int(own[0]) // BLOCK, (own % BLOCK).astype(np.uint8).tobytes(), n[own].tobytes(), change.tobytes()))
        for at in range(0, len(found), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found[at : at + 1000])], ["part", "block", "places", "uses", "changes"])


def _averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of every row of weights, weighted by its uses. The sums are exact, so their order is free."""
    sums: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, block, places, uses, changes in zip(*(c.to_pylist() for c in batch.columns)):
            places, uses = np.frombuffer(places, np.uint8), np.frombuffer(uses, np.int64)
            changes = np.frombuffer(changes, np.float16).reshape(len(places), -1)
            if (part, block) not in sums:
                sums[part, block] = np.zeros((BLOCK, changes.shape[1])), np.zeros((BLOCK, 1))
            total, n = sums[part, block]
            total[places] += changes * uses[:, None].astype(np.float64)
            n[places, 0] += uses
    for (part, block), (total, n) in sums.items():
        mean = (total / np.maximum(n, 1)).astype(np.float16).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([block]), pa.array([mean])], ["part", "block", "changes"])


def train_network(numbered: DataFrame, counts: np.ndarray, groups: int, rounds: int = 2, rate: float = 0.05) -> WindowNetwork:
    """Train in every task on its numbered documents and average the weights, ``rounds`` times.

    The words of a text are dealt to the rounds in turn, so each is predicted once.
    """
    network, kind = WindowNetwork.start(counts, groups), number_type(len(counts))
    for turn in range(rounds):
        shared = numbered.sparkSession.sparkContext.broadcast(network)

        def fit(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own, past = WindowNetwork(*(a.copy() for a in shared.value.arrays())), 0
            seen, uses = [np.full(len(a), 1e-6, np.float32) for a in own.arrays()], [np.zeros(len(a), np.int64) for a in own.arrays()]
            for batch in slices(batches):
                around, middle = windows(batch["numbers"].to_pylist(), kind, turn, rounds)
                at = 0
                while at < len(middle):
                    upto = at + min(BATCH, max(FIRST, past // 16))
                    own.step(around[at:upto], middle[at:upto], seen, uses, rate)
                    past, at = past + upto - at, upto
            yield from _changes(shared.value, own, uses)

        changes = numbered.select("numbers").mapInArrow(fit, "part long, block long, places binary, uses binary, changes binary")
        means = changes.repartition("part", "block").mapInArrow(_averages, "part long, block long, changes binary").toArrow()
        network = WindowNetwork(*(a.copy() for a in network.arrays()))
        for part, block, change in zip(*(means[c].to_pylist() for c in means.column_names)):
            rows = network.arrays()[part][block * BLOCK : (block + 1) * BLOCK]
            rows += np.frombuffer(change, np.float16).reshape(BLOCK, -1)[: len(rows)]
        shared.unpersist()
    return network


def score_documents(docs: DataFrame, groups: int = 64, endings: int = 512, known: int = 1 << 17, rounds: int = 2) -> DataFrame:
    """Score every document by masked pseudo-likelihood.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``n_words``, ``log_likelihood`` (the sum over all its words) and
    ``mean_log_probability`` (null without words). Null and empty texts have
    no words and sum 0; repeated rows score alike; an empty table gives an
    empty result. The network has ``groups`` squared places, of which
    ``endings`` are shared by rare words. Tasks hold the counts of up to
    ``known`` words; those of all others are joined.
    """
    context, places = docs.sparkSession.sparkContext, groups * groups
    counts = durable(count_words(docs))
    is_known = known_words(counts, known)
    vocabulary = learn_vocabulary(counts, is_known, places, endings)
    numbered = durable(number_words(docs, context.broadcast(vocabulary)))
    network = context.broadcast(train_network(numbered, vocabulary.counts, groups, rounds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = number_type(places)
        for batch in slices(batches, 200):
            texts = batch["numbers"].to_pylist()
            lengths = np.array([len(t) // kind.itemsize for t in texts], np.int64)
            logs = network.value.log_probabilities(*windows(texts, kind))
            sums, ends = np.concatenate([[0.0], np.cumsum(logs, dtype=float)]), np.cumsum(lengths)
            total = sums[ends] - sums[ends - lengths] + batch["known"].to_numpy()
            columns = [batch["row"], batch["doc_id"], pa.array(lengths), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_words", "known"])

    scored = numbered.drop("unknown").mapInArrow(score, "row long, doc_id long, n_words long, known double")
    rare = counts.where(~is_known).select(F.xxhash64("word").alias("word"), F.log("n").alias("log_n"))
    more = numbered.select("row", F.explode("unknown").alias("word")).join(rare, "word").groupBy("row").agg(F.sum("log_n").alias("more"))
    total = F.col("known") + F.coalesce("more", F.lit(0.0))
    out = durable(scored).join(more, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
    return out.withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
