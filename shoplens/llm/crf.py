"""A small linear-chain conditional random field in numpy.

Chains come as lists of items, each a list of feature strings. Features are
hashed into a fixed table of weights, so the model's size does not depend on
the data. Training maximizes the penalized likelihood by gradient ascent with
the forward-backward sums; decoding is Viterbi over many chains at once,
padded to the longest of each length class.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np


def _indices(chains: list[list[list[str]]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indices (chain, item, feature; ``width`` pads), chain lengths and the mask of real items."""
    lengths = np.array([len(c) for c in chains])
    most = max((len(f) for c in chains for f in c), default=1)
    out = np.full((len(chains), lengths.max(initial=1), most), width, np.int64)
    for i, chain in enumerate(chains):
        for j, features in enumerate(chain):
            out[i, j, : len(features)] = [zlib.crc32(f.encode()) % width for f in features]
    return out, lengths, np.arange(out.shape[1]) < lengths[:, None]


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class ChainModel:
    labels: tuple[str, ...]  # labels[0] is "nothing", the state before and after every chain
    weights: np.ndarray  # (width + 1, labels); the last row stays zero
    moves: np.ndarray  # (labels, labels)

    @classmethod
    def train(cls, chains, tags, labels, width: int = 1 << 13, steps: int = 250, rate: float = 0.1, penalty: float = 0.02):
        """Fit on labelled chains; the result depends only on the arguments."""
        idx, lengths, real = _indices(chains, width)
        n, most, _ = idx.shape
        k = len(labels)
        gold = np.zeros((n, most), np.int64)
        for i, row in enumerate(tags):
            gold[i, : len(row)] = [labels.index(t) for t in row]
        w, m = np.zeros((width + 1, k)), np.zeros((k, k))
        seen = [np.full_like(w, 1e-8), np.full_like(m, 1e-8)]
        rows = np.arange(n)
        hot = np.eye(k)[gold] * real[..., None]
        before = np.concatenate([np.zeros((n, 1), np.int64), gold[:, :-1]], axis=1)
        for _ in range(steps):
            emit = w[idx].sum(axis=2)
            ahead = np.zeros((n, most, k))
            ahead[:, 0] = emit[:, 0] + m[0]
            for t in range(1, most):
                step = _lse(ahead[:, t - 1, :, None] + m, 1) + emit[:, t]
                ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
            back = np.zeros((n, most, k))
            back[rows, lengths - 1] = m[:, 0]
            for t in range(most - 2, -1, -1):
                step = _lse(m + (emit[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where((t < lengths - 1)[:, None], step, back[:, t])
            total = _lse(ahead[rows, lengths - 1] + m[:, 0], 1)
            single = np.exp(ahead + back - total[:, None, None]) * real[..., None]
            dw, dm = -penalty * w, -penalty * m
            np.add.at(dw, idx, (hot - single)[:, :, None, :])
            dw[width] = 0
            np.add.at(dm, (before[real], gold[real]), 1)
            np.add.at(dm, (gold[rows, lengths - 1], 0), 1)
            dm[0] -= single[:, 0].sum(axis=0)
            dm[:, 0] -= single[rows, lengths - 1].sum(axis=0)
            for t in range(1, most):
                pair = ahead[:, t - 1, :, None] + m + (emit[:, t] + back[:, t])[:, None, :] - total[:, None, None]
                dm -= np.exp(pair[real[:, t]]).sum(axis=0)
            for x, d, s in ((w, dw, seen[0]), (m, dm, seen[1])):
                s += d * d
                x += rate * d / np.sqrt(s)
        return cls(tuple(labels), w, m)

    def decode(self, chains: list[list[list[str]]]) -> list[list[str]]:
        """The best labels of every chain (Viterbi)."""
        out: list[list[str]] = [[] for _ in chains]
        classes: dict[int, list[int]] = {}
        for i, chain in enumerate(chains):
            if chain:
                classes.setdefault(len(chain).bit_length(), []).append(i)
        for members in classes.values():
            # Whole chains per round, about 100,000 padded items at most unless one chain is longer.
            each = max(1, 100_000 >> len(chains[members[0]]).bit_length())
            for at in range(0, len(members), each):
                part = members[at : at + each]
                for i, path in zip(part, self._viterbi([chains[i] for i in part])):
                    out[i] = [self.labels[x] for x in path]
        return out

    def _viterbi(self, chains: list[list[list[str]]]) -> list[np.ndarray]:
        idx, lengths, real = _indices(chains, len(self.weights) - 1)
        n, most, _ = idx.shape
        emit = self.weights[idx].sum(axis=2)
        best = emit[:, 0] + self.moves[0]
        came = np.zeros((n, most, len(self.labels)), np.int64)
        stay = np.arange(len(self.labels))
        for t in range(1, most):
            paths = best[:, :, None] + self.moves
            came[:, t] = np.where(real[:, t, None], paths.argmax(axis=1), stay)
            best = np.where(real[:, t, None], paths.max(axis=1) + emit[:, t], best)
        tags = np.zeros((n, most), np.int64)
        tags[:, -1] = (best + self.moves[:, 0]).argmax(axis=1)
        for t in range(most - 1, 0, -1):
            tags[:, t - 1] = came[np.arange(n), t, tags[:, t]]
        return [tags[i, :length] for i, length in enumerate(lengths)]
